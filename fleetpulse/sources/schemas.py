"""Declared schemas of the four fleet tables.

The column types mirror the source system's DDL: exact decimals for every
measurement (never doubles, so sums and means stay exact), small integers for
the 0/1 flags (they are summed), and zone-less timestamps because readings are
recorded in plant wall-clock time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EQUIPMENT = "equipment_master"
TELEMETRY = "sensor_telemetry"
FAILURES = "failure_labels"
MAINTENANCE = "maintenance_log"

TABLES = (EQUIPMENT, TELEMETRY, FAILURES, MAINTENANCE)

EQUIPMENT_SCHEMA = StructType(
    [
        StructField("machine_id", StringType()),
        StructField("installation_date", DateType()),
        StructField("total_operating_hours", IntegerType()),
        StructField("fluid_type", StringType()),
        StructField("last_filter_change_date", DateType()),
        StructField("maintenance_priority", StringType()),
    ]
)

TELEMETRY_SCHEMA = StructType(
    [
        StructField("telemetry_id", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("machine_id", StringType()),
        StructField("pressure_bar", DecimalType(8, 2)),
        StructField("temp_celsius", DecimalType(6, 2)),
        StructField("flow_lpm", DecimalType(8, 2)),
        StructField("vibration_x_g", DecimalType(8, 4)),
        StructField("vibration_y_g", DecimalType(8, 4)),
        StructField("pump_rpm", DecimalType(8, 1)),
        StructField("is_anomaly", ShortType()),
        StructField("failure_mode", StringType()),
        StructField("rul_hours", DecimalType(8, 2)),
        StructField("is_sensor_dropout", ShortType()),
        StructField("shift", StringType()),
        StructField("day_of_week", ShortType()),
    ]
)

FAILURE_SCHEMA = StructType(
    [
        StructField("failure_event_id", StringType()),
        StructField("machine_id", StringType()),
        StructField("failure_timestamp", DateType()),
        StructField("failure_mode", StringType()),
        StructField("degradation_start_timestamp", DateType()),
        StructField("repair_cost_usd", DecimalType(10, 2)),
        StructField("downtime_hours", DecimalType(6, 2)),
    ]
)

MAINTENANCE_SCHEMA = StructType(
    [
        StructField("maintenance_id", StringType()),
        StructField("machine_id", StringType()),
        StructField("action_timestamp", TimestampNTZType()),
        StructField("action_type", StringType()),
        StructField("component_replaced", StringType()),
        StructField("technician_id", StringType()),
        StructField("cost_usd", DecimalType(10, 2)),
    ]
)

SCHEMAS = {
    EQUIPMENT: EQUIPMENT_SCHEMA,
    TELEMETRY: TELEMETRY_SCHEMA,
    FAILURES: FAILURE_SCHEMA,
    MAINTENANCE: MAINTENANCE_SCHEMA,
}

# Primary key of each table.
PRIMARY_KEYS = {
    EQUIPMENT: "machine_id",
    TELEMETRY: "telemetry_id",
    FAILURES: "failure_event_id",
    MAINTENANCE: "maintenance_id",
}

# Child tables whose machine_id refers to equipment_master.machine_id.
MACHINE_CHILDREN = (TELEMETRY, FAILURES, MAINTENANCE)

# Columns declared NOT NULL besides the primary keys.
NOT_NULL = {TELEMETRY: ("timestamp",)}

# Declared maximum length, in characters, of the string columns:
# VARCHAR(20) for the two short labels, VARCHAR(50) for every other string.
SHORT_STRINGS = {"maintenance_priority": 20, "shift": 20}
DEFAULT_STRING_LENGTH = 50


def string_limits(table: str) -> dict[str, int]:
    """Declared character limit of every string column of ``table``, in column order."""
    return {
        f.name: SHORT_STRINGS.get(f.name, DEFAULT_STRING_LENGTH)
        for f in SCHEMAS[table].fields
        if isinstance(f.dataType, StringType)
    }


# The six sensor channels of a reading, in table order.
CHANNELS = (
    "pressure_bar",
    "temp_celsius",
    "flow_lpm",
    "vibration_x_g",
    "vibration_y_g",
    "pump_rpm",
)
