"""Small made-up telemetry and fleet tables built in the tests, with the declared schemas."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from fleetpulse.sources.schemas import (
    EQUIPMENT_SCHEMA,
    FAILURE_SCHEMA,
    MAINTENANCE_SCHEMA,
    TELEMETRY_SCHEMA,
)

_CHANNEL_TYPES = {f.name: f.dataType for f in TELEMETRY_SCHEMA.fields}


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def dec(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def telemetry(spark, rows: list[dict]):
    """Telemetry rows; unspecified columns are null, ids are numbered when absent."""
    out = []
    for i, r in enumerate(rows, start=1):
        row = []
        for f in TELEMETRY_SCHEMA.fields:
            v = r.get(f.name)
            if f.name == "telemetry_id" and v is None:
                v = i
            if f.name == "timestamp" and isinstance(v, str):
                v = ts(v)
            if v is not None and f.dataType.typeName() == "decimal":
                v = dec(v)
            row.append(v)
        out.append(tuple(row))
    return spark.createDataFrame(out, TELEMETRY_SCHEMA)


def equipment(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, EQUIPMENT_SCHEMA)


def failures(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [tuple(dec(v) if i in (5, 6) else v for i, v in enumerate(r)) for r in rows], FAILURE_SCHEMA
    )


def maintenance(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [tuple(dec(v) if i == 6 else v for i, v in enumerate(r)) for r in rows], MAINTENANCE_SCHEMA
    )
