"""Machine-level findings: the risk ranking and the drill-down scorecard.

Each source is reduced to one row per machine before the joins, and the
ranking numbers machines with a distributed sequence instead of a
single-task window, because the register grows with the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.aggregates import READINGS, Readings
from ..functions.numeric import dec
from ..functions.sqltext import sql_mean, sql_rounded_quotient
from ..operators.keys import greatest_per_machine, registered_machines
from ..operators.ordering import sequence_numbers
from ..sources.tables import FleetTables
from .health import anomaly_rate
from .maintenance import actions_per_machine
from .reliability import failures_per_machine
from .telemetry import timed_readings


def _telemetry_per_machine(clean: DataFrame) -> DataFrame:
    return clean.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"), anomaly_rate().alias("anomaly_rate")
    )


def machine_risk_profile(
    clean: DataFrame, fail: DataFrame, maint: DataFrame, equip: DataFrame, of: Readings = READINGS
) -> DataFrame:
    """Registered machines ranked by anomaly rate, then repair cost, then fewest preventive actions."""
    machines = (
        registered_machines(equip)
        .join(clean.groupBy("machine_id").agg(anomaly_rate(of).alias("anomaly_rate")), "machine_id", "left")
        .join(failures_per_machine(fail).select("machine_id", "repair_cost"), "machine_id", "left")
        .join(actions_per_machine(maint).select("machine_id", "preventive_actions"), "machine_id", "left")
        .select(
            "machine_id",
            "anomaly_rate",
            F.coalesce("repair_cost", F.lit(0)).cast(dec(20, 2)).alias("repair_cost"),
            F.coalesce("preventive_actions", F.lit(0)).cast("bigint").alias("preventive_actions"),
        )
    )
    ranked = sequence_numbers(
        machines,
        [
            F.col("anomaly_rate").desc_nulls_last(),
            F.col("repair_cost").desc(),
            F.col("preventive_actions").asc(),
            F.col("machine_id").asc(),
        ],
        "risk_rank",
    )
    return ranked.select(
        "machine_id",
        "anomaly_rate",
        "repair_cost",
        "preventive_actions",
        F.col("risk_rank").cast("int").alias("risk_rank"),
    )


def machine_scorecard(
    clean: DataFrame, fail: DataFrame, maint: DataFrame, equip: DataFrame
) -> DataFrame:
    """One row per registered machine: register attributes, sensor health, failures and maintenance mix."""
    register = greatest_per_machine(equip, "fluid_type").join(
        greatest_per_machine(equip, "maintenance_priority"), "machine_id"
    )
    joined = (
        register.join(_telemetry_per_machine(clean), "machine_id", "left")
        .join(failures_per_machine(fail), "machine_id", "left")
        .join(actions_per_machine(maint), "machine_id", "left")
    )

    def zero(c: str, dtype) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)

    return joined.select(
        "machine_id",
        "fluid_type",
        "maintenance_priority",
        zero("readings", "bigint"),
        "anomaly_rate",
        zero("failures", "bigint"),
        zero("downtime_hours", dec(16, 2)),
        zero("repair_cost", dec(20, 2)),
        zero("actions", "bigint"),
        zero("preventive_actions", "bigint"),
        zero("reactive_actions", "bigint"),
        zero("maintenance_cost", dec(20, 2)),
    )


# Longest degradation the failure records document, used when an event has no start.
DEFAULT_DEGRADATION_DAYS = 14
_MICROS_PER_HOUR = 3_600_000_000


def failure_warning_lead(tel: DataFrame, fail: DataFrame, degradation_days: int = DEFAULT_DEGRADATION_DAYS) -> DataFrame:
    """How many hours before each failure day the telemetry first flagged its machine.

    One row per failure event with a machine and a date (copies of an event
    collapse). The window runs from the event's degradation start (or
    ``degradation_days`` before the failure when it has none) to the end of
    the failure day; ``first_anomaly`` is the earliest reading of the machine
    in it with ``is_anomaly = 1`` and ``lead_hours`` the hours from it to the
    start of the failure day (negative when the first flag comes on that
    day). Both null, and ``anomalous_readings`` 0, when nothing was flagged.

    Readings are first reduced to one row per machine and day, so the range
    join with the failures touches a few days per event instead of readings.
    """
    flagged_days = (
        tel.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull() & (F.col("is_anomaly") == 1))
        .groupBy("machine_id", F.col("timestamp").cast("date").alias("_day"))
        .agg(F.min("timestamp").alias("_first"), F.count(F.lit(1)).alias("_n"))
    )
    events = (
        fail.where(F.col("machine_id").isNotNull() & F.col("failure_timestamp").isNotNull())
        .select(
            "failure_event_id",
            F.col("machine_id").alias("_m"),
            "failure_mode",
            F.col("failure_timestamp").alias("failure_date"),
            F.coalesce(
                "degradation_start_timestamp", F.date_sub("failure_timestamp", degradation_days)
            ).alias("_from"),
        )
        .dropDuplicates(["failure_event_id"])
    )
    in_window = (
        (events["_m"] == flagged_days["machine_id"])
        & (flagged_days["_day"] >= events["_from"])
        & (flagged_days["_day"] <= events["failure_date"])
    )
    joined = events.join(flagged_days, in_window, "left")
    per_event = joined.groupBy("failure_event_id", "_m", "failure_mode", "failure_date").agg(
        F.min("_first").alias("first_anomaly"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("anomalous_readings"),
    )
    # From wall-clock parts, so that no time zone's clock changes count.
    first = F.col("first_anomaly")
    second_of_day = F.hour(first) * 3600 + F.minute(first) * 60 + F.date_part(F.lit("SECOND"), first)
    micros = (F.date_diff("failure_date", F.to_date(first)) * 86_400 - second_of_day) * 1_000_000
    return per_event.select(
        "failure_event_id",
        F.col("_m").alias("machine_id"),
        "failure_mode",
        "failure_date",
        "first_anomaly",
        "anomalous_readings",
        F.round(micros.cast(dec(20, 0)) / F.lit(_MICROS_PER_HOUR), 2).cast(dec(10, 2)).alias("lead_hours"),
    )


# ---------------------------------------------------------------- jobs


def run_machine_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = FleetTables.read(spark, source_dir)
    return machine_risk_profile(timed_readings(t.telemetry), t.failures, t.maintenance, t.equipment)


def run_machine_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = FleetTables.read(spark, source_dir)
    return machine_scorecard(timed_readings(t.telemetry), t.failures, t.maintenance, t.equipment)


def run_failure_warning_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    t = FleetTables.read(spark, source_dir)
    return failure_warning_lead(t.telemetry, t.failures)


# ---------------------------------------------------------------- SQL restatements

_PER_MACHINE = f"""
e AS (SELECT machine_id, max(fluid_type) AS fluid_type, max(maintenance_priority) AS maintenance_priority
      FROM equipment_master GROUP BY machine_id),
t AS (SELECT machine_id, count(*) AS readings, {sql_mean("is_anomaly", 4, 5)} AS anomaly_rate
      FROM sensor_telemetry WHERE timestamp IS NOT NULL GROUP BY machine_id),
f AS (SELECT machine_id, count(*) AS failures, sum(downtime_hours) AS downtime_hours,
             sum(repair_cost_usd) AS repair_cost FROM failure_labels GROUP BY machine_id),
m AS (SELECT machine_id, count(*) AS actions,
             count(*) FILTER (WHERE action_type = 'Preventive') AS preventive_actions,
             count(*) FILTER (WHERE action_type = 'Reactive') AS reactive_actions,
             sum(cost_usd) AS maintenance_cost FROM maintenance_log GROUP BY machine_id)
"""

MACHINE_RISK_PROFILE_SQL = f"""
WITH {_PER_MACHINE},
r AS (SELECT e.machine_id, t.anomaly_rate,
             CAST(coalesce(f.repair_cost, 0) AS DECIMAL(20,2)) AS repair_cost,
             CAST(coalesce(m.preventive_actions, 0) AS BIGINT) AS preventive_actions
      FROM e LEFT JOIN t ON t.machine_id = e.machine_id LEFT JOIN f ON f.machine_id = e.machine_id
      LEFT JOIN m ON m.machine_id = e.machine_id)
SELECT *, CAST(row_number() OVER (ORDER BY anomaly_rate DESC NULLS LAST, repair_cost DESC,
                                  preventive_actions, machine_id) AS INTEGER) AS risk_rank
FROM r
"""

MACHINE_SCORECARD_SQL = f"""
WITH {_PER_MACHINE}
SELECT e.machine_id, e.fluid_type, e.maintenance_priority,
       CAST(coalesce(t.readings, 0) AS BIGINT) AS readings, t.anomaly_rate,
       CAST(coalesce(f.failures, 0) AS BIGINT) AS failures,
       CAST(coalesce(f.downtime_hours, 0) AS DECIMAL(16,2)) AS downtime_hours,
       CAST(coalesce(f.repair_cost, 0) AS DECIMAL(20,2)) AS repair_cost,
       CAST(coalesce(m.actions, 0) AS BIGINT) AS actions,
       CAST(coalesce(m.preventive_actions, 0) AS BIGINT) AS preventive_actions,
       CAST(coalesce(m.reactive_actions, 0) AS BIGINT) AS reactive_actions,
       CAST(coalesce(m.maintenance_cost, 0) AS DECIMAL(20,2)) AS maintenance_cost
FROM e LEFT JOIN t ON t.machine_id = e.machine_id LEFT JOIN f ON f.machine_id = e.machine_id
LEFT JOIN m ON m.machine_id = e.machine_id
"""

FAILURE_WARNING_LEAD_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (failure_event_id) failure_event_id, machine_id, failure_mode,
         failure_timestamp AS failure_date,
         coalesce(degradation_start_timestamp, failure_timestamp - INTERVAL 14 DAY) AS window_start
  FROM failure_labels WHERE machine_id IS NOT NULL AND failure_timestamp IS NOT NULL
),
a AS (SELECT machine_id, timestamp FROM sensor_telemetry
      WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL AND is_anomaly = 1),
g AS (
  SELECT f.failure_event_id, f.machine_id, f.failure_mode, f.failure_date,
         min(a.timestamp) AS first_anomaly, CAST(count(a.timestamp) AS BIGINT) AS anomalous_readings
  FROM f LEFT JOIN a ON a.machine_id = f.machine_id
     AND CAST(a.timestamp AS DATE) >= CAST(f.window_start AS DATE)
     AND CAST(a.timestamp AS DATE) <= f.failure_date
  GROUP BY 1, 2, 3, 4
)
SELECT failure_event_id, machine_id, failure_mode, failure_date, first_anomaly, anomalous_readings,
       {sql_rounded_quotient("epoch_us(CAST(failure_date AS TIMESTAMP)) - epoch_us(first_anomaly)", "3600000000", 2, 10)}
         AS lead_hours
FROM g
"""
