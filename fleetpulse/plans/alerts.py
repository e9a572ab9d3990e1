"""Falling pressure as an early warning, and how well the telemetry labels match the failures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import dec
from ..functions.sqltext import sql_rounded_quotient
from ..functions.timebuckets import reading_date
from ..sources.tables import FleetTables


def pressure_alerts(tel: DataFrame, fail: DataFrame, drop: float = 0.02, history_days: int = 7) -> DataFrame:
    """Runs of days on which a machine's pressure lies below its own recent level.

    A day is low if its mean is more than ``drop`` below the mean of all readings of
    the ``history_days`` before it. Zero pressure is a sensor fault and left out. The
    readings are reduced to one row per machine and day first.
    """
    days = (
        tel.where("timestamp is not null and machine_id is not null and pressure_bar > 0")
        .groupBy("machine_id", reading_date("timestamp").alias("day"))
        .agg(F.sum("pressure_bar").alias("total"), F.count("pressure_bar").alias("n"))
        .withColumn("number", F.unix_date("day"))
    )
    by_day = Window.partitionBy("machine_id").orderBy("number")
    before = by_day.rangeBetween(-history_days, -1)
    days = days.withColumns({f"usual_{c}": F.sum(c).over(before) for c in ("total", "n")})

    def mean(total: str, n: str):
        return F.round(F.try_divide(F.col(total).cast(dec(22, 2)), F.col(n)), 2).cast(dec(10, 2))

    # Products instead of quotients keep the comparison exact.
    level = F.col("usual_total").cast(dec(20, 2)) * F.lit(1 - Decimal(str(drop)))
    low = days.where(F.col("total").cast(dec(20, 2)) * F.col("usual_n").cast(dec(14, 0)) < level * F.col("n").cast(dec(14, 0)))
    alerts = (
        low.withColumn("run", F.col("number") - F.row_number().over(by_day))
        .groupBy("machine_id", "run")
        .agg(
            F.min("day").alias("alert_start"),
            F.max("day").alias("alert_end"),
            F.min_by(mean("usual_total", "usual_n"), "day").alias("usual_pressure"),
            F.min(mean("total", "n")).alias("lowest_pressure"),
        )
        .drop("run")
    )
    failures = fail.select(F.col("machine_id").alias("_m"), "failure_timestamp").distinct()
    follows = (F.col("machine_id") == F.col("_m")) & (F.col("failure_timestamp") >= F.col("alert_start"))
    keys = ["machine_id", "alert_start", "alert_end", "usual_pressure", "lowest_pressure"]
    return alerts.join(failures, follows, "left").groupBy(*keys).agg(F.min("failure_timestamp").alias("next_failure"))


def telemetry_label_audit(tel: DataFrame, fail: DataFrame) -> DataFrame:
    """Per machine, readings whose anomaly, failure-mode or RUL label contradicts the failures.

    A failure's window holds the days from the start of its degradation up to the day
    before it. A RUL label is right if it points at a day with a failure, give or take a
    minute. Labels hardly change within a day, so the readings are counted per machine,
    day and labels first, and only these counts meet the failures.
    """
    failure = reading_date("timestamp")
    due = F.col("timestamp") + F.make_dt_interval(secs=(F.col("rul_hours") * 3600).cast(dec(18, 6)))
    counts = (
        tel.where("timestamp is not null and machine_id is not null")
        .groupBy(
            "machine_id", failure.alias("day"), "is_anomaly", "failure_mode",
            reading_date(due + F.expr("INTERVAL 1 MINUTE")).alias("due_late"),
            reading_date(due - F.expr("INTERVAL '60.000001' SECOND")).alias("due_early"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dated = fail.where("machine_id is not null and failure_timestamp is not null")
    failed = dated.select("machine_id", F.col("failure_timestamp").alias("day")).distinct()
    start, end = F.col("degradation_start_timestamp"), F.date_sub("failure_timestamp", 1)
    windows = (
        dated.where(start <= end)
        .select("machine_id", F.explode(F.sequence(start, end)).alias("day"), "failure_mode")
        .groupBy("machine_id", "day")
        .agg(F.collect_set("failure_mode").alias("modes"))
    )
    known = counts.join(windows, ["machine_id", "day"], "left")
    for name in ("day", "due_late", "due_early"):
        hit = failed.select("machine_id", F.col("day").alias(name), F.lit(True).alias(f"{name}_failed"))
        known = known.join(hit, ["machine_id", name], "left")
    in_window = F.col("modes").isNotNull()

    def counted(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return known.groupBy("machine_id").agg(
        F.sum("n").alias("readings"),
        counted((F.col("is_anomaly") == 0) & in_window).alias("missed_anomalies"),
        counted((F.col("is_anomaly") == 1) & ~in_window & F.col("day_failed").isNull()).alias("unexplained_anomalies"),
        counted(in_window & ~F.array_contains("modes", F.col("failure_mode"))).alias("mode_conflicts"),
        counted(
            F.col("due_late").isNotNull() & F.col("due_late_failed").isNull() & F.col("due_early_failed").isNull()
        ).alias("rul_conflicts"),
    )


def run_pressure_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = FleetTables.read(spark, source_dir)
    return pressure_alerts(tables.telemetry, tables.failures)


def run_telemetry_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = FleetTables.read(spark, source_dir)
    return telemetry_label_audit(tables.telemetry, tables.failures)


# ---------------------------------------------------------------- SQL restatements

PRESSURE_ALERTS_SQL = f"""
WITH days AS (
  SELECT machine_id, CAST(timestamp AS DATE) AS day, CAST(timestamp AS DATE) - DATE '1970-01-01' AS number,
         CAST(sum(pressure_bar) * 100 AS HUGEINT) AS cents, count(*) AS n
  FROM sensor_telemetry WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL AND pressure_bar > 0 GROUP BY ALL
), usual AS (
  SELECT *, sum(cents) OVER w AS usual_cents, sum(n) OVER w AS usual_n FROM days
  WINDOW w AS (PARTITION BY machine_id ORDER BY number RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
), runs AS (
  SELECT *, number - row_number() OVER (PARTITION BY machine_id ORDER BY number) AS run
  FROM usual WHERE cents * usual_n * 100 < usual_cents * n * 98
), alerts AS (
  SELECT machine_id, min(day) AS alert_start, max(day) AS alert_end,
         min_by({sql_rounded_quotient("usual_cents", "usual_n * 100", 2, 10)}, day) AS usual_pressure,
         min({sql_rounded_quotient("cents", "n * 100", 2, 10)}) AS lowest_pressure
  FROM runs GROUP BY machine_id, run
)
SELECT *, (SELECT min(failure_timestamp) FROM failure_labels f
           WHERE f.machine_id = a.machine_id AND f.failure_timestamp >= a.alert_start) AS next_failure
FROM alerts a
"""

TELEMETRY_LABEL_AUDIT_SQL = """
WITH readings AS (
  SELECT machine_id, is_anomaly, failure_mode, CAST(timestamp AS DATE) AS day,
         timestamp + to_microseconds(CAST(rul_hours * 3600000000 AS BIGINT)) AS due
  FROM sensor_telemetry WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL
), judged AS (
  SELECT *,
    EXISTS (SELECT 1 FROM failure_labels f WHERE f.machine_id = r.machine_id
            AND r.day >= f.degradation_start_timestamp AND r.day < f.failure_timestamp) AS degrading,
    EXISTS (SELECT 1 FROM failure_labels f WHERE f.machine_id = r.machine_id AND r.day = f.failure_timestamp) AS failing,
    EXISTS (SELECT 1 FROM failure_labels f WHERE f.machine_id = r.machine_id AND f.failure_mode = r.failure_mode
            AND r.day >= f.degradation_start_timestamp AND r.day < f.failure_timestamp) AS same_mode,
    EXISTS (SELECT 1 FROM failure_labels f WHERE f.machine_id = r.machine_id
            AND r.due >= CAST(f.failure_timestamp AS TIMESTAMP) - INTERVAL 1 MINUTE
            AND r.due <= CAST(f.failure_timestamp AS TIMESTAMP) + INTERVAL 1441 MINUTE) AS due_right
  FROM readings r
)
SELECT machine_id, count(*) AS readings,
       count(*) FILTER (is_anomaly = 0 AND degrading) AS missed_anomalies,
       count(*) FILTER (is_anomaly = 1 AND NOT degrading AND NOT failing) AS unexplained_anomalies,
       count(*) FILTER (failure_mode IS NOT NULL AND degrading AND NOT same_mode) AS mode_conflicts,
       count(*) FILTER (due IS NOT NULL AND NOT due_right) AS rul_conflicts
FROM judged GROUP BY machine_id
"""
