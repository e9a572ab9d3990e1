"""Failure measures: counts, cost and downtime per fleet, mode, machine and day.

Inputs count as given, repeats included; machine-level results list every
registered machine, with 0 for machines without failures.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import dec, exact_mean, sum_or_zero
from ..functions.sqltext import sql_mean
from ..operators.keys import attach, registered_machines
from ..operators.ordering import small_rank
from ..sources.schemas import EQUIPMENT, FAILURES
from ..sources.tables import read_table


def failure_kpis(fail: DataFrame) -> DataFrame:
    """Events, total repair cost, total downtime and mean cost per failure."""
    return fail.agg(
        F.count(F.lit(1)).alias("failure_events"),
        sum_or_zero("repair_cost_usd", 20, 2).alias("total_repair_cost"),
        sum_or_zero("downtime_hours", 16, 2).alias("total_downtime_hours"),
        exact_mean("repair_cost_usd", 2, 12).alias("avg_cost_per_failure"),
    )


def _by_mode(fail: DataFrame) -> DataFrame:
    return fail.where(F.col("failure_mode").isNotNull()).groupBy("failure_mode")


def failure_mode_frequency(fail: DataFrame) -> DataFrame:
    """Failure events per failure mode (events, not telemetry readings)."""
    return _by_mode(fail).agg(F.count(F.lit(1)).alias("failures"))


def repair_cost_by_failure_mode(fail: DataFrame) -> DataFrame:
    """Mean repair cost per failure mode."""
    return _by_mode(fail).agg(exact_mean("repair_cost_usd", 2, 12).alias("avg_repair_cost"))


def downtime_by_failure_mode(fail: DataFrame) -> DataFrame:
    """Total and mean downtime per failure mode."""
    return _by_mode(fail).agg(
        sum_or_zero("downtime_hours", 16, 2).alias("total_downtime_hours"),
        exact_mean("downtime_hours", 2, 8).alias("avg_downtime_hours"),
    )


def failure_mode_criticality(fail: DataFrame) -> DataFrame:
    """Failure modes ranked by frequency, then downtime, then mean repair cost."""
    per_mode = _by_mode(fail).agg(
        F.count(F.lit(1)).alias("failures"),
        exact_mean("repair_cost_usd", 2, 12).alias("avg_repair_cost"),
        sum_or_zero("downtime_hours", 16, 2).alias("total_downtime_hours"),
    )
    ranked = small_rank(
        per_mode,
        [
            F.col("failures").desc(),
            F.col("total_downtime_hours").desc(),
            F.col("avg_repair_cost").desc_nulls_last(),
            F.col("failure_mode").asc(),
        ],
        "criticality_rank",
    )
    return ranked.select(
        "failure_mode", "failures", "avg_repair_cost", "total_downtime_hours", "criticality_rank"
    )


def repair_cost_vs_downtime(fail: DataFrame) -> DataFrame:
    """One scatter point per failure event."""
    return fail.select(
        "failure_event_id", "machine_id", "failure_mode", "repair_cost_usd", "downtime_hours"
    )


def failures_per_machine(fail: DataFrame) -> DataFrame:
    """Per failing machine id: event count, downtime and repair cost."""
    return fail.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum("downtime_hours").alias("downtime_hours"),
        F.sum("repair_cost_usd").alias("repair_cost"),
    )


def downtime_per_machine(fail: DataFrame, equip: DataFrame) -> DataFrame:
    """Total failure downtime per registered machine, 0 without failures."""
    per = failures_per_machine(fail).select("machine_id", "downtime_hours")
    return attach(registered_machines(equip), per).select(
        "machine_id", F.coalesce("downtime_hours", F.lit(0)).cast(dec(16, 2)).alias("downtime_hours")
    )


def repair_cost_per_machine(fail: DataFrame, equip: DataFrame) -> DataFrame:
    """Total repair cost per registered machine, 0 without failures."""
    per = failures_per_machine(fail).select("machine_id", "repair_cost")
    return attach(registered_machines(equip), per).select(
        "machine_id", F.coalesce("repair_cost", F.lit(0)).cast(dec(20, 2)).alias("repair_cost")
    )


DEFAULT_REDUCTIONS = (Decimal("0.30"), Decimal("0.50"))


def cost_avoidance_projection(
    fail: DataFrame, reductions: tuple[Decimal, ...] = DEFAULT_REDUCTIONS
) -> DataFrame:
    """Repair cost avoided if failures were cut by each reduction."""
    baseline = fail.agg(sum_or_zero("repair_cost_usd", 20, 2).alias("baseline_cost"))
    levels = F.array(*[F.lit(Decimal(str(r))).cast(dec(3, 2)) for r in reductions])
    return baseline.select(F.explode(levels).alias("reduction"), "baseline_cost").select(
        "reduction",
        "baseline_cost",
        F.round(F.col("baseline_cost") * F.col("reduction"), 2).cast(dec(22, 2)).alias("cost_avoided"),
    )


def cumulative_repair_cost(fail: DataFrame) -> DataFrame:
    """Repair cost per failure date and its running total.

    The running total is a window over the per-day table, whose size is
    bounded by the calendar span, not by the number of events.
    """
    daily = (
        fail.where(F.col("failure_timestamp").isNotNull())
        .groupBy(F.col("failure_timestamp").alias("failure_date"))
        .agg(sum_or_zero("repair_cost_usd", 20, 2).alias("repair_cost"))
    )
    running = Window.orderBy("failure_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "cumulative_repair_cost", F.sum("repair_cost").over(running).cast(dec(20, 2))
    )


# ---------------------------------------------------------------- jobs


def _fail(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, FAILURES)


def run_failure_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_kpis(_fail(spark, source_dir))


def run_failure_mode_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_mode_frequency(_fail(spark, source_dir))


def run_repair_cost_by_failure_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair_cost_by_failure_mode(_fail(spark, source_dir))


def run_downtime_by_failure_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return downtime_by_failure_mode(_fail(spark, source_dir))


def run_failure_mode_criticality(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_mode_criticality(_fail(spark, source_dir))


def run_repair_cost_vs_downtime(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair_cost_vs_downtime(_fail(spark, source_dir))


def run_downtime_per_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return downtime_per_machine(_fail(spark, source_dir), read_table(spark, source_dir, EQUIPMENT))


def run_repair_cost_per_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair_cost_per_machine(_fail(spark, source_dir), read_table(spark, source_dir, EQUIPMENT))


def run_cost_avoidance_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_avoidance_projection(_fail(spark, source_dir))


def run_cumulative_repair_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_repair_cost(_fail(spark, source_dir))


# ---------------------------------------------------------------- SQL restatements

FAILURE_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS failure_events,
       CAST(coalesce(sum(repair_cost_usd), 0) AS DECIMAL(20,2)) AS total_repair_cost,
       CAST(coalesce(sum(downtime_hours), 0) AS DECIMAL(16,2)) AS total_downtime_hours,
       {sql_mean("repair_cost_usd", 2, 12, 2)} AS avg_cost_per_failure
FROM failure_labels
"""

FAILURE_MODE_FREQUENCY_SQL = """
SELECT failure_mode, CAST(count(*) AS BIGINT) AS failures
FROM failure_labels WHERE failure_mode IS NOT NULL GROUP BY failure_mode
"""

REPAIR_COST_BY_FAILURE_MODE_SQL = f"""
SELECT failure_mode, {sql_mean("repair_cost_usd", 2, 12, 2)} AS avg_repair_cost
FROM failure_labels WHERE failure_mode IS NOT NULL GROUP BY failure_mode
"""

DOWNTIME_BY_FAILURE_MODE_SQL = f"""
SELECT failure_mode,
       CAST(coalesce(sum(downtime_hours), 0) AS DECIMAL(16,2)) AS total_downtime_hours,
       {sql_mean("downtime_hours", 2, 8, 2)} AS avg_downtime_hours
FROM failure_labels WHERE failure_mode IS NOT NULL GROUP BY failure_mode
"""

FAILURE_MODE_CRITICALITY_SQL = f"""
WITH m AS (
  SELECT failure_mode, CAST(count(*) AS BIGINT) AS failures,
         {sql_mean("repair_cost_usd", 2, 12, 2)} AS avg_repair_cost,
         CAST(coalesce(sum(downtime_hours), 0) AS DECIMAL(16,2)) AS total_downtime_hours
  FROM failure_labels WHERE failure_mode IS NOT NULL GROUP BY failure_mode
)
SELECT *, CAST(row_number() OVER (ORDER BY failures DESC, total_downtime_hours DESC,
                                  avg_repair_cost DESC NULLS LAST, failure_mode) AS INTEGER) AS criticality_rank
FROM m
"""

REPAIR_COST_VS_DOWNTIME_SQL = """
SELECT failure_event_id, machine_id, failure_mode, repair_cost_usd, downtime_hours FROM failure_labels
"""

DOWNTIME_PER_MACHINE_SQL = """
SELECT e.machine_id, CAST(coalesce((SELECT sum(f.downtime_hours) FROM failure_labels f
                                    WHERE f.machine_id = e.machine_id), 0) AS DECIMAL(16,2)) AS downtime_hours
FROM (SELECT DISTINCT machine_id FROM equipment_master) e
"""

REPAIR_COST_PER_MACHINE_SQL = """
SELECT e.machine_id, CAST(coalesce((SELECT sum(f.repair_cost_usd) FROM failure_labels f
                                    WHERE f.machine_id = e.machine_id), 0) AS DECIMAL(20,2)) AS repair_cost
FROM (SELECT DISTINCT machine_id FROM equipment_master) e
"""

COST_AVOIDANCE_PROJECTION_SQL = """
WITH b AS (SELECT CAST(coalesce(sum(repair_cost_usd), 0) AS DECIMAL(20,2)) AS baseline_cost FROM failure_labels)
SELECT r.reduction, b.baseline_cost,
       CAST(round(b.baseline_cost * r.reduction, 2) AS DECIMAL(22,2)) AS cost_avoided
FROM (VALUES (CAST(0.30 AS DECIMAL(3,2))), (CAST(0.50 AS DECIMAL(3,2)))) r(reduction), b
"""

CUMULATIVE_REPAIR_COST_SQL = """
WITH d AS (
  SELECT failure_timestamp AS failure_date,
         CAST(coalesce(sum(repair_cost_usd), 0) AS DECIMAL(20,2)) AS repair_cost
  FROM failure_labels WHERE failure_timestamp IS NOT NULL GROUP BY failure_timestamp
)
SELECT failure_date, repair_cost,
       CAST(sum(repair_cost) OVER (ORDER BY failure_date) AS DECIMAL(20,2)) AS cumulative_repair_cost
FROM d
"""
