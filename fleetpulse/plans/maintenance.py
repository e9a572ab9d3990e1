"""Maintenance measures: workload, spend and the reactive share per machine, type and priority.

"Reactive" work is the action type exactly ``Reactive``; ``Preventive`` and
``Inspection`` are proactive. Inputs count as given, repeats included.
Per-machine results list every registered machine; child rows match the
register exactly, so orphan and null machine ids drop out.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import dec, exact_mean, ratio_of_counts, ratio_of_decimals, sum_or_zero
from ..functions.sqltext import sql_mean, sql_rounded_quotient
from ..operators.keys import attach, greatest_per_machine, registered_machines
from ..sources.schemas import EQUIPMENT, FAILURES, MAINTENANCE
from ..sources.tables import read_table
from .reliability import failures_per_machine

PROACTIVE_TYPES = ("Preventive", "Inspection")
REACTIVE_TYPE = "Reactive"
NO_COMPONENT = "None"  # the log's text for "nothing was replaced"; not a null


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def actions_per_machine(maint: DataFrame) -> DataFrame:
    """Per maintained machine id: all, preventive and reactive actions, and spend."""
    return maint.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(_is("action_type", "Preventive")).alias("preventive_actions"),
        F.count_if(_is("action_type", REACTIVE_TYPE)).alias("reactive_actions"),
        F.sum("cost_usd").alias("maintenance_cost"),
        F.var_samp("cost_usd").alias("cost_var_samp"),
    )


def maintenance_count_per_machine(maint: DataFrame, equip: DataFrame) -> DataFrame:
    """Maintenance actions per registered machine, 0 without any."""
    per = actions_per_machine(maint).select("machine_id", "actions")
    return attach(registered_machines(equip), per, {"actions": F.lit(0).cast("bigint")})


def component_replacement_frequency(maint: DataFrame) -> DataFrame:
    """Replacements per component, leaving out null and the text 'None'."""
    return (
        maint.where(
            F.col("component_replaced").isNotNull() & (F.col("component_replaced") != NO_COMPONENT)
        )
        .groupBy("component_replaced")
        .agg(F.count(F.lit(1)).alias("replacements"))
    )


def maintenance_cost_by_action_type(maint: DataFrame) -> DataFrame:
    """Spend per action type and its share of all spend.

    The share divides by a window total over the per-type table, one row per
    action type label.
    """
    per_type = maint.groupBy("action_type").agg(sum_or_zero("cost_usd", 20, 2).alias("total_cost"))
    everything = F.sum("total_cost").over(Window.partitionBy())
    return per_type.withColumn("cost_share", ratio_of_decimals(F.col("total_cost"), everything))


def maintenance_cost_variance(maint: DataFrame, equip: DataFrame) -> DataFrame:
    """Each machine's maintenance spend against the fleet mean, and the spread of its action costs.

    ``variance_from_fleet`` is the machine's total minus the mean total over
    all registered machines; ``cost_var_samp`` is the sample variance of its
    action costs. The fleet mean is a scalar subquery, not a single-task window.
    """
    per = actions_per_machine(maint).select("machine_id", "maintenance_cost", "cost_var_samp")
    totals = attach(registered_machines(equip), per).select(
        "machine_id",
        F.coalesce("maintenance_cost", F.lit(0)).cast(dec(20, 2)).alias("total_cost"),
        "cost_var_samp",
    )
    fleet_avg = totals.agg(exact_mean("total_cost", 2, 20)).scalar()
    return totals.select(
        "machine_id",
        "total_cost",
        fleet_avg.alias("fleet_avg_cost"),
        (F.col("total_cost") - fleet_avg).cast(dec(21, 2)).alias("variance_from_fleet"),
        "cost_var_samp",
    )


def strategy_of(action_type: Column) -> Column:
    """'proactive', 'reactive' or null for an action type."""
    return (
        F.when(action_type.isin(*PROACTIVE_TYPES), F.lit("proactive"))
        .when(action_type == REACTIVE_TYPE, F.lit("reactive"))
    )


def maintenance_strategy_split(maint: DataFrame) -> DataFrame:
    """Share of actions per action type, labelled proactive or reactive."""
    per_type = maint.groupBy("action_type").agg(F.count(F.lit(1)).alias("actions"))
    everything = F.sum("actions").over(Window.partitionBy())
    return per_type.select(
        "action_type",
        strategy_of(F.col("action_type")).alias("strategy"),
        "actions",
        ratio_of_counts(F.col("actions"), everything).alias("action_share"),
    )


def priority_alignment(maint: DataFrame, equip: DataFrame) -> DataFrame:
    """Reactive share of maintenance per maintenance-priority class."""
    priority = greatest_per_machine(equip, "maintenance_priority")
    per = actions_per_machine(maint).select("machine_id", "actions", "reactive_actions")
    machines = priority.join(per, "machine_id", "left")
    return machines.groupBy("maintenance_priority").agg(
        F.count(F.lit(1)).alias("machines"),
        F.coalesce(F.sum("reactive_actions"), F.lit(0)).cast("bigint").alias("reactive_actions"),
        F.coalesce(F.sum("actions"), F.lit(0)).cast("bigint").alias("total_actions"),
    ).withColumn("reactive_ratio", ratio_of_counts(F.col("reactive_actions"), F.col("total_actions")))


def maintenance_impact_on_downtime(maint: DataFrame, fail: DataFrame, equip: DataFrame) -> DataFrame:
    """Preventive and reactive action counts beside failure downtime, per registered machine.

    Both logs are reduced to one row per machine before they meet, so a
    failure counts once however many actions its machine has.
    """
    acts = actions_per_machine(maint).select("machine_id", "preventive_actions", "reactive_actions")
    down = failures_per_machine(fail).select("machine_id", "downtime_hours")
    joined = attach(attach(registered_machines(equip), acts), down)
    return joined.select(
        "machine_id",
        F.coalesce("preventive_actions", F.lit(0)).cast("bigint").alias("preventive_actions"),
        F.coalesce("reactive_actions", F.lit(0)).cast("bigint").alias("reactive_actions"),
        F.coalesce("downtime_hours", F.lit(0)).cast(dec(16, 2)).alias("downtime_hours"),
    )


def target_scorecard(
    fail: DataFrame,
    maint: DataFrame,
    reactive_target: Decimal | float = Decimal("0.20"),
    safety_stock_target: Decimal | float | None = None,
) -> DataFrame:
    """The fleet's failure, downtime and reactive-maintenance actuals beside the targets, one row."""
    target = F.lit(Decimal(str(reactive_target))).cast(dec(5, 4))
    stock = (
        F.lit(None) if safety_stock_target is None else F.lit(Decimal(str(safety_stock_target)))
    ).cast(dec(5, 4))
    work = maint.agg(
        F.struct(
            F.count(F.lit(1)).alias("total"),
            F.count_if(_is("action_type", REACTIVE_TYPE)).alias("reactive"),
        )
    ).scalar()
    actual = fail.agg(
        F.count(F.lit(1)).alias("unplanned_failure_baseline"),
        exact_mean("downtime_hours", 2, 8).alias("avg_downtime_hours"),
    )
    ratio = ratio_of_counts(work["reactive"], work["total"])
    return actual.select(
        "unplanned_failure_baseline",
        "avg_downtime_hours",
        work["total"].alias("total_actions"),
        ratio.alias("reactive_ratio"),
        target.alias("reactive_target"),
        (F.lit(1) - target).cast(dec(5, 4)).alias("proactive_target"),
        (ratio - target).cast(dec(6, 4)).alias("reactive_gap"),
        stock.alias("safety_stock_target"),
    )


LOOKBACK_DAYS = 30


def maintenance_before_failure(maint: DataFrame, fail: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The maintenance a machine received in the days before each of its failures.

    One row per failure event with a machine and a date (copies of an event
    collapse). Actions count when their machine matches exactly and they fall
    on one of the ``lookback_days`` days before the failure day; repeats
    count as given. ``days_since_preventive`` is the number of days from the
    latest preventive action in that window to the failure day, null without
    one; ``maintenance_cost`` sums the non-null costs, 0 without any.

    The log is reduced to one row per machine and day before the range join
    with the failures, so each event meets at most ``lookback_days`` rows.
    """
    per_day = (
        maint.where(F.col("machine_id").isNotNull() & F.col("action_timestamp").isNotNull())
        .groupBy("machine_id", F.col("action_timestamp").cast("date").alias("_day"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(_is("action_type", "Preventive")).alias("_prev"),
            F.count_if(_is("action_type", REACTIVE_TYPE)).alias("_react"),
            F.sum("cost_usd").alias("_cost"),
        )
    )
    events = (
        fail.where(F.col("machine_id").isNotNull() & F.col("failure_timestamp").isNotNull())
        .select(
            "failure_event_id",
            F.col("machine_id").alias("_m"),
            "failure_mode",
            F.col("failure_timestamp").alias("failure_date"),
        )
        .dropDuplicates(["failure_event_id"])
    )
    in_window = (
        (events["_m"] == per_day["machine_id"])
        & (per_day["_day"] >= F.date_sub(events["failure_date"], lookback_days))
        & (per_day["_day"] < events["failure_date"])
    )
    grouped = events.join(per_day, in_window, "left").groupBy("failure_event_id", "_m", "failure_mode", "failure_date")
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("actions"),
        F.coalesce(F.sum("_prev"), F.lit(0)).cast("bigint").alias("preventive_actions"),
        F.coalesce(F.sum("_react"), F.lit(0)).cast("bigint").alias("reactive_actions"),
        F.coalesce(F.sum("_cost"), F.lit(0)).cast(dec(20, 2)).alias("maintenance_cost"),
        F.max(F.when(F.col("_prev") > 0, F.col("_day"))).alias("_last_preventive"),
    ).select(
        "failure_event_id",
        F.col("_m").alias("machine_id"),
        "failure_mode",
        "failure_date",
        "actions",
        "preventive_actions",
        "reactive_actions",
        "maintenance_cost",
        F.datediff("failure_date", "_last_preventive").alias("days_since_preventive"),
    )


# ---------------------------------------------------------------- jobs


def _maint(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, MAINTENANCE)


def _equip(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, EQUIPMENT)


def run_maintenance_count_per_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_count_per_machine(_maint(spark, source_dir), _equip(spark, source_dir))


def run_component_replacement_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return component_replacement_frequency(_maint(spark, source_dir))


def run_maintenance_cost_by_action_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_cost_by_action_type(_maint(spark, source_dir))


def run_maintenance_cost_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_cost_variance(_maint(spark, source_dir), _equip(spark, source_dir))


def run_maintenance_strategy_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_strategy_split(_maint(spark, source_dir))


def run_priority_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return priority_alignment(_maint(spark, source_dir), _equip(spark, source_dir))


def run_maintenance_impact_on_downtime(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_impact_on_downtime(
        _maint(spark, source_dir), read_table(spark, source_dir, FAILURES), _equip(spark, source_dir)
    )


def run_target_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return target_scorecard(read_table(spark, source_dir, FAILURES), _maint(spark, source_dir))


def run_maintenance_before_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_before_failure(_maint(spark, source_dir), read_table(spark, source_dir, FAILURES))


# ---------------------------------------------------------------- SQL restatements

_MACHINES = "(SELECT DISTINCT machine_id FROM equipment_master)"

MAINTENANCE_COUNT_PER_MACHINE_SQL = f"""
SELECT e.machine_id, CAST((SELECT count(*) FROM maintenance_log m WHERE m.machine_id = e.machine_id) AS BIGINT) AS actions
FROM {_MACHINES} e
"""

COMPONENT_REPLACEMENT_FREQUENCY_SQL = """
SELECT component_replaced, CAST(count(*) AS BIGINT) AS replacements
FROM maintenance_log WHERE component_replaced IS NOT NULL AND component_replaced <> 'None'
GROUP BY component_replaced
"""

MAINTENANCE_COST_BY_ACTION_TYPE_SQL = f"""
WITH t AS (SELECT action_type, CAST(coalesce(sum(cost_usd), 0) AS DECIMAL(20,2)) AS total_cost
           FROM maintenance_log GROUP BY action_type)
SELECT action_type, total_cost,
       {sql_rounded_quotient("total_cost", "(SELECT sum(total_cost) FROM t)", 4, 5, 2, 2)} AS cost_share
FROM t
"""

MAINTENANCE_COST_VARIANCE_SQL = f"""
WITH per AS (
  SELECT e.machine_id,
         CAST(coalesce((SELECT sum(cost_usd) FROM maintenance_log m WHERE m.machine_id = e.machine_id), 0)
              AS DECIMAL(20,2)) AS total_cost,
         (SELECT var_samp(cost_usd) FROM maintenance_log m WHERE m.machine_id = e.machine_id) AS cost_var_samp
  FROM {_MACHINES} e
), fleet AS (SELECT {sql_mean("total_cost", 2, 20, 2)} AS fleet_avg_cost FROM per)
SELECT machine_id, total_cost, fleet_avg_cost,
       CAST(total_cost - fleet_avg_cost AS DECIMAL(21,2)) AS variance_from_fleet, cost_var_samp
FROM per, fleet
"""

MAINTENANCE_STRATEGY_SPLIT_SQL = f"""
SELECT action_type,
       CASE WHEN action_type IN ('Preventive', 'Inspection') THEN 'proactive'
            WHEN action_type = 'Reactive' THEN 'reactive' END AS strategy,
       CAST(count(*) AS BIGINT) AS actions,
       {sql_rounded_quotient("count(*)", "(SELECT count(*) FROM maintenance_log)", 4, 5)} AS action_share
FROM maintenance_log GROUP BY action_type
"""

PRIORITY_ALIGNMENT_SQL = f"""
WITH p AS (SELECT machine_id, max(maintenance_priority) AS maintenance_priority
           FROM equipment_master GROUP BY machine_id),
a AS (SELECT p.maintenance_priority, p.machine_id,
             (SELECT count(*) FROM maintenance_log m WHERE m.machine_id = p.machine_id) AS actions,
             (SELECT count(*) FROM maintenance_log m WHERE m.machine_id = p.machine_id
                                                      AND m.action_type = 'Reactive') AS reactive
      FROM p)
SELECT maintenance_priority, CAST(count(*) AS BIGINT) AS machines,
       CAST(sum(reactive) AS BIGINT) AS reactive_actions, CAST(sum(actions) AS BIGINT) AS total_actions,
       {sql_rounded_quotient("sum(reactive)", "sum(actions)", 4, 5)} AS reactive_ratio
FROM a GROUP BY maintenance_priority
"""

MAINTENANCE_IMPACT_ON_DOWNTIME_SQL = f"""
SELECT e.machine_id,
  CAST((SELECT count(*) FROM maintenance_log m WHERE m.machine_id = e.machine_id AND m.action_type = 'Preventive') AS BIGINT) AS preventive_actions,
  CAST((SELECT count(*) FROM maintenance_log m WHERE m.machine_id = e.machine_id AND m.action_type = 'Reactive') AS BIGINT) AS reactive_actions,
  CAST(coalesce((SELECT sum(downtime_hours) FROM failure_labels f WHERE f.machine_id = e.machine_id), 0) AS DECIMAL(16,2)) AS downtime_hours
FROM {_MACHINES} e
"""

TARGET_SCORECARD_SQL = f"""
WITH f AS (SELECT CAST(count(*) AS BIGINT) AS n, {sql_mean("downtime_hours", 2, 8, 2)} AS avg_down FROM failure_labels),
m AS (SELECT count(*) AS total, count(*) FILTER (WHERE action_type = 'Reactive') AS reactive FROM maintenance_log),
r AS (SELECT {sql_rounded_quotient("reactive", "total", 4, 5)} AS ratio, total FROM m)
SELECT f.n AS unplanned_failure_baseline, f.avg_down AS avg_downtime_hours,
       CAST(r.total AS BIGINT) AS total_actions, r.ratio AS reactive_ratio,
       CAST(0.20 AS DECIMAL(5,4)) AS reactive_target, CAST(0.80 AS DECIMAL(5,4)) AS proactive_target,
       CAST(r.ratio - 0.20 AS DECIMAL(6,4)) AS reactive_gap, CAST(NULL AS DECIMAL(5,4)) AS safety_stock_target
FROM f, r
"""

MAINTENANCE_BEFORE_FAILURE_SQL = """
WITH f AS (
  SELECT DISTINCT ON (failure_event_id) failure_event_id, machine_id, failure_mode, failure_timestamp AS failure_date
  FROM failure_labels WHERE machine_id IS NOT NULL AND failure_timestamp IS NOT NULL
),
m AS (SELECT machine_id, CAST(action_timestamp AS DATE) AS day, action_type, cost_usd
      FROM maintenance_log WHERE machine_id IS NOT NULL AND action_timestamp IS NOT NULL)
SELECT f.failure_event_id, f.machine_id, f.failure_mode, f.failure_date,
       CAST(count(m.day) AS BIGINT) AS actions,
       CAST(count(m.day) FILTER (WHERE m.action_type = 'Preventive') AS BIGINT) AS preventive_actions,
       CAST(count(m.day) FILTER (WHERE m.action_type = 'Reactive') AS BIGINT) AS reactive_actions,
       CAST(coalesce(sum(m.cost_usd), 0) AS DECIMAL(20,2)) AS maintenance_cost,
       CAST(f.failure_date - max(m.day) FILTER (WHERE m.action_type = 'Preventive') AS INTEGER) AS days_since_preventive
FROM f LEFT JOIN m ON m.machine_id = f.machine_id
   AND m.day >= f.failure_date - INTERVAL 30 DAY AND m.day < f.failure_date
GROUP BY f.failure_event_id, f.machine_id, f.failure_mode, f.failure_date
"""
