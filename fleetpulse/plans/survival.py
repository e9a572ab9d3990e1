"""How long replaced components last before a reactive replacement, and when to replace
them before that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import FleetTables


def component_lives(maint: DataFrame) -> DataFrame:
    """Lives per component and length in days, and how many of them failed.

    A life runs from one replacement of a component on a machine to the next. It failed
    if the next one was reactive. Lives without a next replacement end, unfailed, at the
    latest action of the log.
    """
    replaced = maint.where(
        "machine_id is not null and action_timestamp is not null and component_replaced <> 'None'"
    )
    moments = replaced.groupBy("machine_id", "component_replaced", "action_timestamp").agg(
        F.coalesce(F.bool_or(F.col("action_type") == "Reactive"), F.lit(False)).alias("reactive")
    )
    following = Window.partitionBy("machine_id", "component_replaced").orderBy("action_timestamp")
    lives = moments.select(
        "component_replaced",
        F.col("action_timestamp").cast("date").alias("start"),
        F.lead("action_timestamp").over(following).cast("date").alias("end"),
        F.coalesce(F.lead("reactive").over(following), F.lit(False)).alias("failed"),
    )
    last = maint.agg(F.max("action_timestamp").cast("date").alias("last"))  # one row
    return (
        lives.join(F.broadcast(last))
        .groupBy("component_replaced", F.date_diff(F.coalesce("end", "last"), F.col("start")).alias("life_days"))
        .agg(F.count(F.lit(1)).alias("lives"), F.count_if("failed").alias("failed"))
    )


def survival_of(lives: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate over ``component_lives``."""
    longer = Window.partitionBy("component_replaced").orderBy(F.desc("life_days"))
    so_far = Window.partitionBy("component_replaced").orderBy("life_days")
    at_risk = lives.withColumn("at_risk", F.sum("lives").over(longer)).where("failed > 0")
    return at_risk.select(
        "component_replaced", "life_days", "at_risk", "failed",
        F.product(1 - F.col("failed") / F.col("at_risk")).over(so_far).alias("survival"),
    )


def component_survival(maint: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of component life, for preventive intervals and spare parts.

    One row per component and life length at which one failed.
    """
    return survival_of(component_lives(maint))


def preventive_intervals(maint: DataFrame) -> DataFrame:
    """The age at which replacing a component in any case costs least per day in service.

    Up to that age a failure costs a reactive replacement; at it, a planned one is due. If
    the best age equals the longest known life, replacing earlier does not pay.
    """
    lives = component_lives(maint)
    costs = maint.groupBy(F.col("component_replaced").alias("component")).agg(*[
        F.avg(F.when(F.col("action_type") == kind, F.col("cost_usd").cast("double"))).alias(name)
        for name, kind in (("planned_cost", "Preventive"), ("failure_cost", "Reactive"))
    ])
    longest = lives.groupBy("component_replaced").agg(F.max("life_days").alias("longest_life"))
    # One row per component and day of the longest life, so the windows are bounded by the calendar.
    days = longest.withColumn("day", F.explode(F.sequence(F.lit(0), "longest_life")))
    survived = survival_of(lives).select(
        F.col("component_replaced").alias("component"), F.col("life_days").alias("day"), "survival"
    )
    by_day = Window.partitionBy("component_replaced").orderBy("day")
    known = days.join(survived, (F.col("component_replaced") == F.col("component")) & (days["day"] == survived["day"]), "left")
    ages = known.select("component_replaced", "longest_life", days["day"], "survival").withColumn(
        "survival", F.coalesce(F.last("survival", ignorenulls=True).over(by_day), F.lit(1.0))
    )
    ages = ages.withColumn("in_service", F.sum("survival").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    priced = ages.join(costs, F.col("component_replaced") == F.col("component"))
    spent = F.col("planned_cost") * F.col("survival") + F.col("failure_cost") * (1 - F.col("survival"))
    cost = F.when(F.col("in_service") > 0, spent / F.col("in_service"))
    choice = F.when(cost.isNotNull(), F.struct(cost.alias("cost"), (-F.col("day")).alias("earlier")))
    best = priced.groupBy("component_replaced", "planned_cost", "failure_cost", "longest_life").agg(F.min(choice).alias("best"))
    return best.select(
        "component_replaced", "planned_cost", "failure_cost", "longest_life",
        (-F.col("best.earlier")).alias("interval_days"), F.col("best.cost").alias("cost_per_day"),
    )


def run_component_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return component_survival(FleetTables.read(spark, source_dir).maintenance)


def run_preventive_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return preventive_intervals(FleetTables.read(spark, source_dir).maintenance)


_LIVES = """
WITH moments AS (
  SELECT machine_id, component_replaced, action_timestamp,
         max(CASE WHEN action_type = 'Reactive' THEN 1 ELSE 0 END) AS reactive
  FROM maintenance_log
  WHERE machine_id IS NOT NULL AND action_timestamp IS NOT NULL AND component_replaced <> 'None' GROUP BY ALL
), lives AS (
  SELECT component_replaced, coalesce(lead(reactive) OVER w, 0) AS failed,
         date_diff('day', CAST(action_timestamp AS DATE), CAST(coalesce(
           lead(action_timestamp) OVER w, (SELECT max(action_timestamp) FROM maintenance_log)) AS DATE)) AS life_days
  FROM moments WINDOW w AS (PARTITION BY machine_id, component_replaced ORDER BY action_timestamp)
)"""

COMPONENT_SURVIVAL_SQL = f"""{_LIVES}, failures AS (
  SELECT component_replaced, CAST(life_days AS INT) AS life_days,
         (SELECT count(*) FROM lives o
          WHERE o.component_replaced = l.component_replaced AND o.life_days >= l.life_days) AS at_risk,
         CAST(sum(failed) AS BIGINT) AS failed
  FROM lives l GROUP BY component_replaced, l.life_days HAVING sum(failed) > 0
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY component_replaced ORDER BY life_days) AS survival
FROM failures
"""

PREVENTIVE_INTERVALS_SQL = f"""
WITH survived AS ({COMPONENT_SURVIVAL_SQL}),
longest AS ({_LIVES} SELECT component_replaced AS c, CAST(max(life_days) AS INT) AS longest_life FROM lives GROUP BY 1),
ages AS (
  SELECT c, longest_life, day,
         coalesce((SELECT arg_max(survival, life_days) FROM survived WHERE component_replaced = c AND life_days <= day), 1) AS s
  FROM longest, LATERAL (SELECT unnest(range(0, longest_life + 1)) AS day)
), costs AS (
  SELECT component_replaced AS k, avg(CAST(cost_usd AS DOUBLE)) FILTER (action_type = 'Preventive') AS planned_cost,
         avg(CAST(cost_usd AS DOUBLE)) FILTER (action_type = 'Reactive') AS failure_cost
  FROM maintenance_log GROUP BY 1
), priced AS (
  SELECT *, (planned_cost * s + failure_cost * (1 - s))
            / nullif((SELECT sum(b.s) FROM ages b WHERE b.c = a.c AND b.day < a.day), 0) AS cost
  FROM ages a JOIN costs ON k = c
)
SELECT c AS component_replaced, any_value(planned_cost) AS planned_cost, any_value(failure_cost) AS failure_cost,
       any_value(longest_life) AS longest_life,
       CAST(max(day) FILTER (cost <= least_cost * (1 + 1e-12)) AS INT) AS interval_days, min(cost) AS cost_per_day
FROM (SELECT *, min(cost) OVER (PARTITION BY c) AS least_cost FROM priced) GROUP BY c
"""
