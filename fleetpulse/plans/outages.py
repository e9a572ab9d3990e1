"""Sensor outages: stretches without any sensor value, and how many machines share them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timebuckets import minute_bucket_start
from ..operators.keys import spread_by
from ..operators.ordering import sequence_numbers
from ..operators.timeseries import BUCKET_MINUTES, running_aggregate
from ..sources.schemas import CHANNELS
from ..sources.tables import FleetTables

#: Stands for the end of an outage that has not ended.
FAR_FUTURE = "TIMESTAMP_NTZ '9999-01-01 00:00:00'"


def outage_runs(tel: DataFrame, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Longest runs of a machine's moments at which no reading has any sensor value.

    The moments of a run share the machine's next moment with a value, which names the
    run. It is looked up within a few minutes first; only the pieces of runs and one row
    per machine and bucket are then followed through a machine's history.
    """
    timed = tel.where("timestamp is not null and machine_id is not null")
    alive = reduce(or_, [F.col(c).isNotNull() for c in CHANNELS])
    readings = timed.select(
        "machine_id", minute_bucket_start("timestamp", bucket_minutes).alias("bucket"), "timestamp", alive.alias("alive")
    )
    moments = (
        # One exchange serves the grouping and both windows.
        spread_by(readings, ["machine_id", "bucket"], tel.count())
        .groupBy("machine_id", "bucket", "timestamp")
        .agg(F.max("alive").alias("alive"))
    )
    bucket = Window.partitionBy("machine_id", "bucket")
    backwards = bucket.orderBy(F.desc("timestamp")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.when(F.col("alive"), F.col("timestamp"))
    pieces = (
        moments.withColumns({"next_valid": F.min(valid).over(backwards), "first_valid": F.min(valid).over(bucket)})
        .where(~F.col("alive") | (F.col("timestamp") == F.col("first_valid")))
        .groupBy("machine_id", "bucket", "next_valid")
        .agg(F.min(F.when(~F.col("alive"), F.col("timestamp"))).alias("start"), F.count_if(~F.col("alive")).alias("lost"))
    )
    history = (
        Window.partitionBy("machine_id")
        .orderBy(F.desc("bucket"), F.desc_nulls_first("next_valid"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        pieces.withColumn("recovered_at", F.min("next_valid").over(history))
        .where("lost > 0")
        .groupBy("machine_id", "recovered_at")
        .agg(F.min("start").alias("outage_start"), F.sum("lost").alias("lost_readings"))
        .select("machine_id", "outage_start", "recovered_at", "lost_readings")
    )


def with_other_machines(outages: DataFrame) -> DataFrame:
    """Add the number of other machines that are out at some moment of each outage.

    A network fault takes thousands of machines out at once, so outages are counted and
    never paired. Of each machine, take the outages that begin before this one ends and
    whose predecessor ended by the time this one begins. Without those that had ended by
    then themselves, one is left if the machine was out meanwhile, and none otherwise.

    The first number has two conditions. Outages are numbered by the first; the numbers
    below a given one are a union of aligned blocks, one per set bit, and within a block
    a running count over time answers the second.
    """
    columns = outages.columns
    previous = F.lag("recovered_at").over(Window.partitionBy("machine_id").orderBy("outage_start"))
    end = F.coalesce("recovered_at", F.expr(FAR_FUTURE)) - F.expr("INTERVAL '0.000001' SECOND")
    events = outages.withColumn("previous", previous).select(
        *columns,
        F.inline(
            F.array(
                F.struct(F.col("previous").alias("place"), F.lit(False).alias("asks"), F.col("outage_start").alias("moment")),
                F.struct(F.col("outage_start").alias("place"), F.lit(True).alias("asks"), end.alias("moment")),
            )
        ),
    )
    numbered = sequence_numbers(events, [F.asc_nulls_first("place"), F.col("asks")], "number")
    bits = (numbered.agg(F.max("number")).first()[0] or 1).bit_length()
    in_blocks = (
        numbered.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))))
        .withColumn("block", F.expr("shiftright(number, level)"))
        # Only even blocks are ever asked for: the left neighbours of odd ones.
        .where((F.col("block") % 2 == 1) == F.col("asks"))
        .select(
            *columns, "asks", "moment",
            ((F.col("block") - F.col("asks").cast("int")) * 64 + F.col("level")).alias("block"),
            F.when(F.col("asks"), 0).otherwise(1).alias("weight"),
        )
    )
    ended = numbered.where("asks").select(
        *columns,
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("asks"), F.col("outage_start").alias("moment"), F.lit(0).alias("weight")),
                F.struct(F.lit(False).alias("asks"), F.col("recovered_at").alias("moment"), F.lit(-1).alias("weight")),
            )
        ),
        F.lit(-1).cast("bigint").alias("block"),
    )
    counted = running_aggregate(
        in_blocks.unionByName(ended.where("moment is not null")), "block", "moment", {"machines": ("sum", F.col("weight"))}
    )
    return counted.where("asks").groupBy(*columns).agg((F.sum("machines") - 1).alias("other_machines"))


def sensor_outages(tel: DataFrame) -> DataFrame:
    """Each sensor outage with its length and the number of other machines out meanwhile.

    Many machines out at once point to the network, a single one to its logger. An outage
    lasts until the machine's next moment with a sensor value, or without end; re-sent
    readings change nothing. Readings without a time or machine are left out.
    """
    return with_other_machines(outage_runs(tel))


def run_sensor_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_outages(FleetTables.read(spark, source_dir).telemetry)


# ---------------------------------------------------------------- SQL restatement

SENSOR_OUTAGES_SQL = f"""
WITH moments AS (
  SELECT machine_id, timestamp AS t, bool_or({" OR ".join(f"{c} IS NOT NULL" for c in CHANNELS)}) AS alive
  FROM sensor_telemetry WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), followed AS (
  SELECT *, min(t) FILTER (alive) OVER (PARTITION BY machine_id ORDER BY t
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at FROM moments
), outages AS (
  SELECT machine_id, min(t) AS outage_start, recovered_at, count(*) AS lost_readings
  FROM followed WHERE NOT alive GROUP BY machine_id, recovered_at
)
SELECT *, (SELECT count(DISTINCT b.machine_id) FROM outages b WHERE b.machine_id <> a.machine_id
           AND b.outage_start < coalesce(a.recovered_at, TIMESTAMP '9999-01-01')
           AND a.outage_start < coalesce(b.recovered_at, TIMESTAMP '9999-01-01')) AS other_machines
FROM outages a
"""
