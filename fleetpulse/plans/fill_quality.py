"""Is carrying the last value forward the right way to fill sensor gaps?

``fill_method_backtest`` hides known readings and estimates them again: from the last
value before a gap, from the machine's mean and from the fleet's mean.

A machine's history is cut into parts of equal length, short enough that a machine that
sends a large share of all readings is spread over many tasks. The readings move once, all
channels in a row, and are estimated from the earlier readings of their part. Only the
first readings of a part look back into earlier parts; they move again, with the last
readings of each part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timebuckets import minute_bucket_start
from ..operators.keys import spread_by
from ..sources.schemas import CHANNELS, TELEMETRY
from ..sources.tables import read_table
from .telemetry import timed_readings

GAPS = (1, 3, 9)
COUNTING_MINUTES = 30
#: Lengths that a part of a machine's history may have.
PART_MINUTES = (COUNTING_MINUTES, 60, 120, 240, 480, 1440)
BLOCK_VALUES = 1 << 16


def _machine() -> Column:
    """Never null, so that readings without a machine id join as one machine."""
    return F.coalesce(F.concat(F.lit("="), "machine_id"), F.lit(""))


def _parts(tel: DataFrame, minutes: int) -> DataFrame:
    """Timed readings with the start of the part that holds them, ``minutes`` long."""
    part = minute_bucket_start("timestamp", minutes)
    readings = timed_readings(tel).select(_machine().alias("machine"), part.alias("part"), "timestamp", *CHANNELS)
    # Never null. A join on the part adds this filter, and Spark only reuses an exchange of equal plans.
    return readings.where(F.col("part").isNotNull())


def sized_parts(tel: DataFrame, block_values: int) -> tuple[int, int]:
    """The number of timed readings, and the longest part of a machine's history, in minutes,
    that keeps the busiest machine to ``block_values`` values in a part."""
    counts = _parts(tel, COUNTING_MINUTES).groupBy("machine", "part").agg(F.count(F.lit(1)).alias("readings"))
    rows, busiest = counts.agg(F.coalesce(F.sum("readings"), F.lit(0)), F.coalesce(F.max("readings"), F.lit(0))).first()
    fitting = [m for m in PART_MINUTES if busiest * len(CHANNELS) * m <= block_values * COUNTING_MINUTES]
    return rows, max(fitting, default=COUNTING_MINUTES)


def counted_parts(tel: DataFrame, minutes: int = COUNTING_MINUTES, rows: int | None = None) -> DataFrame:
    """Per machine, channel and ``part`` of its history: the distinct ``times`` with a
    value, and the ``total`` and number of ``values``.

    The readings are counted as they are, six channels to a row. ``rows`` is their number,
    where it is known.
    """
    readings = spread_by(_parts(tel, minutes), ["machine", "part"], tel.count() if rows is None else rows)
    moments = readings.groupBy("machine", "part", "timestamp").agg(
        *[F.struct(F.count(c).alias("values"), F.sum(F.col(c).cast("double")).alias("total")).alias(c) for c in CHANNELS]
    )
    counts = [
        F.struct(
            F.lit(c).alias("channel"),
            F.count_if(F.col(c)["values"] > 0).alias("times"),
            F.sum(F.col(c)["total"]).alias("total"),
            F.sum(F.col(c)["values"]).alias("values"),
        )
        for c in CHANNELS
    ]
    return moments.groupBy("machine", "part").agg(F.array(*counts).alias("counts")).select("machine", "part", F.inline("counts"))


def readings_with_means(tel: DataFrame, block_values: int) -> DataFrame:
    """Each timed reading with the ``part`` of its machine's history and, per channel, the
    machine's mean."""
    rows, minutes = sized_parts(tel, block_values)
    sums = [F.sum(F.when(F.col("channel") == c, F.col(n))).alias(f"{c}_{n}") for c in CHANNELS for n in ("total", "values")]
    parts = counted_parts(tel, minutes, rows).groupBy("machine", "part").agg(*sums)
    machine = Window.partitionBy("machine")
    means = [(F.sum(f"{c}_total").over(machine) / F.sum(f"{c}_values").over(machine)).alias(f"{c}_mean") for c in CHANNELS]
    part = ["machine", "part"]
    # Both sides lie in as many partitions, so that the join moves no reading again.
    readings, means = spread_by(_parts(tel, minutes), part, rows), spread_by(parts.select(*part, *means), part, rows)
    return readings.withColumns({c: F.col(c).cast("double") for c in CHANNELS}).join(means, part)


def numbered_values(readings: DataFrame) -> DataFrame:
    """``readings`` with, per channel, the ``largest`` value of a time, on the ``first`` of its
    readings only, and the value's ``number`` among the part's distinct times with one, from 1."""
    same_time = Window.partitionBy("machine", "part", "timestamp")
    so_far = Window.partitionBy("machine", "part").orderBy("timestamp")
    return (
        readings.withColumn("first", F.row_number().over(same_time.orderBy("timestamp")) == 1)
        .select("*", *[F.when(F.col("first"), F.max(c).over(same_time)).alias(f"{c}_largest") for c in CHANNELS])
        .select("*", *[F.count(f"{c}_largest").over(so_far).alias(f"{c}_number") for c in CHANNELS])
    )


def channel_values(numbered: DataFrame, history: list[str], gaps: Sequence[int]) -> DataFrame:
    """One row per non-null channel value of ``numbered_values``, with its estimates from the
    earlier readings of the same ``history``."""
    earlier = Window.partitionBy(*history).orderBy("timestamp")
    same_time = Window.partitionBy(*history, "timestamp")
    known = [F.expr(f"lag({c}_largest, {gap}) IGNORE NULLS").over(earlier).alias(f"{c}_{gap}") for c in CHANNELS for gap in gaps]
    values = [
        F.struct(
            F.lit(c).alias("channel"),
            F.col(c).alias("value"),
            F.col(f"{c}_number").alias("number"),
            F.col(f"{c}_mean").alias("machine_mean"),
            *[F.max(F.when(F.col("first"), F.col(f"{c}_{gap}"))).over(same_time).alias(f"forward_{gap}") for gap in gaps],
        ).alias(c)
        for c in CHANNELS
    ]
    return numbered.select("*", *known).select(*values).select(F.inline(F.array(*CHANNELS))).where(F.col("value").isNotNull())


def fill_method_backtest(
    tel: DataFrame, gaps: Sequence[int] = GAPS, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Mean absolute error of three ways to fill a gap, per channel and gap length.

    Every known value is estimated as if it were the last of a gap of ``gap`` lost
    readings. The forward estimate is the largest value at the latest time before the
    gap; the other two are the channel's mean over the machine and over the fleet.
    ``readings`` counts the values with a forward estimate, and all three errors are
    taken over these; they are null where there are none.
    """
    spark, reach = tel.sparkSession, max(gaps)
    numbered = numbered_values(readings_with_means(tel, block_values))
    # The first values of a part look back at the last values of earlier parts.
    part = Window.partitionBy("machine", "part")
    left = [(F.count(f"{c}_largest").over(part) - F.col(f"{c}_number")).alias(f"{c}_left") for c in CHANNELS]
    at_an_end = reduce(or_, [(F.col(f"{c}_number") <= reach) | (F.col(f"{c}_left") < reach) for c in CHANNELS])
    ends = numbered.select("*", *left).where(at_an_end).select(*numbered.columns)
    estimated = channel_values(numbered, ["machine", "part"], gaps).where(F.col("number") > reach).unionByName(
        channel_values(ends, ["machine"], gaps).where(F.col("number") <= reach)
    )

    # One row per channel.
    means = timed_readings(tel).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in CHANNELS])
    fleet = means.select(F.inline(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("fleet_mean")) for c in CHANNELS])))
    estimated = estimated.join(F.broadcast(fleet), "channel")

    def error(gap: int, estimate: str) -> Column:
        known = F.col(f"forward_{gap}").isNotNull()
        return F.avg(F.when(known, F.abs(F.col("value") - F.col(estimate)))).alias(f"{estimate}_error_{gap}")

    errors = estimated.groupBy("channel").agg(
        *[F.count(f"forward_{gap}").alias(f"readings_{gap}") for gap in gaps],
        *[error(gap, estimate) for gap in gaps for estimate in (f"forward_{gap}", "machine_mean", "fleet_mean")],
    )
    channels = spark.createDataFrame([(c,) for c in CHANNELS], "channel string")
    rows = [
        F.struct(
            F.lit(gap).alias("gap"),
            F.coalesce(f"readings_{gap}", F.lit(0)).alias("readings"),
            F.col(f"forward_{gap}_error_{gap}").alias("forward_error"),
            F.col(f"machine_mean_error_{gap}").alias("machine_mean_error"),
            F.col(f"fleet_mean_error_{gap}").alias("fleet_mean_error"),
        )
        for gap in gaps
    ]
    return channels.join(errors, "channel", "left").select("channel", F.inline(F.array(*rows)))


# ---------------------------------------------------------------- jobs


def run_fill_method_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return fill_method_backtest(read_table(spark, source_dir, TELEMETRY))


# ---------------------------------------------------------------- SQL restatement

FILL_METHOD_BACKTEST_SQL = f"""
WITH readings AS (
  SELECT machine, timestamp, channel, value FROM (
    SELECT coalesce(machine_id, chr(1)) AS machine, timestamp,
           {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CHANNELS)}
    FROM sensor_telemetry WHERE timestamp IS NOT NULL
  ) UNPIVOT (value FOR channel IN ({", ".join(CHANNELS)}))
),
points AS (
  SELECT machine, channel, timestamp,
         {", ".join(f"lag(max(value), {gap}) OVER history AS forward_{gap}" for gap in GAPS)}
  FROM readings GROUP BY machine, channel, timestamp
  WINDOW history AS (PARTITION BY machine, channel ORDER BY timestamp)
),
means AS (
  SELECT *, avg(value) OVER (PARTITION BY machine, channel) AS machine_mean,
         avg(value) OVER (PARTITION BY channel) AS fleet_mean
  FROM readings
),
known AS (SELECT * FROM means JOIN points USING (machine, channel, timestamp)),
estimates AS ({" UNION ALL ".join(
    f"SELECT channel, {gap} AS gap, value, forward_{gap} AS forward, machine_mean, fleet_mean "
    f"FROM known WHERE forward_{gap} IS NOT NULL" for gap in GAPS)})
SELECT c.channel, CAST(g.gap AS INTEGER) AS gap, count(forward) AS readings,
       avg(abs(value - forward)) AS forward_error, avg(abs(value - machine_mean)) AS machine_mean_error,
       avg(abs(value - fleet_mean)) AS fleet_mean_error
FROM (SELECT unnest({list(CHANNELS)}) AS channel) c
CROSS JOIN (SELECT unnest({list(GAPS)}) AS gap) g
LEFT JOIN estimates e ON e.channel = c.channel AND e.gap = g.gap
GROUP BY ALL
"""
