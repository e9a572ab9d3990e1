"""Gap-free row numbers over a global order, without a single-task window.

``row_number().over(Window.orderBy(...))`` without a partition moves every
row into one task. ``sequence_numbers`` instead range-partitions the rows by
the order (Spark samples the keys, so partitions are even however skewed the
keys are), numbers rows within each partition, and adds the row count of all
earlier partitions. The offset table has one row per partition, a size bound
that does not grow with the data, so it is broadcast.

The order must be total (end it with a unique key) for the numbers to be
repeatable; rows equal in every order column are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.snapshots import written_once

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def sequence_numbers(
    df: DataFrame, order: list[Column], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name`` numbering the rows 1..n in ``order`` (ascending positions, no gaps)."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return arrival_numbers(df.repartitionByRange(n, *order).sortWithinPartitions(*order), name)


def arrival_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` numbering the rows 1..n as they come, without moving or sorting them."""
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    # Counting and numbering must see the same partitions. Range boundaries are sampled
    # and files may be split anew whenever a plan runs, so its result is stored first.
    tagged = written_once(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + position + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank 1, 2, 3 ... over a result whose size is bounded by a label set.

    For outputs with one row per failure mode or sensor channel, where a
    single-task window is cheaper than a distributed numbering.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
