"""Forward fill of newly arrived readings from each machine's last valid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.timeseries import TIME_BUCKET, forward_fill, hour_number, latest_per_hour
from ..sources.schemas import CHANNELS, TELEMETRY_SCHEMA

_CARRY = "_carry_row"


def latest_valid(c: str) -> Column:
    """A channel's latest time with a value and the largest value there, as struct (t, v)."""
    return F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("timestamp").alias("t"), F.col(c).alias("v"))))


def latest_values(rows: DataFrame) -> DataFrame:
    """One row per machine with each channel's latest valid (time, largest value)."""
    return latest_per_hour(rows, CHANNELS).groupBy("machine_id").agg(*[F.max(c).alias(c) for c in CHANNELS])


def merge_latest(known: DataFrame, newer: DataFrame) -> DataFrame:
    """The later of two tables of latest values, per machine and channel."""
    return known.unionByName(newer).groupBy("machine_id").agg(*[F.max(c).alias(c) for c in CHANNELS])


def fill_from(
    rows: DataFrame, known: DataFrame, keep_bucket: bool = False, hours: DataFrame | None = None
) -> DataFrame:
    """``rows`` forward-filled as if the latest values in ``known`` were readings of theirs.

    ``hours`` has the latest values of every machine and hour in ``rows``, as given by
    ``latest_per_hour``; with it the rows are read only once.
    """
    # One extra reading per channel, at the time of its last valid value.
    readings = [
        F.struct(
            F.col(c)["t"].alias("timestamp"),
            *[(F.col(c)["v"] if o == c else F.lit(None).cast(TELEMETRY_SCHEMA[o].dataType)).alias(o) for o in CHANNELS],
        )
        for c in CHANNELS
    ]
    carried = known.select("machine_id", F.inline(F.array(*readings))).where(F.col("timestamp").isNotNull())
    if hours is not None:
        found = hours.select("machine_id", F.col("hour_timestamp").alias("timestamp"), *[F.col(c)["v"].alias(c) for c in CHANNELS])
        # Values of one channel and hour are the same in both tables.
        latest = found.unionByName(carried).groupBy("machine_id", hour_number("timestamp").alias(TIME_BUCKET)).agg(
            *[F.max(c).alias(c) for c in CHANNELS]
        )
        return forward_fill(rows, CHANNELS, bucket_minutes=60, keep_bucket=keep_bucket, latest=latest)
    combined = rows.withColumn(_CARRY, F.lit(None).cast("boolean")).unionByName(
        carried.withColumn(_CARRY, F.lit(True)), allowMissingColumns=True
    )
    return forward_fill(combined, CHANNELS, keep_bucket=keep_bucket).where(F.col(_CARRY).isNull()).drop(_CARRY)
