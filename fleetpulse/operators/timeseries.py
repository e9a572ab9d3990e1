"""Per-machine running aggregates over time: forward fill and gap labels.

A running aggregate per machine ("the last valid value so far", "how many
valid values so far") is naturally a window partitioned by machine. On a
cluster that puts each machine's whole history in one task, and a single
high-rate machine (a test rig sending a third of all rows) would stall the
job. Both aggregates here are associative, so they are computed in two
levels instead:

1. within each (machine, time bucket) window partition, ordered by time;
2. across buckets, from a per-bucket summary that is a small fraction of the
   data: each bucket receives the aggregate of all earlier buckets of its
   machine as a *seed row* that sorts before its first reading.

The seeds are unioned into the readings, so the readings go through exactly
one shuffle, hash-partitioned by (machine, bucket). Buckets are ten minutes
wide, so that even a machine that sends a large share of all rows is spread
over thousands of small window partitions. Null machine ids form one machine
of their own, as in SQL grouping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.timebuckets import check_tiles_day, minute_bucket_start

#: Width of a time bucket: the largest stretch of one machine that a task handles at once.
BUCKET_MINUTES = 10

#: The column with the number of a reading's bucket, where ``forward_fill`` keeps it.
TIME_BUCKET = "_time_bucket"

_AGGREGATES = {"max": F.max, "sum": F.sum}
_SEED_FLAG = "_seed_row"
_MICROS = "_micros_in_bucket"


def running_aggregate(
    df: DataFrame,
    key: str,
    ts: str,
    measures: Mapping[str, tuple[str, Column]],
    bucket_minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Add one running aggregate column per measure.

    ``measures`` maps an output column name to ``(kind, expression)``, where
    kind is ``"max"`` or ``"sum"`` and the expression is evaluated on each row.
    The value on a row aggregates the expression over every row of the same
    ``key`` whose ``ts`` is at or before the row's own (rows at the same time
    are peers and share the value). Rows with a null ``ts`` must be removed
    beforehand.
    """
    bucket = "_time_bucket"
    rows = df.withColumn(bucket, minute_bucket_start(ts, bucket_minutes))
    columns = list(rows.columns)

    # One summary row per (key, bucket), pre-aggregated on the map side.
    per_bucket = rows.groupBy(key, bucket).agg(
        *[_AGGREGATES[kind](expr).alias(name) for name, (kind, expr) in measures.items()]
    )
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_bucket.select(
        key,
        bucket,
        *[
            _AGGREGATES[kind](F.col(name)).over(earlier).alias(f"_seed_{name}")
            for name, (kind, _) in measures.items()
        ],
        F.lit(True).alias(_SEED_FLAG),
    )

    combined = rows.unionByName(seeds, allowMissingColumns=True)
    is_seed = F.col(_SEED_FLAG).isNotNull()
    within = Window.partitionBy(key, bucket).orderBy(F.col(ts).asc_nulls_first())
    out = combined.select(
        *columns,
        *[
            _AGGREGATES[kind](F.when(is_seed, F.col(f"_seed_{name}")).otherwise(expr))
            .over(within)
            .alias(name)
            for name, (kind, expr) in measures.items()
        ],
        F.col(_SEED_FLAG),
    ).where(F.col(_SEED_FLAG).isNull())
    return out.select(*df.columns, *measures.keys())


_LONG_LIMIT = 2**63 - 1


def _key_width(dtype: DecimalType) -> tuple[int, int]:
    return 10 ** (dtype.precision + 1), 10**dtype.precision


def _place(ts: str, minutes: int) -> tuple[Column, Column]:
    """The number of the ``minutes``-wide bucket that holds ``ts``, and the microseconds
    since the bucket began. Plain numbers from the wall clock cost far less per row than
    building the bucket's own timestamp."""
    minute = F.hour(ts) * 60 + F.minute(ts)
    days = F.unix_date(F.col(ts).cast("date")).cast("long")
    second = (F.date_part(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("long")
    return days * (1440 // minutes) + F.floor(minute / minutes), minute % minutes * F.lit(60_000_000).cast("long") + second


def hour_number(ts: str) -> Column:
    """Whole hours of the wall clock since 1970."""
    return _place(ts, 60)[0]


def _bucket_key(micros: str, channel: str, dtype: DecimalType) -> Column:
    """A ``long`` ordering a bucket's valid readings by time, then by value.

    ``micros since bucket start * 10^(p+1) + unscaled(value) + 10^p``; the low
    p+1 digits hold the value shifted to be non-negative. A plain long, unlike
    a struct, is pre-aggregated by a hash aggregate. Null when the channel is.
    """
    width, offset = _key_width(dtype)
    unscaled = (F.col(channel) * F.lit(10**dtype.scale)).cast("long")
    return F.col(micros) * F.lit(width) + unscaled + F.lit(offset)


def _value_of_bucket_key(key: Column, dtype: DecimalType) -> Column:
    width, offset = _key_width(dtype)
    return ((F.pmod(key, F.lit(width)) - F.lit(offset)) / F.lit(10**dtype.scale)).cast(dtype)


def latest_per_hour(df: DataFrame, channels: Sequence[str], key: str = "machine_id", ts: str = "timestamp") -> DataFrame:
    """One row per key and hour (``hour_timestamp``) with each channel's latest valid time
    and the largest value there, as struct ``(t, v)``; null without a valid value.

    The hash aggregate over a long needs no sort of the rows.
    """
    hour = "hour_timestamp"
    types = {c: df.schema[c].dataType for c in channels}
    number, micros = _place(ts, 60)
    found = df.select(key, *channels, number.alias("_hour_number"), micros.alias(_MICROS)).groupBy(key, "_hour_number").agg(
        *[F.max(_bucket_key(_MICROS, c, types[c])).alias(c) for c in channels]
    )
    found = found.withColumn(hour, F.timestamp_add("HOUR", F.col("_hour_number"), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")))

    def latest(c: str) -> Column:
        micros = F.expr(f"{c} div {_key_width(types[c])[0]}")
        time = F.timestamp_add("MICROSECOND", micros, F.col(hour))
        return F.when(F.col(c).isNotNull(), F.struct(time.alias("t"), _value_of_bucket_key(F.col(c), types[c]).alias("v")))

    return found.select(key, hour, *[latest(c).alias(c) for c in channels])


def forward_fill(
    df: DataFrame,
    channels: Sequence[str],
    key: str = "machine_id",
    ts: str = "timestamp",
    bucket_minutes: int = BUCKET_MINUTES,
    time_major: bool = False,
    keep_bucket: bool = False,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Carry each channel's last valid value forward within its key.

    For a row at time t the filled value is the largest non-null value at the
    latest time at or before t where the key has one; null before the key's
    first valid value. Channels fill independently and over gaps of any
    length; every row is kept and the other columns pass through unchanged.
    The result does not depend on row order or file split. Rows with a null
    ``ts`` must be removed beforehand.

    Each bucket's last valid value per channel is found by a hash aggregate
    over a long key and carried across buckets by a window over the small
    per-bucket table; it enters the bucket's window as a seed row whose
    time is null, so it sorts first and loses to any valid reading of the
    bucket. Channels are decimals whose key fits a long for the bucket width
    (at most 8 digits for hourly buckets).

    With ``time_major`` the readings are range-partitioned by (bucket, key)
    instead of hashed: each task then holds a contiguous stretch of time, so
    a table written partitioned by date gets a few large files per date whose
    time statistics let later time filters skip files. The range bounds cost
    one sampling pass over the input.

    ``keep_bucket`` adds the column ``TIME_BUCKET``. All readings of a key and bucket are
    in one partition, so sums per key and bucket need no further exchange.

    ``latest`` has the last valid values of each key and ``TIME_BUCKET``, where they are
    known already: then the readings are not read a first time to find them. Buckets
    without readings may be among them, and carry their values on.
    """
    types = {c: df.schema[c].dataType for c in channels}
    for c, t in types.items():
        width, offset = _key_width(t) if isinstance(t, DecimalType) else (0, 0)
        span = bucket_minutes * 60 * 1_000_000
        if not isinstance(t, DecimalType) or span * width + 2 * offset > _LONG_LIMIT:
            raise TypeError(f"channel {c} of type {t} does not fit a {bucket_minutes}-minute bucket key")
    bucket = TIME_BUCKET
    check_tiles_day(bucket_minutes)
    number, micros = _place(ts, bucket_minutes)

    if latest is None:
        latest = df.select(key, *channels, number.alias(bucket), micros.alias(_MICROS)).groupBy(key, bucket).agg(
            *[F.max(_bucket_key(_MICROS, c, types[c])).alias(f"_last_{c}") for c in channels]
        )
        values = {c: _value_of_bucket_key(F.col(f"_last_{c}"), types[c]) for c in channels}
    else:
        values = {c: F.col(c) for c in channels}
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    seeds = latest.select(
        key,
        bucket,
        *[F.last(value, ignorenulls=True).over(earlier).alias(c) for c, value in values.items()],
        F.lit(True).alias(_SEED_FLAG),
    )

    combined = df.withColumn(bucket, number).unionByName(seeds, allowMissingColumns=True)
    parts = [F.col(bucket), F.col(key)]
    combined = combined.repartitionByRange(*parts) if time_major else combined.repartition(*parts)

    # Readings of one time share their largest value; then the last value so far is the fill.
    # Both windows use the same partitions and order, so the rows are moved and sorted once.
    same_time = Window.partitionBy(key, bucket, ts)
    so_far = Window.partitionBy(key, bucket).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    largest = combined.select(
        *df.columns, bucket, _SEED_FLAG, *[F.max(c).over(same_time).alias(f"_largest_{c}") for c in channels]
    )
    kept = [*df.columns, bucket] if keep_bucket else df.columns
    filled = largest.select(
        *kept,
        *[F.last(f"_largest_{c}", ignorenulls=True).over(so_far).alias(f"_filled_{c}") for c in channels],
        _SEED_FLAG,
    ).where(F.col(_SEED_FLAG).isNull())
    return filled.select(*[F.col(f"_filled_{c}").alias(c) if c in channels else F.col(c) for c in kept])


def valid_counts(
    df: DataFrame,
    channels: Mapping[str, str],
    key: str = "machine_id",
    ts: str = "timestamp",
    bucket_minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Running count of non-null values per channel within each key.

    ``channels`` maps an output column to the channel it counts. A count
    grows at every valid reading and stays constant across the gap after it,
    so it labels a valid reading together with the dropouts that follow.
    """
    measures = {
        out: ("sum", F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        for out, c in channels.items()
    }
    return running_aggregate(df, key, ts, measures, bucket_minutes)
