"""Status board of the fleet, kept current from the telemetry stream.

What the stream remembers is one row per machine: maxima over (time, value) pairs. Each
micro-batch is reduced to such rows and merged into them, so late, repeated and replayed
readings change nothing they should not. The whole board is then published as a new snapshot.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numeric import dec
from ..sources.schemas import CHANNELS
from ..sources.snapshots import FileStore, latest_version, publish, read_published
from .hourly_stream import telemetry_stream
from .latest_values import latest_valid

#: Snapshots that a running stream leaves for readers who opened them earlier.
KEPT_SNAPSHOTS = 10


def latest_by_machine(tel: DataFrame) -> DataFrame:
    """One row per machine with its latest values, each with its time."""
    # Nulls sort below all values, so the smallest remaining life at the latest time wins.
    remaining = F.struct(F.col("timestamp").alias("t"), (-F.col("rul_hours")).alias("negated"))
    return (
        tel.where("timestamp is not null and machine_id is not null")
        .groupBy("machine_id")
        .agg(
            F.max(remaining).alias("last"),
            *[latest_valid(c).alias(c) for c in CHANNELS],
            F.max(F.when(F.col("is_anomaly") == 1, F.col("timestamp"))).alias("last_anomaly"),
        )
    )


def merge_latest(known: DataFrame, newer: DataFrame) -> DataFrame:
    """The later of two tables of latest values, per machine and column."""
    values = [c for c in known.columns if c != "machine_id"]
    return known.unionByName(newer).groupBy("machine_id").agg(*[F.max(c).alias(c) for c in values])


def status_board(latest: DataFrame) -> DataFrame:
    """The board that a reader sees: latest values, and hours of silence up to the fleet's
    latest reading. Runs a job to find that reading."""
    now = F.lit(latest.agg(F.max("last.t").cast("string")).first()[0]).cast("timestamp_ntz")
    silence = F.timestamp_diff("MICROSECOND", F.col("last.t"), now).cast(dec(20, 0))
    return latest.select(
        "machine_id",
        F.col("last.t").alias("last_reading"),
        *[F.col(c)["v"].alias(c) for c in CHANNELS],
        (-F.col("last.negated")).cast(dec(8, 2)).alias("rul_hours"),
        "last_anomaly",
        F.round(silence / F.lit(3_600_000_000).cast(dec(10, 0)), 2).cast(dec(12, 2)).alias("silent_hours"),
    )


def start_machine_status_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_location: str,
    files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the status board under ``table_root`` current.

    ``available_now`` processes what has landed and stops; otherwise the query runs until
    stopped, triggering every ``processing_time``.
    """
    files = FileStore(spark)
    made = {"latest": deque(), "board": deque()}

    def add_snapshot(table: str, rows: DataFrame) -> DataFrame:
        root, folders = f"{table_root}/{table}", made[table]
        folders.append(publish(rows, root))
        if len(folders) > KEPT_SNAPSHOTS:
            old = folders.popleft()
            files.remove(f"{root}/_commits/{old.rsplit('/', 1)[-1]}")
            files.remove(old)
        return spark.read.parquet(folders[-1])

    def merge(batch: DataFrame, _batch_id: int) -> None:
        latest = latest_by_machine(batch)
        if latest_version(spark, f"{table_root}/latest"):
            latest = merge_latest(read_published(spark, f"{table_root}/latest"), latest)
        add_snapshot("board", status_board(add_snapshot("latest", latest)))

    writer = (
        telemetry_stream(spark, source_dir, files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location)
        .queryName("fleetpulse_machine_status")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def machine_status(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest status board under ``table_root``."""
    return read_published(spark, f"{table_root}/board")


# ---------------------------------------------------------------- SQL restatement

MACHINE_STATUS_SQL = f"""
WITH readings AS (
  SELECT *, max(timestamp) OVER (PARTITION BY machine_id) AS latest, max(timestamp) OVER () AS now
  FROM sensor_telemetry WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL
)
SELECT machine_id, max(timestamp) AS last_reading,
       {", ".join(f"arg_max({c}, (timestamp, {c})) FILTER ({c} IS NOT NULL) AS {c}" for c in CHANNELS)},
       min(rul_hours) FILTER (timestamp = latest) AS rul_hours,
       max(timestamp) FILTER (is_anomaly = 1) AS last_anomaly,
       CAST(CAST((epoch_us(any_value(now)) - epoch_us(max(timestamp)) + 18000000) // 36000000 AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(12,2)) AS silent_hours
FROM readings GROUP BY machine_id
"""
