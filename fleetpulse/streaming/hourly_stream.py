"""Hourly summaries maintained from a telemetry stream.

The stream reads new telemetry files as they land and hands each
micro-batch to :class:`~fleetpulse.streaming.incremental.HourlyRefresh`
through ``foreachBatch``. The refresh recomputes only the machine-hours a
batch can change, which keeps late readings (even months behind) exact
without holding every open hour in streaming state; the per-(machine,
hour) last-valid summary it keeps is the state that carries fills across
batches. The streaming checkpoint replays an unfinished micro-batch with
the same id after a restart, and the refresh skips a batch id it has
already committed, so the result equals an uninterrupted run. Batch ids
carry the checkpoint's own id: a stream with a new checkpoint applies all
that it reads, also to a table that another stream has filled.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import TELEMETRY_SCHEMA
from ..sources.snapshots import FileStore
from .incremental import HourlyRefresh


def telemetry_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Telemetry files landing in ``source_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(TELEMETRY_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def batch_name(files: FileStore, checkpoint_location: str, batch_id: int) -> str:
    """A name for a micro-batch that no other checkpoint uses."""
    stream_id = json.loads(files.read_text(f"{checkpoint_location}/metadata"))["id"]
    return f"{stream_id.replace('-', '')}s{batch_id}"


def start_hourly_rollup_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_location: str,
    files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the hourly table under ``table_root`` current.

    ``available_now`` processes what has landed and stops; otherwise the
    query runs until stopped, triggering every ``processing_time``.
    """
    refresh = HourlyRefresh(spark, table_root)
    files = FileStore(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(batch, batch_name(files, checkpoint_location, batch_id))

    writer = (
        telemetry_stream(spark, source_dir, files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location)
        .queryName("fleetpulse_hourly_rollup")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def published_hourly(spark: SparkSession, table_root: str) -> DataFrame:
    """The hourly table the stream maintains under ``table_root``."""
    return HourlyRefresh(spark, table_root).hourly()
