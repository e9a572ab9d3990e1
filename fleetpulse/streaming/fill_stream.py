"""Forward fill on a telemetry stream, as readings arrive.

Each micro-batch goes through the same fill as the batch job, so one machine's
readings spread over many tasks. The last valid value of every machine and
channel is kept beside the output, one row per machine, and carries the fill
from one micro-batch to the next. A reading older than everything the stream
has seen for its machine (a late arrival) is filled from the batch's own
earlier readings when there are any, else from the last value the stream
knows; the exact event-time fill of late data is the batch ``telemetry_cleaned``.

A micro-batch's readings and latest values become visible together, by one
commit marker. One that is replayed after a stop is skipped if its marker
exists and written anew if not.

Ten folders of readings are merged into a larger one, and ten of those again, so a
reader opens few folders however many micro-batches there were. Merged folders stay on
disk for readers that have them open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.telemetry import CLEANED_COLUMNS, timed_readings
from ..sources.schemas import CHANNELS, TELEMETRY_SCHEMA
from ..sources.snapshots import FileStore, new_version
from .hourly_stream import batch_name, telemetry_stream
from .latest_values import fill_from, latest_values, merge_latest

CLEANED_SCHEMA = StructType([TELEMETRY_SCHEMA[c] for c in CLEANED_COLUMNS])
#: Folders of one size that are merged into one of the next.
MERGED_FOLDERS = 10


def fill_arrivals(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The timed readings of a batch, filled from each other and from ``known``, the
    latest values of earlier batches."""
    filled = fill_from(timed_readings(batch), known)
    last = known.select(F.col("machine_id").alias("_m"), *[F.col(c)["v"].alias(f"_known_{c}") for c in CHANNELS])
    late = filled.join(last, filled["machine_id"].eqNullSafe(last["_m"]), "left")
    return late.select(
        *[F.coalesce(c, f"_known_{c}").alias(c) if c in CHANNELS else F.col(c) for c in CLEANED_COLUMNS]
    )


class FilledReadings:
    """The filled readings that a stream writes under ``root``.

    Each micro-batch has a commit marker, and a list of the folders that hold all readings
    up to it, oldest and largest first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root.rstrip("/"), FileStore(spark)

    def _read(self, table: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{f}" for f in folders])

    def _folders(self, done: list[str]) -> list[str]:
        return self.files.read_text(f"{self.root}/_folders/{done[-1]}").split() if done else []

    def _with_merges(self, folders: list[str], version: str) -> list[str]:
        """``folders`` after merging their last ones while ``MERGED_FOLDERS`` have one size."""
        while len(last := folders[-MERGED_FOLDERS:]) == MERGED_FOLDERS:
            size = last[-1].split("/")[0]
            if last[0].split("/")[0] != size:
                break
            merged = f"{int(size) + 1}/{version}"
            self._read("readings", last, CLEANED_SCHEMA).write.parquet(f"{self.root}/readings/{merged}")
            folders = [*folders[:-MERGED_FOLDERS], merged]
        return folders

    def apply(self, batch: DataFrame, name: str) -> None:
        """Fill and publish one micro-batch, unless it is published already."""
        done = self.files.list_names(f"{self.root}/_commits")
        if any(version.endswith(f"-{name}") for version in done):
            return
        arrived = latest_values(timed_readings(batch))
        known = self._read("latest", done[-1:], arrived.schema)
        version = f"{new_version()}-{name}"
        fill_arrivals(batch, known).write.parquet(f"{self.root}/readings/0/{version}")
        merge_latest(known, arrived).write.parquet(f"{self.root}/latest/{version}")
        folders = self._with_merges([*self._folders(done), f"0/{version}"], version)
        self.files.write_text(f"{self.root}/_folders/{version}", "\n".join(folders))
        self.files.touch(f"{self.root}/_commits/{version}")

    def read(self) -> DataFrame:
        """All filled readings published so far."""
        return self._read("readings", self._folders(self.files.list_names(f"{self.root}/_commits")), CLEANED_SCHEMA)


def start_forward_fill_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_location: str,
    files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Stream filled readings from ``source_dir`` into the table under ``table_root``,
    each reading exactly once across restarts. ``FilledReadings`` reads the table."""
    table = FilledReadings(spark, table_root)

    def fill(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_name(table.files, checkpoint_location, batch_id))

    writer = (
        telemetry_stream(spark, source_dir, files_per_trigger)
        .writeStream.foreachBatch(fill)
        .option("checkpointLocation", checkpoint_location)
        .queryName("fleetpulse_forward_fill")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
