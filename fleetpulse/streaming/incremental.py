"""Keep the published hourly summaries current as telemetry arrives in batches.

Each batch is applied exactly once. Applying a batch:

1. appends its timed readings to the received store (one folder per batch,
   partitioned by reading date);
2. finds the machine-hours whose summaries can change: those with new readings and,
   where a channel's last value of such an hour changes, the hours after it up to the
   next one in which the channel has a value, since a fill never reaches past it;
3. recomputes those hours from the received readings, seeding the fill with
   each channel's last valid value before each stretch of them: from a per-machine
   latest-value state when the batch arrives in order, else from a small
   per-(machine, hour) summary kept as state instead of the full history; the same
   summary tells what each hour hands on to the next, so the readings are read once;
4. upserts only the hourly rows whose values changed and commits the new
   hourly table and summary together with the batch id.

Late readings (even months behind) and dropouts whose fill comes from an
earlier batch are therefore handled exactly; after any split of the rows
the table equals the batch rollup over everything received. Replaying a
batch whose commit exists is a no-op, and a batch interrupted before its
commit is redone from the last committed state, so a restart neither loses
nor double counts readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.timebuckets import reading_date
from ..operators.timeseries import latest_per_hour
from ..plans.telemetry import HOURLY_COLUMNS, hourly_from_cleaned, timed_readings
from ..sources.schemas import CHANNELS, TELEMETRY_SCHEMA
from ..sources.snapshots import TableSet
from .latest_values import fill_from, latest_values, merge_latest

_HOUR = "hour_timestamp"
_NEVER = "TIMESTAMP_NTZ '9999-12-31 23:00:00'"


def affected_hours(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """The machine-hours that can change when the readings behind ``arrived`` join those
    behind ``known``, both as given by ``latest_per_hour``.

    Each has the latest values of both; ``arrived`` tells hours with new readings, and
    ``first`` those that begin a stretch of affected hours. ``before_<channel>`` is the
    latest value of the hours before it that the two tables have.
    """
    old = [F.max(F.when(~F.col("arrived"), F.col(c))).alias(f"old_{c}") for c in CHANNELS]
    hours = (
        known.withColumn("arrived", F.lit(False))
        .unionByName(arrived.withColumn("arrived", F.lit(True)))
        .groupBy("machine_id", _HOUR)
        .agg(F.max("arrived").alias("arrived"), *[F.max(c).alias(c) for c in CHANNELS], *old)
    )
    forwards = Window.partitionBy("machine_id").orderBy(_HOUR)
    before = forwards.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("machine_id").orderBy(F.desc(_HOUR)).rowsBetween(Window.unboundedPreceding, -1)
    ends = [
        F.when(F.col(c).eqNullSafe(F.col(f"old_{c}")), F.col(_HOUR)).otherwise(
            F.coalesce(F.min(F.when(F.col(c).isNotNull(), F.col(_HOUR))).over(later), F.expr(_NEVER))
        )
        for c in CHANNELS
    ]
    return (
        hours.withColumn("end", F.when(F.col("arrived"), F.greatest(*ends)))
        .withColumn("affected", F.coalesce(F.max("end").over(forwards) >= F.col(_HOUR), F.lit(False)))
        .withColumn("first", ~F.lag("affected", 1, False).over(forwards))
        .select("*", *[F.max(c).over(before).alias(f"before_{c}") for c in CHANNELS])
        .where("affected")
        .select("machine_id", _HOUR, "arrived", "first", *CHANNELS, *[f"before_{c}" for c in CHANNELS])
    )


def _same_machine(left: DataFrame, right: DataFrame, right_col: str = "_m") -> Column:
    return left["machine_id"].eqNullSafe(right[right_col])


#: A date's received readings are merged into one folder when they lie in this many.
MOST_FOLDERS = 10
_RECEIVED_SCHEMA = StructType([*TELEMETRY_SCHEMA.fields, StructField("reading_date", DateType())])


class HourlyRefresh:
    """An incrementally maintained hourly table under ``root``.

    One writer applies batches at a time (a stream's ``foreachBatch`` or a
    scheduled job); readers may read :meth:`hourly` at any time and see the
    table as of the last committed batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.received = TableSet(spark, f"{self.root}/received")
        self.state = TableSet(spark, f"{self.root}/state")

    # ------------------------------------------------------------ state

    def _committed_runs(self) -> list[str]:
        names = [
            n for n in self.state.files.list_names(f"{self.state.root}/_commits") if not n.startswith(".")
        ]
        runs = [n.split("-", 1)[1] for n in sorted(names)]
        return sorted(set(runs))

    @staticmethod
    def _batch_of(run: str) -> str:
        return run.split("_", 1)[1]

    def applied_batches(self) -> list[str]:
        return [self._batch_of(r) for r in self._committed_runs()]

    def _manifest(self, run: str | None) -> dict[tuple[str, str], str]:
        """(state table, date) -> folder holding that date's rows, as of ``run``."""
        if run is None:
            return {}
        rows = self.state.read("manifest", run).collect()  # one row per table and date
        return {(r.table, r.day): r.path for r in rows}

    def _read_state(self, manifest: dict, table: str, empty: DataFrame, since=None) -> DataFrame:
        paths = [p for (t, day), p in sorted(manifest.items()) if t == table and (since is None or day >= since)]
        if not paths:
            return empty
        # The folders are date partitions of different snapshots; read their files directly.
        return self.spark.read.schema(empty.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def hourly(self) -> DataFrame:
        """The current published hourly table."""
        runs = self._committed_runs()
        manifest = self._manifest(runs[-1] if runs else None)
        return self._read_state(manifest, "hourly", self._empty_hourly())

    def changes(self, batch_id: str) -> DataFrame:
        """The hourly rows a committed batch inserted or replaced: what it emitted."""
        for run in self._committed_runs():
            if self._batch_of(run) == batch_id:
                return self.state.read("changes", run).select(*HOURLY_COLUMNS)
        raise KeyError(f"batch {batch_id} is not applied")

    def _empty_rows(self) -> DataFrame:
        # The filter shows the optimizer that there are no rows, so it drops joins with them.
        return self.spark.createDataFrame([], TELEMETRY_SCHEMA).where(F.lit(False))

    def _empty_hourly(self) -> DataFrame:
        return hourly_from_cleaned(self._empty_rows())

    def _empty_summary(self) -> DataFrame:
        return latest_per_hour(self._empty_rows(), CHANNELS)

    # ------------------------------------------------------------ apply

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch of raw telemetry; return False when it was already applied."""
        if "_" in batch_id or "=" in batch_id or "-" in batch_id:
            raise ValueError("batch ids may not contain '_', '-' or '='")
        runs = self._committed_runs()
        if batch_id in [self._batch_of(r) for r in runs]:
            return False
        spark = self.spark
        cols = [f.name for f in TELEMETRY_SCHEMA.fields]
        run = f"b{len(runs):08d}_{batch_id}"

        new_path = self.received.write(
            batch_id,
            "rows",
            timed_readings(batch.select(*cols))
            .withColumn("reading_date", reading_date("timestamp"))
            .hint("rebalance", "reading_date"),
            partition_by=["reading_date"],
        )
        new = spark.read.schema(_RECEIVED_SCHEMA).parquet(new_path).select(*cols)
        manifest = self._manifest(runs[-1] if runs else None)
        for folder in self.state.files.list_names(new_path):
            if folder.startswith("reading_date="):
                manifest[f"received {batch_id}", folder.split("=", 1)[1]] = f"{new_path}/{folder}"
        arrived = spark.read.parquet(self.state.write(run, "arrived", latest_per_hour(new, CHANNELS)))
        first_hour = arrived.agg(F.min(_HOUR)).first()[0]
        if first_hour is None:  # a batch without timed readings changes nothing
            self.state.write(run, "changes", self._empty_hourly())
            self.state.write(run, "manifest", self._manifest_frame(manifest))
            self.state.commit(run)
            return True
        # Nothing before the day of the batch's first reading can change, and
        # the fills that end a stretch of affected hours lie after it: older
        # date partitions of the state are pruned.
        recent_summary = self._read_state(manifest, "summary", self._empty_summary(), since=first_hour.date().isoformat())
        affected = spark.read.parquet(self.state.write(run, "affected", affected_hours(arrived, recent_summary)))

        # One row per machine and day, with a bit for each affected hour.
        hour_bit = F.expr(f"shiftleft(1, hour({_HOUR}))")
        days = affected.groupBy(F.col("machine_id").alias("_m"), F.to_date(_HOUR).alias("_day")).agg(
            F.bit_or(hour_bit).alias("_hours")
        )
        touched = {r[0].isoformat() for r in days.select("_day").distinct().collect()}
        paths = [path for (table, day), path in sorted(manifest.items()) if table.startswith("received") and day in touched]
        received = spark.read.schema(TELEMETRY_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)
        same_day = _same_machine(received, days) & (reading_date("timestamp") == F.col("_day"))
        rows = received.join(days, same_day).where(F.getbit("_hours", F.hour("timestamp")) == 1).select(*cols)

        # The batch's change log: recomputed machine-hours whose values differ.
        old_hourly = self._read_state({k: v for k, v in manifest.items() if k[1] in touched}, "hourly", self._empty_hourly())
        old_latest = self._read_state(manifest, "latest", self._empty_latest())
        recomputed = hourly_from_cleaned(
            fill_from(rows, self._carry(manifest, affected, old_latest), keep_bucket=True, hours=affected)
        )
        unchanged = reduce(lambda x, y: x & y, [recomputed[c].eqNullSafe(old_hourly[c]) for c in HOURLY_COLUMNS])
        changed = recomputed.join(old_hourly, unchanged, "left_anti")
        changes = spark.read.parquet(self.state.write(run, "changes", changed))

        fresh_summary = affected.where("arrived").select("machine_id", _HOUR, *CHANNELS)
        updated = dict(manifest)
        updated.update(self._merge_dates(run, "hourly", manifest, changes, self._empty_hourly()))
        updated.update(self._merge_dates(run, "summary", manifest, fresh_summary, self._empty_summary()))
        updated[("latest", "all")] = self.state.write(run, "latest", merge_latest(old_latest, arrived.drop(_HOUR)))
        updated = self._merge_received(run, updated)
        self.state.write(run, "manifest", self._manifest_frame(updated))
        self.state.commit(run)
        return True

    def _empty_latest(self) -> DataFrame:
        return latest_values(self._empty_rows())

    def _carry(self, manifest: dict, affected: DataFrame, old_latest: DataFrame) -> DataFrame:
        """Each channel's last valid value before each stretch of affected hours.

        A machine whose latest valid values all predate its first affected hour (readings
        arriving in order) takes them from the per-machine latest state; only
        machines receiving late readings search the per-hour summary history.
        """
        between = affected.where("first").select("machine_id", *[F.col(f"before_{c}").alias(c) for c in CHANNELS])
        ranges = affected.groupBy(F.col("machine_id").alias("_m")).agg(F.min(_HOUR).alias("_h0"))
        joined = ranges.join(old_latest, _same_machine(old_latest, ranges), "left")
        in_order = reduce(
            lambda a, b: a & b, [F.col(c).isNull() | (F.col(c)["t"] < F.col("_h0")) for c in CHANNELS]
        )
        fast = joined.where(in_order).select(F.col("_m").alias("machine_id"), *CHANNELS)
        late = joined.where(~in_order).select("_m", "_h0")
        if late.limit(1).count() == 0:
            return fast.unionByName(between)
        history = self._read_state(manifest, "summary", self._empty_summary())
        before = history.join(late, _same_machine(history, late), "inner").where(F.col(_HOUR) < F.col("_h0"))
        slow = before.groupBy("machine_id").agg(*[F.max(c).alias(c) for c in CHANNELS])
        return fast.unionByName(slow).unionByName(between)

    def _manifest_frame(self, manifest: dict[tuple[str, str], str]) -> DataFrame:
        rows = [(t, day, p) for (t, day), p in sorted(manifest.items())]
        return self.spark.createDataFrame(rows, "table string, day string, path string")

    def _merge_received(self, run: str, manifest: dict[tuple[str, str], str]) -> dict[tuple[str, str], str]:
        """The manifest with one folder of received readings for each date that had
        ``MOST_FOLDERS``, so that neither it nor the folders to open grow with the batches."""
        folders: dict[str, list[tuple[str, str]]] = {}
        for table, day in manifest:
            if table.startswith("received"):
                folders.setdefault(day, []).append((table, day))
        merged = [key for keys in folders.values() if len(keys) >= MOST_FOLDERS for key in keys]
        if not merged:
            return manifest
        reader = self.spark.read.schema(TELEMETRY_SCHEMA).option("recursiveFileLookup", "true")
        rows = reader.parquet(*[manifest[key] for key in merged])
        rows = rows.withColumn("reading_date", reading_date("timestamp")).hint("rebalance", "reading_date")
        folder = self.state.write(run, "received", rows, partition_by=["reading_date"])
        kept = {key: path for key, path in manifest.items() if key not in merged}
        return kept | {("received", day): f"{folder}/reading_date={day}" for _, day in merged}

    def _merge_dates(
        self, run: str, table: str, manifest: dict, upserts: DataFrame, empty: DataFrame
    ) -> dict[tuple[str, str], str]:
        """Rewrite only the dates ``upserts`` touches: old rows of those dates without the
        upserted keys, plus the upserts. Returns the new folders per date."""
        days = sorted(r[0].isoformat() for r in upserts.select(F.to_date(_HOUR)).distinct().collect())
        if not days:
            return {}
        old = self._read_state(
            {k: v for k, v in manifest.items() if k[1] in set(days)}, table, empty
        )
        keys = upserts.select(F.col("machine_id").alias("_m"), F.col(_HOUR).alias("_k"))
        kept = old.join(keys, _same_machine(old, keys) & (old[_HOUR] == keys["_k"]), "left_anti")
        merged = kept.unionByName(upserts.select(*empty.columns)).withColumn("state_day", F.to_date(_HOUR))
        merged = merged.hint("rebalance", "state_day")
        folder = self.state.write(run, table, merged, partition_by=["state_day"])
        return {(table, day): f"{folder}/state_day={day}" for day in days}
