"""Published tables as committed snapshots.

Reporting tools read the tables this library publishes while the next
refresh is being written. Each write therefore goes to a fresh version
folder and becomes visible only when a commit marker naming that version is
created; readers always open the newest committed version. A job stopped
part way leaves an uncommitted folder that no reader ever sees, and nothing
is deleted or overwritten in place, which also makes every write safe to
retry after a lost executor or driver.

Layout of a table ``name`` under ``root``::

    root/name/data/<version>/...        Parquet files of one snapshot
    root/name/_commits/<version>        empty marker: the snapshot is complete

Paths go through the Hadoop FileSystem API, so the same code works on a
local folder, HDFS or an object store.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.fleetpulse.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="fleetpulse-")
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder, so that every later use sees the same rows in
    the same partitions."""
    folder = checkpoint_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    """Folder under which tables are published.

    ``spark.fleetpulse.outputDir`` when set, else a ``fleetpulse`` folder in
    the cluster's checkpoint directory.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured.rstrip("/") if configured else f"{checkpoint_dir(spark)}/fleetpulse"


def new_version() -> str:
    """A version name that sorts by creation time and is unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class FileStore:
    """Minimal file operations on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def touch(self, path: str) -> None:
        """Create an empty marker file; a second create of the same marker is a no-op."""
        fs, p = self._path(path)
        if not fs.exists(p):
            fs.create(p, False).close()

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new small file."""
        fs, p = self._path(path)
        stream = fs.create(p, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Remove a file or folder that the caller has made itself."""
        fs, p = self._path(path)
        fs.delete(p, True)

    def list_names(self, folder: str) -> list[str]:
        fs, p = self._path(folder)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    names = [n for n in FileStore(spark).list_names(f"{table_root}/_commits") if not n.startswith(".")]
    return max(names) if names else None


def publish(
    df: DataFrame,
    table_root: str,
    partition_by: list[str] | None = None,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new snapshot of the table at ``table_root`` and commit it.

    Returns the folder of the committed snapshot.
    """
    spark = df.sparkSession
    version = version or new_version()
    data = f"{table_root}/data/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    FileStore(spark).touch(f"{table_root}/_commits/{version}")
    return data


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the newest committed snapshot of a published table."""
    version = latest_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {table_root}")
    return spark.read.parquet(f"{table_root}/data/{version}")


# ---------------------------------------------------------------- table sets


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times).

    Two runs over unchanged inputs get the same fingerprint, which lets a
    restarted job find and resume the run it was doing.
    """
    import hashlib

    store = FileStore(spark)
    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, p = store._path(path)
        if not fs.exists(p):
            digest.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            s = files.next()
            entries.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:24]


class TableSet:
    """A group of tables published together: readers see all of one run or all of another.

    Layout under ``root``::

        data/<run>/<table>-<attempt>/    one attempt at writing a table
        _progress/<run>/<table>=<attempt>   marker: that attempt is complete
        _commits/<time>-<run>            marker: the run's tables are published

    A run is named by its caller (typically an input fingerprint), so a job
    restarted after a stop reopens the same run, keeps the tables already
    completed and writes only the rest. A half-written attempt is never
    marked complete and so is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileStore(spark)
        self._made: dict[tuple[str, str], tuple[str, str]] = {}

    def completed(self, run: str) -> dict[str, str]:
        """Tables of ``run`` already written, with their folders."""
        done = {}
        for name in self.files.list_names(f"{self.root}/_progress/{run}"):
            if "=" in name and not name.startswith("."):
                table, attempt = name.split("=", 1)
                done[table] = f"{self.root}/data/{run}/{table}-{attempt}"
        return done

    def write(
        self,
        run: str,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        compression: str | None = None,
    ) -> str:
        """Write ``table`` for ``run`` unless a completed attempt exists; return its folder."""
        done = self.completed(run)
        if table in done:
            return done[table]
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.root}/data/{run}/{table}-{attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if compression:
            writer = writer.option("compression", compression)
        writer.parquet(path)
        marker = f"{self.root}/_progress/{run}/{table}={attempt}"
        self.files.touch(marker)
        self._made[run, table] = marker, path
        return path

    def discard(self, run: str, table: str) -> None:
        """Remove ``table`` of ``run`` if this object has written it; leave all others."""
        for path in self._made.pop((run, table), ()):
            self.files.remove(path)

    def write_all(
        self,
        run: str,
        tables: dict[str, DataFrame],
        partition_by: dict[str, list[str]] | None = None,
        parallelism: int = 8,
    ) -> dict[str, str]:
        """Write several tables of ``run`` as concurrent Spark jobs; return their folders.

        Small tables each need only a few tasks, so submitting them together
        keeps the cluster busy instead of waiting on one job at a time.
        """
        from concurrent.futures import ThreadPoolExecutor

        parts = partition_by or {}
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = {
                name: pool.submit(self.write, run, name, df, parts.get(name)) for name, df in tables.items()
            }
            return {name: f.result() for name, f in futures.items()}

    def commit(self, run: str) -> None:
        """Make ``run`` the published set."""
        self.files.touch(f"{self.root}/_commits/{time.time_ns():020d}-{run}")

    def open_run(self, name: str) -> str:
        """The run to write for ``name``: an unfinished one goes on, and after a
        committed one a new one starts."""
        commits = self.files.list_names(f"{self.root}/_commits")
        done = sum(re.fullmatch(re.escape(name) + r"r\d+", c.split("-", 1)[-1]) is not None for c in commits)
        return f"{name}r{done}"

    def latest_run(self) -> str | None:
        names = [n for n in self.files.list_names(f"{self.root}/_commits") if not n.startswith(".")]
        return max(names).split("-", 1)[1] if names else None

    def published(self) -> dict[str, str]:
        """Tables of the newest committed run, with their folders."""
        run = self.latest_run()
        return self.completed(run) if run else {}

    def read(self, table: str, run: str | None = None) -> DataFrame:
        tables = self.completed(run) if run else self.published()
        if table not in tables:
            raise FileNotFoundError(f"{table} is not published under {self.root}")
        return self.spark.read.parquet(tables[table])
