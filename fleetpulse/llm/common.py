"""Helpers that the corpus operators share: shared working storage, stable row
keys and small numpy routines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetpulse.sources.snapshots import checkpoint_dir

ROW_KEY = "document_row_key"


def _written(frame: DataFrame, name: str) -> tuple[str, DataFrame]:
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return path, spark.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write a large frame as a compressed table in the shared folder and read it back."""
    return _written(frame, name)[1]


@contextmanager
def stored(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``store``, for a table that only the steps inside the block need; the
    folder written here is removed after them."""
    path, table = _written(frame, name)
    yield table
    jvm = frame.sparkSession._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(frame.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def with_row_key(frame: DataFrame) -> DataFrame:
    """Add ``document_row_key``, a struct that names each physical row and stays the same
    however often the frame is read.

    Rows of files are named by file and position. Any other frame is stored
    first, with generated numbers.
    """
    file_key = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    try:
        return frame.withColumn(ROW_KEY, file_key)
    except AnalysisException:
        numbered = F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("row"))
        return store(frame.withColumn(ROW_KEY, numbered), "rows")


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, a missing text as empty ones."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs get unrelated outputs."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[list[np.ndarray]]:
    """Columns of record batches that are sorted by their first column, joined to
    stretches of about ``rows`` rows that never split a group."""
    held: list[list[np.ndarray]] = []
    number = 0
    for batch in batches:
        held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        number += batch.num_rows
        if number >= rows:
            joined = [np.concatenate(parts) for parts in zip(*held, strict=True)]
            cut = int(np.searchsorted(joined[0], joined[0][-1]))
            if cut:
                yield [column[:cut] for column in joined]
            held, number = [[column[cut:] for column in joined]], len(joined[0]) - cut
    if number:
        yield [np.concatenate(parts) for parts in zip(*held, strict=True)]
