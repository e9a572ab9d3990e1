"""Find documents with identical texts by Grace hash deduplication.

Each task first folds the copies it reads into one entry per text. The remaining
texts go to spill files in the shared folder and are partitioned by hash, again and
again where a bucket is still too large, until each bucket fits an open-addressing
table. The table compares complete texts. Copies then look their group up through
the entry that their own task made, so a text with very many copies never gathers
in one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import ROW_KEY, store, text_bytes, with_row_key
from fleetpulse.sources.snapshots import written_once

BUCKET_BYTES = 16 << 20
#: A task holds texts of this size at most before it passes its entries on.
FOLD_BYTES = 48 << 20

FOLDED = pa.schema(
    [
        ("file", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()),
        ("entry_file", pa.int64()), ("entry_row", pa.int64()),
        ("hash", pa.int64()), ("content", pa.binary()), ("bytes", pa.int64()), ("copies", pa.int64()),
        ("keep_id", pa.int64()), ("keep_file", pa.int64()), ("keep_row", pa.int64()),
    ]
)
FOLDED_DDL = (
    "file long, row long, doc_id long, entry_file long, entry_row long, hash long, content binary, "
    "bytes long, copies long, keep_id long, keep_file long, keep_row long"
)
MERGED = pa.schema(
    [
        ("entry_file", pa.int64()), ("entry_row", pa.int64()), ("group_size", pa.int64()),
        ("keep_id", pa.int64()), ("keep_file", pa.int64()), ("keep_row", pa.int64()),
        ("text_sha256", pa.string()),
    ]
)
MERGED_DDL = (
    "entry_file long, entry_row long, group_size long, keep_id long, keep_file long, keep_row long, "
    "text_sha256 string"
)


class ContentTable:
    """An open-addressing hash table that numbers distinct byte strings."""

    def __init__(self) -> None:
        self.contents: list[bytes] = []
        self.hashes: list[int] = []
        self.bytes = 0
        self._slots = [-1] * 1024

    def _free_slot(self, hashed: int) -> int:
        mask = len(self._slots) - 1
        slot = hashed & mask
        while self._slots[slot] >= 0:
            slot = (slot + 1) & mask
        return slot

    def number(self, content: bytes, hashed: int) -> int:
        """The number of this content, a new one if it was not seen before."""
        mask = len(self._slots) - 1
        slot = hashed & mask
        while (entry := self._slots[slot]) >= 0:
            if self.hashes[entry] == hashed and self.contents[entry] == content:
                return entry
            slot = (slot + 1) & mask
        entry = self._slots[slot] = len(self.contents)
        self.contents.append(content)
        self.hashes.append(hashed)
        self.bytes += len(content)
        if 2 * len(self.contents) > len(self._slots):
            self._slots = [-1] * (4 * len(self._slots))
            for i, other in enumerate(self.hashes):
                self._slots[self._free_slot(other)] = i
        return entry


def normalised(text: bytes) -> bytes:
    """The text with each run of white space replaced by one space."""
    words = b" ".join(text.split())
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + words + b" " * text[-1:].isspace()


def _order(doc_id: int | None, file: int, row: int) -> tuple:
    return doc_id is None, doc_id or 0, file, row


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document that names its entry, and one per entry with the text,
    the number of copies and the first of them."""

    def entries() -> pa.RecordBatch:
        rows = []
        for i, content in enumerate(table.contents):
            (file, row), (_, _, keep_file, keep_row) = first[i], keep[i]
            signed = table.hashes[i] - (1 << 63)
            rows.append(
                (None, None, None, file, row, signed, content, len(content), copies[i], ids[i], keep_file, keep_row)
            )
        return _batch(rows, FOLDED)

    table, first, copies, keep, ids = ContentTable(), [], [], [], []
    for batch in batches:
        rows = []
        keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
        for (file, row, doc_id), text in zip(keys, batch.column(3), strict=True):
            content = normalised(text.as_py())
            entry, order = table.number(content, xxhash.xxh3_64_intdigest(content)), _order(doc_id, file, row)
            if entry == len(first):
                first.append((file, row))
                copies.append(1)
                keep.append(order)
                ids.append(doc_id)
            else:
                copies[entry] += 1
                if order < keep[entry]:
                    keep[entry], ids[entry] = order, doc_id
            rows.append((file, row, doc_id, *first[entry], *[None] * 7))
            if table.bytes >= FOLD_BYTES:
                yield entries()
                table, first, copies, keep, ids = ContentTable(), [], [], [], []
        if rows:
            yield _batch(rows, FOLDED)
    if first:
        yield entries()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    arrays = [pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of one bucket, each with the first document and size of its group."""
    table, members, sizes, keep, ids = ContentTable(), [], [], [], []
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in batch.schema.names if name != "content"}
        for i, content in enumerate(batch.column("content")):
            entry = table.number(content.as_py(), columns["hash"][i] + (1 << 63))
            doc_id, place = columns["keep_id"][i], (columns["keep_file"][i], columns["keep_row"][i])
            if entry == len(members):
                members.append([])
                sizes.append(0)
                keep.append(_order(doc_id, *place))
                ids.append(doc_id)
            elif _order(doc_id, *place) < keep[entry]:
                keep[entry], ids[entry] = _order(doc_id, *place), doc_id
            members[entry].append((columns["entry_file"][i], columns["entry_row"][i]))
            sizes[entry] += columns["copies"][i]
    rows = []
    for entry, content in enumerate(table.contents):
        digest = hashlib.sha256(content).hexdigest()
        rows += [(*key, sizes[entry], ids[entry], *keep[entry][2:], digest) for key in members[entry]]
    if rows:
        yield _batch(rows, MERGED)


def _bucketed(contents: DataFrame, bucket_bytes: int) -> DataFrame:
    """Add ``bucket`` so that the distinct texts of each bucket fit ``bucket_bytes``.

    A bucket whose texts share one hash is left as it is: its copies fold into one
    entry of the table.
    """
    total = contents.agg(F.sum("bytes")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(1 + 4 * total / bucket_bytes)))
    done, pending, used = [], contents, 0
    while True:
        used = min(63, used + bits)
        keyed = pending.withColumn("bucket", F.struct(F.lit(used).alias("bits"), F.shiftright("hash", 64 - used).alias("prefix")))
        sizes = keyed.groupBy("bucket").agg(
            F.sum("bytes").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        large = written_once(sizes.filter((F.col("size") > bucket_bytes) & (F.col("low") < F.col("high"))).select("bucket"))
        if used == 63 or large.isEmpty():
            break
        done.append(keyed.join(large, "bucket", "left_anti"))
        pending, bits = keyed.join(large, "bucket", "left_semi").drop("bucket"), 2
    for part in done:
        keyed = keyed.unionByName(part)
    return keyed


def exact_duplicates(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are equal up to the kind and length of white space.

    ``documents`` needs doc_id, text and ``document_row_key`` (see ``with_row_key``). Returns per
    row: document_row_key, doc_id, keep_id (the smallest doc_id of its group), group_size, kept
    and text_sha256 of the normalised text. A missing text counts as an empty one.
    Rows without a doc_id come last in their group. Exactly one row of a group is kept,
    also where rows repeat. An empty table gives an empty result.
    """
    rows = documents.select(
        F.col(f"{ROW_KEY}.file").alias("file"), F.col(f"{ROW_KEY}.row").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"),
    )
    spilled = store(rows.mapInArrow(_fold, FOLDED_DDL), "texts")
    contents = spilled.filter("copies is not null").drop("file", "row", "doc_id")
    merged = _bucketed(contents, bucket_bytes).groupBy("bucket").applyInArrow(_merge, MERGED_DDL)
    members = spilled.filter("copies is null").select("file", "row", "doc_id", "entry_file", "entry_row")
    return members.join(merged, ["entry_file", "entry_row"]).select(
        F.struct("file", "row").alias(ROW_KEY), "doc_id", "keep_id", "group_size",
        ((F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """The documents without all but the first of each group of equal texts; columns
    and rows otherwise unchanged."""
    keyed = with_row_key(documents)
    kept = exact_duplicates(keyed).filter("kept").select(ROW_KEY)
    return keyed.join(kept, ROW_KEY, "left_semi").select(*documents.columns)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    documents = with_row_key(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return exact_duplicates(documents).drop(ROW_KEY)
