"""Near-duplicate documents by the distance of their SimHash fingerprints.

Two fingerprints that differ in at most three bits agree in two of five blocks.
Distinct fingerprints are therefore dealt out by each pair of blocks, ten times, and
those with equal values there compared exactly: rows ordered by population count are
cut into tiles, and tile pairs are compared with exclusive-or and bit counts unless
their population counts already differ by more than the radius. Two blocks hold 25
bits, so groups stay small and the ten copies stay ten up to tens of billions of
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import ROW_KEY, text_bytes, whole_groups, with_row_key
from fleetpulse.llm.components import connected_components
from fleetpulse.sources.snapshots import written_once

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TILE_ROWS = 256
#: Values of a pair of blocks with more fingerprints than this are compared by several tasks.
GROUP_ROWS = 1024


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: per bit, whether over half of the shingle
    hashes set it. A text without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, number = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        number = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8", count=number)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, number, 1 << 14):
        bits = np.unpackbits(hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > number).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Its row key, doc_id and the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (simhash(text.as_py(), shingle_words) for text in batch.column(3)), np.uint64, batch.num_rows
            )
            columns = [*batch.columns[:3], pa.array(values.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["file", "row", "doc_id", "fingerprint"])

    rows = documents.select(f"{ROW_KEY}.file", f"{ROW_KEY}.row", F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return rows.mapInArrow(compute, "file long, row long, doc_id long, fingerprint long")


def _merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        if (low == high).all():
            return roots
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def link_within_groups(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Index of a linked row for each row, itself if it has none of smaller index.

    Rows link if they share a group and differ in at most ``radius`` bits; linked rows
    end under one root. ``groups`` is sorted, and population counts within a group.
    """
    roots, ones = np.arange(len(prints)), np.bitwise_count(prints).astype(np.int64)
    starts = range(0, len(prints), TILE_ROWS)
    for i in starts:
        tile = slice(i, i + TILE_ROWS)
        last_group, most_ones = groups[tile][-1], ones[tile][-1]
        for j in range(i, len(prints), TILE_ROWS):
            other = slice(j, j + TILE_ROWS)
            if groups[j] != last_group and j > i:
                break
            if j > i and ones[j] - most_ones > radius:
                break
            near = np.bitwise_count(prints[tile, None] ^ prints[None, other]) <= radius
            near &= groups[tile, None] == groups[None, other]
            a, b = np.nonzero(near)
            later = a + i < b + j
            if later.any():
                roots = _merge_roots(roots, a[later] + i, b[later] + j)
    return roots


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits."""
    blocks = radius + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    values = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:], strict=False)
    ]
    keys = [F.xxhash64(F.lit(i), F.lit(j), values[i], values[j]) for i, j in combinations(range(blocks), 2)]
    dealt = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = dealt.groupBy("key").count().filter(F.col("count") > GROUP_ROWS)
    large = sizes.select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    dealt = dealt.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    grouped = dealt.select(group.alias("group"), "fingerprint").repartition("group")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, values in whole_groups(batches):
            found = values.view(np.uint64)
            roots = link_within_groups(groups, found, radius)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            if len(linked):
                columns = [pa.array(values[linked]), pa.array(values[roots[linked]])]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    ordered = grouped.sortWithinPartitions("group", F.bit_count("fingerprint"))
    return ordered.mapInArrow(link, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` bits.

    ``documents`` needs doc_id, text and ``document_row_key`` (see ``with_row_key``). Returns per
    row: file and row of its key, doc_id, fingerprint (16 hexadecimal digits),
    component_id, the smallest doc_id of its group, and component, which names the group
    even where doc_ids repeat or are missing. Missing and empty texts have fingerprint
    zero and link like any other. A group without any doc_id has a missing component_id.
    Repeated rows share a group. An empty table gives an empty result.
    """
    found = written_once(fingerprints(documents, shingle_words))
    distinct = written_once(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = written_once(classes.join(firsts, "component").select("fingerprint", "component_id", "component"))
    return found.join(classes, "fingerprint").select(
        "file", "row", "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "component",
    )


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without all but the first of each near-duplicate group; columns
    and rows otherwise unchanged."""
    keyed = with_row_key(documents)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "file", "row")
    kept = near_duplicates(keyed).groupBy("component").agg(F.min(order).alias("first"))
    kept = kept.select(F.struct("first.file", "first.row").alias(ROW_KEY))
    return keyed.join(kept, ROW_KEY, "left_semi").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    documents = with_row_key(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return near_duplicates(documents).select("doc_id", "fingerprint", "component_id")
