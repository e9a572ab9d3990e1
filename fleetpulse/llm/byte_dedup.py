"""Remove byte strings that occur earlier in the corpus, with suffix arrays.

Suffix arrays of a whole corpus do not fit anywhere, and most of it occurs once. So
each text is first cut into stretches of windows that share their least byte k-mer.
Equal windows lie in stretches with equal k-mers, and only k-mers met more than once
go on: of stretches that are equal throughout, all but the first are repeats; the first
ones of those that differ are gathered by k-mer into shards. Each shard gets a suffix
array by induced sorting, and where neighbours share a whole window, the later one is a
repeat. The first step compares hashes of 128 bits, the second the bytes.

No k-mer gathers in one task, however common. Each task settles the copies among its own
texts before the shuffle, and a k-mer with more differing stretches than a shard holds has
their windows compared one by one, spread by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import ROW_KEY, mix64, store, text_bytes, whole_groups, with_row_key
from fleetpulse.llm.substring_dedup import LAST_ID, Spans, window_edges
from fleetpulse.llm.suffix_array import common_prefixes, suffix_array
from fleetpulse.sources.snapshots import written_once

WINDOW_BYTES = 100
NODE_BYTES = 24
SHARD_BYTES = 2 << 20

STRETCHES = ["node", "edge", "doc_id", "file", "row", "first", "last", "loops", "repeated"]
STRETCH_DDL = (
    "node long, edge long, doc_id long, file long, row long, first int, last int, loops boolean, repeated boolean"
)
LISTED_DDL = "node long, doc_id long, file long, row long, first int, last int, repeated boolean"


def _loops(grams: np.ndarray, nodes: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, width: int) -> np.ndarray:
    """Whether a stretch may hold the same window twice: only if it meets its k-mer twice."""
    near = firsts[:, None] + np.arange(2 * width)
    near = np.minimum(near, (lasts + width - 1)[:, None])
    hits = grams[near] == nodes[:, None]
    hits[:, 1:] &= near[:, 1:] != near[:, :-1]
    return (lasts - firsts >= width) | (hits.sum(axis=1) > 1)


def _stretches(batches: Iterator[pa.RecordBatch], window: int, node: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, rows = [], []
        for i, text in enumerate(batch.column(3)):
            data = np.frombuffer(text.as_py(), dtype=np.uint8).astype(np.uint64)
            if len(data) >= window:
                spans = Spans(data + np.uint64(1))
                nodes, firsts, lasts = window_edges(spans, len(data), window, node)
                at = np.arange(len(data) - node + 1)
                loops = _loops(spans.hashes(at, at + node), nodes, firsts, lasts, window - node + 1)
                found.append((nodes, spans.hashes(firsts, lasts + window), firsts, lasts, loops))
                rows.append(np.full(len(nodes), i))
        if found:
            yield _settled(batch, np.concatenate(rows), *map(np.concatenate, zip(*found, strict=True)))


def _settled(
    batch: pa.RecordBatch, rows: np.ndarray,
    nodes: np.ndarray, edges: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, loops: np.ndarray,
) -> pa.RecordBatch:
    """Stretches of a batch of texts. Those that occur earlier in the batch are marked as
    repeated and get nodes of their own, so that they need not meet the others."""
    file, row, doc_id = (column.to_numpy()[rows] for column in batch.columns[:3])
    by_edge = np.argsort(edges)
    same = np.flatnonzero(edges[by_edge][1:] == edges[by_edge][:-1])
    met = by_edge[np.union1d(same, same + 1)]
    met = met[np.lexsort((firsts[met], row[met], file[met], doc_id[met], edges[met], nodes[met]))]
    repeated = np.zeros(len(edges), dtype=bool)
    repeated[met] = ~_changes(nodes[met], edges[met])
    nodes = np.where(repeated, mix64(edges + np.arange(len(edges), dtype=np.uint64)), nodes)
    numbers = [x.view(np.int64) for x in (nodes, edges)]
    places = [x.astype(np.int32) for x in (firsts, lasts)]
    columns = [*numbers, doc_id, file, row, *places, loops, repeated]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], STRETCHES)


def _single_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each window of the listed stretches of each text as a stretch with a node of its own."""
    for batch in batches:
        found, rows = [], []
        for i, (text, listed) in enumerate(zip(batch.column(3), batch.column(4), strict=True)):
            spans = Spans(np.frombuffer(text.as_py(), dtype=np.uint8).astype(np.uint64) + np.uint64(1))
            firsts, lasts = (listed.values.field(name).to_numpy().astype(np.int64) for name in ("first", "last"))
            counts = lasts - firsts + 1
            starts = np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            edges = spans.hashes(starts, starts + window)
            nodes = mix64(edges ^ mix64(spans.hashes(starts, starts + window // 2)))
            found.append((nodes, edges, starts, starts, np.zeros(len(starts), dtype=bool)))
            rows.append(np.full(len(starts), i))
        if found:
            yield _settled(batch, np.concatenate(rows), *map(np.concatenate, zip(*found, strict=True)))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it in any column."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return changed


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that occur earlier as a whole, and the first ones of k-mers whose
    stretches differ or loop."""
    for columns in whole_groups(batches):
        order = np.lexsort((columns[5], columns[4], columns[3], columns[2], columns[1], columns[0]))
        node, edge, doc_id, file, row, first, last, loops, repeated = (column[order] for column in columns)
        new_edge = _changes(node, edge)
        group = np.cumsum(_changes(node)) - 1
        edges = np.bincount(group, weights=new_edge)
        repeated |= ~new_edge
        listed = repeated | (edges[group] > 1) | loops
        kept = [column[listed] for column in (node, doc_id, file, row, first, last, repeated)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in kept], ["node", "doc_id", "file", "row", "first", "last", "repeated"]
        )


def _contents(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches of each text."""
    for batch in batches:
        rows = []
        keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
        for key, text, listed in zip(keys, batch.column(3), batch.column(4), strict=True):
            data = text.as_py()
            for place in listed.as_py():
                content = data[place["first"] : place["last"] + window]
                rows.append((place["node"], *key, place["first"], content))
        if rows:
            kinds = [pa.int64()] * 4 + [pa.int32(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "file", "row", "doc_id", "first", "content"])


def repeated_windows(contents: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start earlier in these contents, given in order of precedence:
    the number of their content and their start in it."""
    text = np.frombuffer(b"".join(contents), dtype=np.uint8)
    lengths = np.array([len(content) for content in contents])
    owner = np.repeat(np.arange(len(contents)), lengths)
    starts = np.cumsum(lengths) - lengths
    inside = np.arange(len(text)) - starts[owner] <= (lengths - window)[owner]
    order = suffix_array(text)
    shared = common_prefixes(text, order, window)
    order, shared = order[inside[order]], _lowest_between(shared[order], inside[order])
    group = np.flatnonzero(shared < window)
    if not len(group):
        return group, group
    earliest = np.repeat(np.minimum.reduceat(order, group), np.diff(group, append=len(order)))
    later = np.sort(order[order > earliest])
    return owner[later], later - starts[owner[later]]


def _lowest_between(shared: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Common prefixes of neighbours after the suffixes between them are left out."""
    at = np.flatnonzero(kept)
    if not len(at):
        return shared[:0]
    lowest = np.minimum.reduceat(shared[: at[-1] + 1], np.concatenate(([0], at[:-1] + 1)))
    lowest[0] = 0
    return lowest


def _search_shards(batches: Iterator[pa.RecordBatch], window: int, rows: int) -> Iterator[pa.RecordBatch]:
    for node, file, row, doc_id, first, content in whole_groups(batches, rows):
        order = np.lexsort((first, row, file, doc_id, node))
        found, start = repeated_windows([content[i] for i in order], window)
        if len(found):
            begins = np.flatnonzero((np.diff(found, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
            at, start, length = order[found[begins]], start[begins], np.diff(begins, append=len(start))
            places = [pa.array((first[at] + start + more).astype(np.int32)) for more in (0, length - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(file[at]), pa.array(row[at]), *places], ["file", "row", "first", "last"])


def _sources(documents: DataFrame) -> DataFrame:
    return documents.select(
        f"{ROW_KEY}.file", f"{ROW_KEY}.row",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), text_bytes().alias("text"),
    )


def repeated_bytes(
    documents: DataFrame, window: int = WINDOW_BYTES, node: int = NODE_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Per document with a repeat: file, row and ``spans``, the first and last starts of
    stretches of windows that also start earlier in the corpus.

    The result isn't stored, so that a join of it with the same texts can use the exchange
    that brought them together with their stretches.
    """
    texts, shard_rows = _sources(documents), shard_bytes // (2 * window)

    def sorted_out(found: DataFrame) -> DataFrame:
        by_node = found.repartition("node").sortWithinPartitions("node")
        return by_node.mapInArrow(_sort_out, LISTED_DDL)

    def with_texts(stretches: DataFrame) -> DataFrame:
        place = F.struct("node", "first", "last")
        listed = stretches.groupBy("file", "row").agg(F.collect_list(place).alias("stretches"))
        return texts.join(listed, ["file", "row"]).select("file", "row", "doc_id", "text", "stretches")

    listed = store(sorted_out(texts.mapInArrow(lambda batches: _stretches(batches, window, node), STRETCH_DDL)), "stretches")
    repeats, open_ones = listed.filter("repeated"), listed.filter("not repeated")
    crowded = written_once(open_ones.groupBy("node").count().filter(F.col("count") > shard_rows).select("node"))
    if not crowded.isEmpty():
        windows = with_texts(open_ones.join(crowded, "node", "left_semi"))
        single = sorted_out(windows.mapInArrow(lambda batches: _single_windows(batches, window), STRETCH_DDL))
        repeats = repeats.unionByName(single.filter("repeated"))
        open_ones = open_ones.join(crowded, "node", "left_anti")
    contents = with_texts(open_ones).mapInArrow(
        lambda batches: _contents(batches, window),
        "node long, file long, row long, doc_id long, first int, content binary",
    )
    shards = contents.repartition("node").sortWithinPartitions("node")
    searched = shards.mapInArrow(
        lambda batches: _search_shards(batches, window, shard_rows), "file long, row long, first int, last int"
    )
    repeats = repeats.select("file", "row", "first", "last").unionByName(searched)
    return repeats.groupBy("file", "row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeated_bytes(
    documents: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Each document without the byte strings that occur earlier in the corpus.

    A byte goes if a string of ``window`` bytes that covers it also starts earlier: in a
    document with a smaller doc_id, or before it in the same one. Strings are judged on
    the input and never cross documents. ``documents`` needs doc_id, text and
    ``document_row_key``. Returns per row: document_row_key, doc_id, n_bytes, n_removed, n_spans (removed
    runs) and kept, the remaining bytes. Missing texts are empty. Rows without a doc_id
    come last, and rows that share one follow each other in the order of the files. An
    empty table gives an empty result.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(3), batch.column(4), strict=True):
                data, gone = np.frombuffer(text.as_py(), dtype=np.uint8), np.zeros(0, dtype=bool)
                if spans.is_valid:
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(change, spans.values.field("first").to_numpy(), 1)
                    np.add.at(change, spans.values.field("last").to_numpy() + window, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    data = data[~gone]
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                removed = int(np.count_nonzero(gone))
                rows.append((len(data) + removed, removed, runs, data.tobytes()))
            if rows:
                kinds = [pa.int64()] * 3 + [pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                names = ["file", "row", "doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names)

    joined = _sources(documents).join(repeated_bytes(documents, window, shard_bytes=shard_bytes), ["file", "row"], "left")
    result = joined.select("file", "row", "doc_id", "text", "spans").mapInArrow(
        cut, "file long, row long, doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return result.select(
        F.struct("file", "row").alias(ROW_KEY), F.expr(f"nullif(doc_id, {LAST_ID})").alias("doc_id"),
        "n_bytes", "n_removed", "n_spans", "kept",
    )


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What repeated strings of 100 bytes leave of each row of ``documents``."""
    documents = with_row_key(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return remove_repeated_bytes(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
