"""Remove word passages that earlier documents already hold.

The corpus is read as a sparse de Bruijn graph. Every window of ``window`` words has
one least word k-mer, its node, and the windows that follow each other with the same
node form one edge, labelled with a hash of its words. Equal windows always lie under
equal nodes, so only nodes met in several documents matter:

* a node with one edge throughout does not branch. Its path is compact: all windows on
  it repeat together, and every document but the first loses them at once;
* where a node branches, the edges' source coordinates lead back to the texts and each
  of their windows is compared on its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import ROW_KEY, mix64, store, stored, text_bytes, with_row_key

WINDOW_WORDS = 50
NODE_WORDS = 16
MULTIPLIER = 0x9E3779B97F4A7C15
#: Stands for a missing doc_id, which comes after all others.
LAST_ID = (1 << 63) - 1

EDGE_DDL = "file long, row long, doc_id long, node long, edge long, first int, last int"
WINDOW_DDL = "file long, row long, doc_id long, node long, words_hash long, first int, last int"


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64."""
    steps = np.full((2, size), MULTIPLIER, dtype=np.uint64)
    steps[1] = pow(MULTIPLIER, -1, 1 << 64)
    steps[:, 0] = 1
    powers, inverses = np.multiply.accumulate(steps, axis=1)
    return powers, inverses


class Spans:
    """Hashes of any stretch of one token sequence, from sums over its prefixes."""

    def __init__(self, tokens: np.ndarray):
        powers, self._inverses = _powers(1 << max(16, len(tokens).bit_length()))
        self._sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
        np.cumsum(tokens * powers[: len(tokens)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(sums + (ends - starts).astype(np.uint64))


def window_edges(spans: Spans, number: int, window: int, node: int) -> tuple[np.ndarray, ...]:
    """Nodes of a sequence of ``number`` tokens and the first and last window start of
    each of their edges; ``number`` is at least ``window``."""
    at = np.arange(number - node + 1)
    least, covered, width = spans.hashes(at, at + node), 1, window - node + 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    firsts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    lasts = np.append(firsts[1:], len(least)) - 1
    return least[firsts], firsts, lasts


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(0)), dtype=np.uint64, count=len(words))


def _edges(batches: Iterator[pa.RecordBatch], window: int, node: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, rows = [], []
        for i, text in enumerate(batch.column(3)):
            tokens = word_hashes(text.as_py())
            if len(tokens) >= window:
                spans = Spans(tokens)
                nodes, firsts, lasts = window_edges(spans, len(tokens), window, node)
                found.append((nodes, spans.hashes(firsts, lasts + window), firsts, lasts))
                rows.append(np.full(len(nodes), i))
        if found:
            nodes, edges, firsts, lasts = map(np.concatenate, zip(*found, strict=True))
            source = [column.take(pa.array(np.concatenate(rows))) for column in batch.columns[:3]]
            numbers = [pa.array(x.view(np.int64)) for x in (nodes, edges)]
            places = [pa.array(x.astype(np.int32)) for x in (firsts, lasts)]
            yield pa.RecordBatch.from_arrays(
                [*source, *numbers, *places], ["file", "row", "doc_id", "node", "edge", "first", "last"]
            )


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the listed edges of each text."""
    for batch in batches:
        for i, (text, listed) in enumerate(zip(batch.column(3), batch.column(4), strict=True)):
            spans = Spans(word_hashes(text.as_py()))
            nodes, firsts, lasts = (
                listed.values.field(name).to_numpy().astype(np.int64) for name in ("node", "first", "last")
            )
            counts = lasts - firsts + 1
            starts = np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            source = [pa.array([batch.column(k)[i].as_py()] * len(starts), pa.int64()) for k in range(3)]
            place = pa.array(starts.astype(np.int32))
            hashes = pa.array(spans.hashes(starts, starts + window).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*source, pa.array(np.repeat(nodes, counts)), hashes, place, place],
                ["file", "row", "doc_id", "node", "words_hash", "first", "last"],
            )


def _sources(documents: DataFrame) -> DataFrame:
    return documents.select(
        f"{ROW_KEY}.file", f"{ROW_KEY}.row",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), text_bytes().alias("text"),
    )


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS, node: int = NODE_WORDS) -> DataFrame:
    """Per document that repeats an earlier one: file, row and ``spans``, the first and
    last starts of stretches of windows that also start in a document with a smaller
    doc_id."""
    texts = _sources(documents)
    found = texts.mapInArrow(functools.partial(_edges, window=window, node=node), EDGE_DDL)
    with stored(found, "edges") as edges:
        nodes = edges.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
            (F.min("edge") < F.max("edge")).alias("branches"),
        )
        # Both sides of these joins are tables, so that Spark can split a frequent key.
        with stored(nodes.filter("first_id < last_id").drop("last_id"), "nodes") as repeated:
            met = store(edges.drop("edge").join(repeated, "node"), "repeats")
    compact = met.filter("not branches and doc_id > first_id").select("file", "row", "first", "last")

    place = F.struct("node", "first", "last")
    branching = met.filter("branches").groupBy("file", "row").agg(F.collect_list(place).alias("edges"))
    listed = texts.join(branching, ["file", "row"]).select("file", "row", "doc_id", "text", "edges")
    windows = store(listed.mapInArrow(functools.partial(_windows, window=window), WINDOW_DDL), "windows")
    firsts = windows.groupBy("node", "words_hash").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    firsts = store(firsts.filter("first_id < last_id").drop("last_id"), "firsts")
    single = windows.join(firsts, ["node", "words_hash"]).filter("doc_id > first_id")
    found = compact.unionByName(single.select("file", "row", "first", "last"))
    return found.groupBy("file", "row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def kept_words(text: bytes, spans: pa.ListScalar, window: int) -> tuple[int, list[bytes]]:
    """The number of words of a text and those that no listed window covers."""
    words = text.split()
    if not spans.is_valid:
        return len(words), words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, spans.values.field("first").to_numpy(), 1)
    np.add.at(change, spans.values.field("last").to_numpy() + window, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return len(words), [words[i] for i in kept.tolist()]


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the passages that an earlier document already holds.

    A word goes if a window of ``window`` consecutive words that covers it also starts
    in a document with a smaller doc_id; windows are judged on the input. ``documents``
    needs doc_id, text and ``document_row_key``. Returns per row: document_row_key, doc_id, n_words,
    n_removed and kept_text, the kept words joined by one space. Missing and empty texts
    have no words. Rows without a doc_id come after all others and leave each other
    alone, as do rows that share a doc_id. An empty table gives an empty result.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(3), batch.column(4), strict=True):
                number, kept = kept_words(text.as_py(), spans, window)
                rows.append((number, number - len(kept), b" ".join(kept).decode()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                names = ["file", "row", "doc_id", "n_words", "n_removed", "kept_text"]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names)

    kinds = [pa.int64(), pa.int64(), pa.string()]
    spans = repeated_spans(documents, window)
    joined = _sources(documents).join(spans, ["file", "row"], "left").select("file", "row", "doc_id", "text", "spans")
    result = joined.mapInArrow(
        cut, "file long, row long, doc_id long, n_words long, n_removed long, kept_text string"
    )
    return result.select(
        F.struct("file", "row").alias(ROW_KEY), F.expr(f"nullif(doc_id, {LAST_ID})").alias("doc_id"),
        "n_words", "n_removed", "kept_text",
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text`` and ``n_chars`` adjusted;
    texts without one stay as they are."""
    keyed = with_row_key(documents)
    changed = remove_repeats(keyed).filter("n_removed > 0").select(ROW_KEY, "kept_text")
    new = {"text": F.coalesce("kept_text", "text")}
    if "n_chars" in documents.columns:
        length = F.length("kept_text").cast(documents.schema["n_chars"].dataType)
        new["n_chars"] = F.coalesce(length, "n_chars")
    return keyed.join(changed, ROW_KEY, "left").withColumns(new).select(*documents.columns)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What repeated passages of 50 words leave of each row of ``documents``."""
    documents = with_row_key(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
