"""Align the tokens that two tokenizers make of the same text.

Tokens of both tokenizers are linked where their bytes overlap, and a text falls into groups
at the offsets where both end a token. How often a pair of tokens is linked in the whole
corpus tells which token of one vocabulary stands for which of the other.

The first pass over the documents counts links per pair. The distinct pairs are dealt to
shards of bounded size, each with a minimal perfect hash function, so that counts are plain
vectors without keys to search; the vectors of groups of tasks are summed as a tree. The
second pass aligns the documents again and looks up the count of each link. It holds the
vectors of at most ``PASS_SHARDS`` shards; a corpus with more pairs takes a pass for each
such set, whose results add up.

Both tokenizers start a new token at a space before a word, so each distinct word of a batch
of texts is aligned once.
"""

from __future__ import annotations

import functools
import itertools
import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import ROW_KEY, mix64, store, with_row_key
from fleetpulse.llm.packing import space_led_words, tokenizer_of
from fleetpulse.llm.perfect_hash import PerfectHash

#: Distinct pairs in a shard, and shards whose counts a task holds at once.
SHARD_PAIRS, PASS_SHARDS = 1 << 16, 128
#: Tasks whose counts are summed by one task.
SUMMED_TASKS = 64
BUCKET_BITS = 20
#: Bytes of text that are aligned at once, and words that are tokenised as one text.
PART_BYTES, JOINED_WORDS = 1 << 22, 2000

#: White space of any kind, as Arrow's regular expressions write it.
SPACE = r"[\s\v\p{Z}\x{1C}-\x{1F}\x{85}]"

SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
ALIGNED_DDL = f"file long, row long, doc_id long, {' long, '.join(SUMS)} long, groups string"
SHARD_DDL = "shard long, slice long, function binary, counts binary"


@dataclass
class Alignment:
    """The distinct words of some texts with their aligned tokens, and the texts as words."""

    #: Numbers of the words of all texts, and how many of them come before each text's end.
    words: np.ndarray
    ends: np.ndarray
    #: Per distinct word its tokens A and B, groups and links; the links (pairs of token ids
    #: as one 32-bit value) follow each other in ``links``.
    sizes: np.ndarray
    links: np.ndarray
    groups: list[str]


class Aligner:
    """Aligns the tokens of two tokenizers word by word."""

    def __init__(self, tokenizer_file: str, piece_model: str):
        self._bytewise = tokenizer_of(tokenizer_file)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.vocabulary = self._pieces.get_piece_size()
        bytewise = self._bytewise.token_bytes
        if (max(bytewise) + 1) * self.vocabulary > 1 << 32:
            raise ValueError("pairs of these vocabularies do not fit 32 bits")
        self._spelling = [
            bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._pieces.id_to_piece, range(self.vocabulary)))
        ]
        self._lengths_a = np.array([len(bytewise.get(i, b"")) for i in range(max(bytewise) + 1)])
        self._lengths_b = np.array([len(piece) for piece in self._spelling])
        # Ids as they are written in groups: A before another A or a B, B before another B or a group.
        ids_a, ids_b = range(len(self._lengths_a)), range(self.vocabulary)
        self._written = [f"{i}{mark}" for ids, marks in ((ids_a, ",|"), (ids_b, ",;")) for mark in marks for i in ids]

    def _aligned(
        self, words: list[str], lengths: np.ndarray, with_groups: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
        """Sizes, links and groups of words, which are read as one text with single spaces.
        ``lengths`` are in bytes. A word that the tokens of B do not spell has no tokens."""
        text = " ".join(words)
        a, b = np.frombuffer(self._bytewise.ids(f" {text}"), dtype="<u4"), np.array(self._pieces.encode(text), dtype=np.int64)
        if b"".join(map(self._spelling.__getitem__, b.tolist())) != f" {text}".encode():
            if len(words) == 1:
                yield np.zeros((1, 4), dtype=np.int64), np.zeros(0, dtype=np.uint32), [""]
            else:
                half = len(words) // 2
                yield from self._aligned(words[:half], lengths[:half], with_groups)
                yield from self._aligned(words[half:], lengths[half:], with_groups)
            return
        # Between two neighbouring token ends lies exactly one link.
        ends_a, ends_b = np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b])
        stops = np.zeros((4, ends_a[-1] + 1), dtype=np.int64)
        stops[0, ends_a] = stops[1, ends_b] = 1
        stops[2], stops[3] = stops[0] & stops[1], stops[0] | stops[1]
        up_to, ends = np.cumsum(stops, axis=1), np.flatnonzero(stops[3])
        at_a, at_b = (up_to[:2] - stops[:2])[:, ends]
        links = (a[at_a].astype(np.int64) * self.vocabulary + b[at_b]).astype(np.uint32)
        counts, groups = up_to[:, np.cumsum(lengths + 1)].T, []
        if with_groups:
            before = up_to[2] - stops[2]
            group_a, group_b = before[ends_a], before[ends_b]
            order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
            closes_a, closes_b = stops[2, ends_a], stops[2, ends_b]
            first_b = 2 * len(self._lengths_a)
            forms = np.concatenate([a + closes_a * len(self._lengths_a), first_b + b + closes_b * self.vocabulary])[order]
            written = list(map(self._written.__getitem__, forms.tolist()))
            cuts = [0, *(counts[:, 0] + counts[:, 1]).tolist()]
            groups = ["".join(written[start:stop]) for start, stop in itertools.pairwise(cuts)]
        yield np.diff(counts, axis=0, prepend=0), links, groups

    def align(self, texts: pa.StringArray, with_groups: bool = True) -> Alignment:
        """Texts that are missing, empty or not spelled by the tokens have no words."""
        in_texts = _words(texts)
        lengths = in_texts.value_lengths().to_numpy().astype(np.int64)
        coded = in_texts.flatten().dictionary_encode()
        # Words with white space at an end are tokenised on their own.
        alone = pc.match_substring_regex(coded.dictionary, f"^{SPACE}|{SPACE}$").to_numpy(zero_copy_only=False)
        order, joined = np.argsort(alone, kind="stable"), int(np.count_nonzero(~alone))
        distinct = coded.dictionary.take(pa.array(order))
        numbers = np.empty(len(order), dtype=np.int64)
        numbers[order] = np.arange(len(order))
        words = numbers[coded.indices.to_numpy()]

        sizes_in_bytes, spelled = pc.binary_length(distinct).to_numpy().astype(np.int64), distinct.to_pylist()
        cuts = [*range(0, joined, JOINED_WORDS), *range(joined, len(order) + 1)]
        parts = [
            part for start, stop in itertools.pairwise(cuts)
            for part in self._aligned(spelled[start:stop], sizes_in_bytes[start:stop], with_groups)
        ]
        sizes = np.concatenate([np.zeros((0, 4), dtype=np.int64), *[part[0] for part in parts]])
        links = np.concatenate([np.zeros(0, dtype=np.uint32), *[part[1] for part in parts]])

        unspelled = np.diff(np.cumsum(np.append(0, sizes[words, 0] == 0))[np.cumsum(np.append(0, lengths))]) > 0
        words, lengths = words[~np.repeat(unspelled, lengths)], np.where(unspelled, 0, lengths)
        return Alignment(words, np.cumsum(np.append(0, lengths)), sizes, links, [g for part in parts for g in part[2]])


def _words(texts: pa.StringArray) -> pa.ListArray:
    """``space_led_words`` of each text, none for missing and empty ones."""
    texts = texts.fill_null("")
    plain = pc.invert(pc.match_substring_regex(texts, f"^$|^ | ({SPACE}|$)")).to_numpy(zero_copy_only=False)
    others = [space_led_words(text) if text else [] for text in texts.filter(pa.array(~plain)).to_pylist()]
    split = pa.concat_arrays([pc.split_pattern(texts.filter(pa.array(plain)), " "), pa.array(others, pa.list_(pa.string()))])
    return split.take(pa.array(np.argsort(np.argsort(~plain, kind="stable"), kind="stable")))


@functools.lru_cache(maxsize=1)
def _aligner(tokenizer_file: str, piece_model: str) -> Aligner:
    return Aligner(tokenizer_file, piece_model)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``PART_BYTES`` of text, the last column."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PART_BYTES)) + 1
        for start, stop in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def _bucket(pairs: np.ndarray) -> np.ndarray:
    return (mix64(pairs.astype(np.uint64)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, dtype=int)
    return pairs[first], np.add.reduceat(counts, first) if len(pairs) else counts


def _link_counts(texts: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Links per pair of tokens, counted by each task: pair, bucket, links and task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        for part in _parts(batches):
            found = _aligner(*files).align(part.column("text"), with_groups=False)
            times = np.repeat(np.bincount(found.words, minlength=len(found.sizes)), found.sizes[:, 3])
            pairs, links = _summed(np.append(pairs, found.links[times > 0]), np.append(links, times[times > 0]))
        task = np.full(len(pairs), TaskContext.get().partitionId(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs.astype(np.int64)), pa.array(_bucket(pairs)), pa.array(links), pa.array(task)],
            ["pair", "bucket", "links", "task"],
        )

    return texts.select("text").mapInArrow(count, "pair long, bucket long, links long, task long")


def _hash_function(shard: tuple, pairs: pa.Table) -> pa.Table:
    made = PerfectHash(pairs.column("pair").to_numpy().astype(np.uint32))
    return pa.table({"shard": [shard[0].as_py()], "function": [pickle.dumps(made)]})


def _count_vector(key: tuple, counted: pa.Table, functions: pa.Table) -> pa.Table:
    """Counts of a shard over some tasks, as a vector indexed by the shard's hash function."""
    function = functions.column("function")[0].as_py()
    numbered = pickle.loads(function)
    numbers = numbered.numbers(counted.column("pair").to_numpy().astype(np.uint32))
    counts = np.zeros(len(numbered), dtype=np.int64)
    np.add.at(counts, numbers, counted.column("links").to_numpy())
    return pa.table(
        {"shard": [key[0].as_py()], "slice": [key[1].as_py()], "function": [function], "counts": [counts.tobytes()]}
    )


def _sum_of_vectors(key: tuple, vectors: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(vector.as_py(), dtype=np.int64) for vector in vectors.column("counts"))
    function = vectors.column("function")[0].as_py()
    return pa.table(
        {"shard": [key[0].as_py()], "slice": [key[1].as_py()], "function": [function], "counts": [counts.tobytes()]}
    )


def pair_counts(texts: DataFrame, files: tuple[str, str], shard_pairs: int = SHARD_PAIRS) -> tuple[DataFrame, int]:
    """One row per shard: its hash function and the counts of its pairs; and the number of shards."""
    counted = store(_link_counts(texts, files), "links")
    shards = -(-counted.select("pair").distinct().count() // shard_pairs)
    slices = 1 + (counted.agg(F.max("task")).first()[0] or 0) // SUMMED_TASKS
    counted = counted.withColumn("shard", F.shiftright(F.col("bucket") * shards, BUCKET_BITS)).withColumn(
        "slice", F.floor(F.col("task") / SUMMED_TASKS)
    )
    functions = counted.select("shard", "pair").distinct().groupBy("shard").applyInArrow(
        _hash_function, "shard long, function binary"
    )
    parts = counted.select(F.col("shard").alias("of"), F.col("slice").alias("part")).distinct()
    needed = parts.join(functions, F.col("of") == F.col("shard")).select("of", "part", "function")
    vectors = counted.groupBy("shard", "slice").cogroup(needed.groupBy("of", "part")).applyInArrow(
        _count_vector, SHARD_DDL
    )
    while slices > 1:
        slices = -(-slices // SUMMED_TASKS)
        above = vectors.withColumn("slice", F.floor(F.col("slice") / SUMMED_TASKS))
        vectors = above.groupBy("shard", "slice").applyInArrow(_sum_of_vectors, SHARD_DDL)
    return store(vectors.select("shard", "function", "counts"), "pair-counts"), shards


def _highest_counts(counts: DataFrame, vocabulary: int) -> np.ndarray:
    """Per token of the second vocabulary, the count of its most frequent pair."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for function, vector in zip(batch.column("function"), batch.column("counts"), strict=True):
                tokens = pickle.loads(function.as_py()).keys % vocabulary
                np.maximum.at(best, tokens, np.frombuffer(vector.as_py(), dtype=np.int64))
        met = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(best[met])], ["token", "links"])

    best = np.zeros(vocabulary, dtype=np.int64)
    for row in counts.mapInArrow(highest, "token long, links long").groupBy("token").agg(F.max("links")).collect():
        best[row[0]] = row[1]
    return best


def _sums_up_to(rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Column sums of the stretches of rows between neighbouring ``ends``."""
    return np.diff(np.cumsum(np.concatenate([np.zeros((1, rows.shape[1]), dtype=np.int64), rows]), axis=0)[ends], axis=0)


class PairCounts:
    """The counts of some shards, to look up."""

    def __init__(self, rows: list, shards: int):
        self._shards = shards
        self._known = {row["shard"]: (bytes(row["function"]), bytes(row["counts"])) for row in rows}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state
        self._known = {
            shard: (pickle.loads(function), np.frombuffer(counts, dtype=np.int64))
            for shard, (function, counts) in self._known.items()
        }

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for pairs of other shards."""
        found, shard = np.zeros(len(pairs), dtype=np.int64), _bucket(pairs) * self._shards >> BUCKET_BITS
        order = np.argsort(shard, kind="stable")
        ends = np.cumsum(np.bincount(shard, minlength=self._shards))
        for number, (function, counts) in self._known.items():
            own = order[ends[number - 1] if number else 0 : ends[number]]
            if len(own):
                numbers = function.numbers(pairs[own])
                found[own] = np.where(numbers >= 0, counts[numbers], 0)
        return found


def _looked_up(texts: DataFrame, files: tuple[str, str], counts, best, with_groups: bool) -> DataFrame:
    """Align the documents and sum the counts of their links, as far as ``counts`` has them."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for part in _parts(batches):
            found = aligner.align(part.column("text"), with_groups)
            pairs, places = np.unique(found.links, return_inverse=True)
            times = counts.value.of(pairs)
            is_best = (times > 0) & (times == best.value[pairs % aligner.vocabulary])
            scores = _sums_up_to(np.stack([is_best, times], axis=1)[places], np.cumsum(np.append(0, found.sizes[:, 3])))
            sums = _sums_up_to(np.concatenate([found.sizes, scores], axis=1)[found.words], found.ends)
            groups = [None] * part.num_rows
            if with_groups:
                of_words = list(map(found.groups.__getitem__, found.words.tolist()))
                groups = ["".join(of_words[start:stop])[:-1] for start, stop in itertools.pairwise(found.ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], *map(pa.array, sums.T), pa.array(groups, pa.string())],
                ["file", "row", "doc_id", *SUMS, "groups"],
            )

    return texts.mapInArrow(look_up, ALIGNED_DDL)


def align_tokenizers(
    documents: DataFrame, tokenizer_file: str, piece_model: str, shard_pairs: int = SHARD_PAIRS, pass_shards: int = PASS_SHARDS
) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a SentencePiece BPE model (B) over
    each text, which both read with a space before it.

    Returns per document: doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping pairs
    of tokens), n_best (links whose pair is the most frequent one of its B token, ties
    included), count_sum (the links' counts, added up) and groups, such as ``5,6|7;8|9,10``.
    Texts that are missing, empty or not spelled by the tokens of both (B writes the character
    U+2581 as a space) have no tokens and count nowhere. Repeated rows and missing doc_ids are
    treated like any other row, other columns are ignored, and an empty table gives an empty
    result.
    """
    spark, files = documents.sparkSession, (tokenizer_file, piece_model)
    texts = with_row_key(documents).select(
        f"{ROW_KEY}.file", f"{ROW_KEY}.row", F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    counts, shards = pair_counts(texts, files, shard_pairs)
    best = spark.sparkContext.broadcast(_highest_counts(counts, Aligner(*files).vocabulary))
    passes = []
    for first in range(0, max(shards, 1), pass_shards):
        held = counts.filter(F.col("shard").between(first, first + pass_shards - 1)).collect()
        passes.append(_looked_up(texts, files, spark.sparkContext.broadcast(PairCounts(held, shards)), best, not first))
    aligned = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            aligned = aligned.unionByName(more)
        once = [F.first(name, ignorenulls=True).alias(name) for name in ("doc_id", *SUMS[:4], "groups")]
        aligned = aligned.groupBy("file", "row").agg(*once, *[F.sum(name).alias(name) for name in SUMS[4:]])
    return aligned.select("doc_id", *SUMS, "groups")


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token alignment of the whole ``documents`` table, its groups as a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(
        spark.read.parquet(f"{source_dir}/documents.parquet"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *SUMS, digest.alias("groups_sha256"))
