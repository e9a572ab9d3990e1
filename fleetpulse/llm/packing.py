"""Pack documents into training sequences of a fixed token length.

Every document is tokenised whole, closed with an end token and, if it is longer
than a sequence, cut into pieces. Which lengths share a sequence is decided on the
histogram of piece lengths alone, which has at most one entry per possible length
however large the corpus is. The search is bin completion: take the largest
remaining length, list the fillings of the room beside it that no other filling
dominates, and branch on them, least waste first. Pieces then find their places by
their rank among the pieces of the same length, so no piece moves through the
driver and equal lengths need no common task.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.sources.snapshots import written_once

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SEARCH_NODES = 20_000
CACHED_WORDS = 400_000
#: Ranks of pieces of one length stay below this.
RANK_SPAN = 1 << 50

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long"
)


#: A space at an end or before other white space, and one that starts a further word.
LOOSE_SPACE, WORD_SPACE = re.compile(r"^ | (?:\s|$)"), re.compile(r"(?<=[^ ]) (?=\S)")


def space_led_words(text: str) -> list[str]:
    """``text`` cut at each single space between words; the space itself is left out."""
    return WORD_SPACE.split(text) if LOOSE_SPACE.search(text) else text.split(" ")


class WordCachedEncoder:
    """Byte-level BPE ids of whole texts as little-endian 32-bit bytes.

    A space before a word always starts a new BPE unit, so a text is the concatenation of
    its space-led words, and the ids of frequent words are kept.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = CACHED_WORDS):
        with open(tokenizer_file, encoding="utf-8") as source:
            described = json.load(source)
        special = {token["content"] for token in described["added_tokens"]}
        to_byte = _byte_of_character()
        ranks = {
            bytes(to_byte[c] for c in token): rank
            for token, rank in described["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}
        self._cached_words = cached_words

    def ids(self, text: str) -> bytes:
        """The ids of a text, without looking at its words."""
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def _new_word(self, word: str) -> bytes:
        ids = self.ids(" " + word)
        if len(self._known) >= self._cached_words:
            self._known.clear()
        self._known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = space_led_words(text)
        get, new = self._known.get, self._new_word
        return self.ids(first) + b"".join([get(word) or new(word) for word in words])


def _byte_of_character() -> dict[str, int]:
    """Byte-level BPE files write each byte as one printable character: printable
    bytes as themselves, the others as the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def tokenizer_of(tokenizer_file: str) -> WordCachedEncoder:
    """The encoder of a tokenizer file, kept by each Python process."""
    return WordCachedEncoder(tokenizer_file)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens.

    A longer document is cut from its end, so only its first piece can be short.
    ``task`` and ``rank_in_task`` number the pieces of equal length. A missing text
    is an empty one and still holds the end token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = tokenizer_of(tokenizer_file), TaskContext.get().partitionId()
        end, seen = np.array([END_TOKEN], dtype="<u4").tobytes(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encoder.encode(text.as_py() or "") + end)
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, task, int(seen[length])))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            if rows:
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def fewest_bins(counts: np.ndarray) -> int:
    """A lower bound on the sequences that pieces need, ``counts[n]`` of them having
    length n: pieces over half a sequence never share one, and what does not fit
    beside them needs more."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    half = capacity // 2
    large = number[capacity] - number[half]
    small = np.arange(half + 1)
    alone = number[capacity] - number[capacity - small]
    shared = large - alone
    room = shared * capacity - (tokens[capacity - small] - tokens[half])
    below = tokens[half] - np.where(small > 0, tokens[np.maximum(small - 1, 0)], 0)
    more = np.maximum(0, -((room - below) // capacity))
    return int(max((alone + shared + more).max(), -(-tokens[capacity] // capacity)))


def _sums_below(lengths: list[int], numbers: list[int], room: int) -> list[int]:
    """Per length, the sums up to ``room`` that shorter pieces can make, as bits; the last
    entry has those of all pieces."""
    sums, below, within = 1, [], (1 << (room + 1)) - 1
    for length, number in zip(lengths, numbers, strict=True):
        below.append(sums)
        left, step = min(number, room // length), 1
        while left:
            taken = min(step, left)
            sums |= sums << (taken * length) & within
            left, step = left - taken, 2 * step
    return [*below, sums]


def _with_sum(
    lengths: list[int], numbers: list[int], below: list[int], total: int, shorter_than: int
) -> Iterator[tuple[int, ...]]:
    """Sets of pieces that add up to ``total``, longest pieces first."""
    if not total:
        yield ()
        return
    for i in range(bisect_right(lengths, total, hi=shorter_than) - 1, -1, -1):
        for copies in range(min(numbers[i], total // lengths[i]), 0, -1):
            rest = total - copies * lengths[i]
            if below[i] >> rest & 1:
                for others in _with_sum(lengths, numbers, below, rest, i):
                    yield (lengths[i],) * copies + others
        if not below[i] >> total & 1:
            return


def _dominated(filling: tuple[int, ...], left: int, waste: int) -> bool:
    """Whether one of the pieces ``left`` (lengths as bits) fits in place of some pieces of a
    filling that are together no longer. Those would fit wherever it goes, so the filling
    with that piece is never worse."""
    single, several = 0, 0
    for length in filling:
        several |= (several | single) << length
        single |= 1 << length
    longer, covered = (single | 1) << 1, 1
    while covered < waste:
        step = min(covered, waste - covered)
        longer |= longer << step
        covered += step
    places, covered = several, 0
    while covered < waste:
        step = min(covered + 1, waste - covered)
        places |= places << step
        covered += step
    return bool(((longer if waste else 0) | places) & left)


def fillings(counts: np.ndarray, room: int, most_waste: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated fillings of ``room``, least waste first; None for each dominated one, so
    that a search can count its steps."""
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    numbers = counts[lengths].tolist()
    below, available = _sums_below(lengths, numbers, room), sum(1 << length for length in lengths)
    for waste in range(min(most_waste, room) + 1):
        if below[-1] >> (room - waste) & 1:
            for filling in _with_sum(lengths, numbers, below, room - waste, len(lengths)):
                used_up = sum(1 << x for x in set(filling) if counts[x] == filling.count(x))
                yield None if _dominated(filling, available & ~used_up, waste) else filling


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram of lengths: each piece, longest first, goes
    where the least room is left."""
    capacity = len(counts) - 1
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[length])
        while pieces:
            room = min((r for r in open_bins if r >= length), default=capacity)
            groups = open_bins.get(room)
            group, bins = groups.pop() if groups else ((), pieces)
            if groups == []:
                del open_bins[room]
            each = min(room // length, pieces)
            filled = min(bins, pieces // each)
            pieces -= filled * each
            open_bins.setdefault(room - each * length, []).append(((*group, *[length] * each), filled))
            if group and bins > filled:
                open_bins.setdefault(room, []).append((group, bins - filled))
    return [entry for groups in open_bins.values() for entry in groups]


def _branches(counts: np.ndarray, most_waste: int) -> Iterator[tuple[tuple[int, ...], int] | None]:
    """Sequences that the largest piece can begin, each as often as the pieces allow and once."""
    largest, rest = int(np.flatnonzero(counts)[-1]), counts.copy()
    rest[largest] -= 1
    for filling in fillings(rest, len(counts) - 1 - largest, most_waste):
        if filling is None:
            yield None
            continue
        group = (largest, *filling)
        times = min(int(counts[x]) // group.count(x) for x in set(group))
        yield group, times
        if times > 1:
            yield group, 1


def pack_lengths(counts: np.ndarray, nodes: int = SEARCH_NODES) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence: ``(lengths, number of such sequences)``.

    ``counts[n]`` pieces have length n; the last index is the sequence length. The best-fit
    packing is the first to beat. The search ends when the best packing meets the lower
    bound, when nothing is left to try, or after ``nodes`` steps, and then returns the best
    complete packing found; every piece is always packed.
    """
    counts = np.asarray(counts, dtype=np.int64)
    capacity, least = len(counts) - 1, fewest_bins(counts)
    tokens = int((counts * np.arange(capacity + 1)).sum())
    plan = best_fit(counts)
    best, best_bins, steps = None, sum(times for _, times in plan), 0

    def spare(waste: int) -> int:
        return (best_bins - 1) * capacity - tokens - waste

    path = [(counts, 0, 0, None, _branches(counts, spare(0)))] if best_bins > least else []
    while path and best_bins > least and steps < nodes:
        left, bins, waste, chain, branches = path[-1]
        steps += 1
        branch = next(branches, ())
        if branch == () or spare(waste) < 0:
            path.pop()
        elif branch:
            group, times = branch
            after = left.copy()
            np.subtract.at(after, list(group), times)
            bins, waste, chain = bins + times, waste + (capacity - sum(group)) * times, (chain, group, times)
            if not after.any():
                best, best_bins = (chain, bins) if bins < best_bins else (best, best_bins)
            elif spare(waste) >= 0 and bins + fewest_bins(after) < best_bins:
                path.append((after, bins, waste, chain, _branches(after, spare(waste))))
    if best is None:
        return plan
    plan = []
    while best is not None:
        best, group, times = best
        plan.append((group, times))
    return plan[::-1]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (key of the first piece, first sequence, offset), by key: pieces of one
    length take the places of that length in order of their rank."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for group, times in plan:
        offset = 0
        for length in group:
            rank = used.get(length, 0)
            rows.append((length * RANK_SPAN + rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, nodes: int = SEARCH_NODES
) -> DataFrame:
    """Place every document in as few sequences of ``capacity`` tokens as the search finds.

    Returns per piece: doc_id, piece, start (tokens of its document before it), length,
    ids_crc32 (of its little-endian 32-bit ids), sequence_id and offset (its place
    there, without gaps). Missing and empty texts hold one end token. Repeated rows and
    missing doc_ids are packed like any other row; other columns are ignored. An empty
    table gives an empty result.
    """
    pieces = written_once(token_pieces(documents, tokenizer_file, capacity))
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row["length"]] = row["pieces"]
    places = _places(pack_lengths(counts, nodes))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("length").to_numpy() * RANK_SPAN + batch.column("rank").to_numpy()
            at = places[np.searchsorted(places[:, 0], key, side="right") - 1]
            columns = [*batch.columns[:5], pa.array(at[:, 1] + key - at[:, 0]), pa.array(at[:, 2])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(firsts, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank_in_task")).alias("rank")
    )
    return ranked.mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens over the whole ``documents`` table."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
