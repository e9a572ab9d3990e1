"""Pack a stream of documents into training sequences with a fixed number of open windows.

Each task reads its documents once and keeps at most ``OPEN_WINDOWS`` unfinished sequences.
A document goes whole into the window that it fills best. If it fits into none and no
further window may be opened, the fullest one is topped up with the document's first tokens
and emitted, and the search goes on for the rest. So most documents stay whole, and nothing
is padded.

A task ends with less than one window of tokens. These leftovers are merged over the tasks,
some hundreds at a time, until one rest remains, which is cut at powers of two.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import store
from fleetpulse.llm.packing import tokenizer_of

WINDOW_TOKENS = 2048
OPEN_WINDOWS = 128
END_TOKEN = 1
#: Leftovers of so many tasks are merged by one task.
MERGED_TASKS = 512
#: Sequences are numbered within their round and task.
TASK_SPAN, ROUND_SPAN = 1 << 32, 1 << 58

PIECES = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "task": pa.int64(), "ids": pa.binary(),
}
PIECES_DDL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, task long, ids binary"
)


@dataclass(slots=True)
class Piece:
    """Consecutive tokens of a document: little-endian 32-bit ids from ``start`` on."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: 4 * tokens], self.ids[4 * tokens :]
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, head),
            Piece(self.doc_id, self.start + tokens, self.doc_tokens, tail),
        )


class Packer:
    """Windows of one task. ``full`` collects finished sequences for the caller to take."""

    def __init__(self, capacity: int = WINDOW_TOKENS, most_open: int = OPEN_WINDOWS):
        self.capacity, self.most_open = capacity, most_open
        self.full: list[list[Piece]] = []
        self._open: dict[int, list[Piece]] = {}
        self._rooms: list[tuple[int, int]] = []
        self._opened = 0

    def add(self, piece: Piece) -> None:
        while len(piece) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            self.full.append([whole])
        while len(piece):
            best = bisect_left(self._rooms, (len(piece), -1))
            if best < len(self._rooms):
                self._put(best, piece)
                return
            if len(self._rooms) < self.most_open:
                self._opened += 1
                self._open[self._opened] = [piece]
                insort(self._rooms, (self.capacity - len(piece), self._opened))
                return
            head, piece = piece.cut(self._rooms[0][0])
            self._put(0, head)

    def _put(self, place: int, piece: Piece) -> None:
        room, window = self._rooms.pop(place)
        self._open[window].append(piece)
        if room > len(piece):
            insort(self._rooms, (room - len(piece), window))
        else:
            self.full.append(self._open.pop(window))

    def close(self) -> list[Piece]:
        """Fill the fullest windows from the emptiest; the pieces of the one left over."""
        while len(self._rooms) > 1:
            _, emptiest = self._rooms.pop()
            for piece in sorted(self._open.pop(emptiest), key=len, reverse=True):
                while len(piece):
                    if not self._rooms:
                        self._opened += 1
                        self._open[self._opened] = []
                        self._rooms.append((self.capacity, self._opened))
                    best = bisect_left(self._rooms, (len(piece), -1))
                    place = best if best < len(self._rooms) else 0
                    head, piece = piece.cut(min(len(piece), self._rooms[place][0]))
                    self._put(place, head)
        return [piece for window in self._open.values() for piece in window]


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces as sequences whose lengths are different powers of two."""
    left, sequences = sum(map(len, pieces)), []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequences.append([])
        while room:
            head, tail = pieces.pop().cut(room)
            sequences[-1].append(head)
            room -= len(head)
            if len(tail):
                pieces.append(tail)
    return sequences


class _Numbered:
    """Rows of the sequences of one task."""

    def __init__(self, task: int, merges: int):
        self.task, self._next = task, merges * ROUND_SPAN + task * TASK_SPAN

    def rows(self, sequences: list[list[Piece]]) -> Iterator[tuple]:
        for sequence in sequences:
            offset = 0
            for p in sequence:
                yield (p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, self._next, offset, self.task, None)
                offset += len(p)
            self._next += 1

    def leftovers(self, pieces: list[Piece]) -> Iterator[tuple]:
        for p in pieces:
            yield (p.doc_id, p.start, len(p), None, p.doc_tokens, None, None, self.task, bytes(p.ids))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in PIECES]
    arrays = [pa.array(column, kind) for column, kind in zip(columns, PIECES.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, list(PIECES))


def _packed(documents: DataFrame, tokenizer_file: str, capacity: int, most_open: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = tokenizer_of(tokenizer_file), np.array([END_TOKEN], dtype="<u4").tobytes()
        packer, numbered = Packer(capacity, most_open), _Numbered(TaskContext.get().partitionId(), 0)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(tokenizer.encode(text.as_py() or "") + end)
                packer.add(Piece(doc_id, 0, len(ids) // 4, ids))
            yield _batch(list(numbered.rows(packer.full)))
            packer.full = []
        rest = packer.close()
        yield _batch([*numbered.rows(packer.full), *numbered.leftovers(rest)])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES_DDL)


def _merged(leftovers: DataFrame, merges: int, last: bool, capacity: int, most_open: int) -> DataFrame:
    def merge(table: pa.Table) -> pa.Table:
        rows = table.select(["doc_id", "start", "doc_tokens", "ids", "task"]).to_pylist()
        packer, numbered = Packer(capacity, most_open), _Numbered(rows[0]["task"] // MERGED_TASKS, merges)
        for row in rows:
            packer.add(Piece(row["doc_id"], row["start"], row["doc_tokens"], memoryview(row["ids"])))
        rest = packer.close()
        if last:
            packer.full += powers_of_two(rest)
            rest = []
        return pa.Table.from_batches([_batch([*numbered.rows(packer.full), *numbered.leftovers(rest)])])

    return leftovers.groupBy(F.floor(F.col("task") / MERGED_TASKS)).applyInArrow(merge, PIECES_DDL)


def pack_stream(
    documents: DataFrame, tokenizer_file: str, capacity: int = WINDOW_TOKENS, most_open: int = OPEN_WINDOWS
) -> DataFrame:
    """Place every token of every document in sequences of ``capacity`` tokens.

    Returns per piece: doc_id, start (tokens of its document before it), length, ids_crc32
    (of its little-endian 32-bit ids), doc_tokens (of its document, end token included),
    sequence_id and offset (its place there, without gaps). All sequences are full but the
    last few, whose lengths are powers of two. Missing and empty texts hold one end token.
    Repeated rows and missing doc_ids are packed like any other row; other columns are
    ignored. An empty table gives an empty result.
    """
    packed = store(_packed(documents, tokenizer_file, capacity, most_open), "windows")
    parts, merges = [packed], 0
    tasks = 1 + (packed.agg(F.max("task")).first()[0] or 0)
    while tasks:
        merges, last = merges + 1, tasks <= MERGED_TASKS
        tasks = 0 if last else -(-tasks // MERGED_TASKS)
        leftovers = parts[-1].filter("ids is not null")
        parts.append(store(_merged(leftovers, merges, last, capacity, most_open), "windows"))
    pieces = parts[0]
    for part in parts[1:]:
        pieces = pieces.unionByName(part)
    return pieces.filter("ids is null").drop("task", "ids")


def packed_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens over the whole ``documents`` table."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_stream(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
