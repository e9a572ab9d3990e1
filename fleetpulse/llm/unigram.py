"""SentencePiece encoding, decoding and token counts by unigram Viterbi search.

An Aho-Corasick automaton over the vocabulary reports every piece that ends at a
position, following its output links from the longest to the shortest, and each match
relaxes the best score there. Pieces hold white space only in front, so a text is
searched word by word and the results of frequent words are kept. Scores are those of
the model file; a file that was made for merge-based encoding is read as a unigram
model too.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: A character that no piece covers scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000


class UnigramModel:
    """The pieces of a SentencePiece model file and the searches over them."""

    def __init__(self, model_file: str, cached_words: int = CACHED_WORDS):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._normalize = model.normalize
        self._unknown, self._cached_words = model.unk_id(), cached_words
        self._byte_ids: dict[int, int] = {}
        self._pieces: list[bytes] = []
        automaton, scores = ahocorasick.Automaton(), []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._byte_ids[int(piece[3:5], 16)] = i
                self._pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unused(i) or model.is_unknown(i):
                self._pieces.append("�".encode() if model.is_unknown(i) else b"")
            else:
                self._pieces.append(piece.replace(SPACE, " ").encode())
                scores.append(model.get_score(i))
                automaton.add_word(piece, (len(piece), scores[-1], i))
        automaton.make_automaton()
        self._matches = automaton.iter
        self._least = min(scores) - UNKNOWN_PENALTY
        self._ids: dict[str, bytes] = {}
        self._counts: dict[str, int] = {}

    def words(self, text: str) -> list[str]:
        return WORDS.findall(self._normalize(text))

    def _best(self, word: str) -> list[tuple[int, int]]:
        """For each end position the length and id of the last piece of the best path.

        Of equal scores the longest last piece wins. A character without a piece of its
        own can stand alone as an unknown one.
        """
        total, last, end = [0.0], [], 0
        for at, (length, score, piece) in self._matches(word):
            while end <= at:
                total.append(total[end] + self._least)
                last.append((1, self._unknown))
                end += 1
            score += total[end - length]
            if score > total[end]:
                total[end], last[-1] = score, (length, piece)
        last += [(1, self._unknown)] * (len(word) - end)
        return last

    def _encode_word(self, word: str) -> bytes:
        last, end, path = self._best(word), len(word), []
        while end:
            length, piece = last[end - 1]
            if piece == self._unknown and self._byte_ids:
                path += [self._byte_ids[byte] for byte in reversed(word[end - 1].encode())]
            else:
                path.append(piece)
            end -= length
        ids = array("i", path[::-1]).tobytes()
        if len(self._ids) >= self._cached_words:
            self._ids.clear()
        self._ids[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        known, new = self._ids.get, self._encode_word
        return b"".join([known(word) or new(word) for word in self.words(text)])

    def decode(self, ids: np.ndarray) -> str:
        """The normalised text that the ids stand for."""
        pieces = self._pieces
        text = b"".join([pieces[i] for i in ids.tolist()]).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text

    def _count_word(self, word: str) -> int:
        """The length of the best path, carried along with its score."""
        total, count, end = [0.0], [0], 0
        for at, (length, score, _) in self._matches(word):
            while end <= at:
                total.append(total[end] + self._least)
                count.append(count[end] + (len(word[end].encode()) if self._byte_ids else 1))
                end += 1
            score += total[end - length]
            if score > total[end]:
                total[end], count[end] = score, count[end - length] + 1
        rest = word[end:]
        found = count[end] + (len(rest.encode()) if self._byte_ids else len(rest))
        if len(self._counts) >= self._cached_words:
            self._counts.clear()
        self._counts[word] = found
        return found

    def count(self, text: str) -> int:
        """The number of ids of a text, without making them."""
        known, new = self._counts.get, self._count_word
        return sum([known(word) or new(word) for word in self.words(text)])


@functools.lru_cache(maxsize=1)
def _model(model_file: str) -> UnigramModel:
    return UnigramModel(model_file)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the ids of each whole text. Missing and empty texts have no ids; rows
    may repeat or lack a doc_id, and other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for batch in batches:
            found = [model.encode(text.as_py()) for text in batch.column(1)]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(found), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

    return _texts(documents).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and the text they stand for; missing ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for batch in batches:
            texts = [model.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and n_tokens of each whole text, as many as ``encode_documents`` makes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for batch in batches:
            counts = pa.array([model.count(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["doc_id", "n_tokens"])

    return _texts(documents).mapInArrow(count, "doc_id long, n_tokens long")


def _model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ids of each row of ``documents``, with a hash of the text they decode to."""
    encoded = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), _model_file())
    decoded = decode_documents(encoded, _model_file())
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of tokens of each row of ``documents``."""
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), _model_file())
