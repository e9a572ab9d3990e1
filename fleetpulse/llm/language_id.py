"""Tell the language of documents with bit-sliced n-gram filters.

One Bloom filter table holds all languages: each slot is a bitmask with one bit per
language, in as many 64-bit words as that takes, and the masks at an n-gram's slots, joined by AND, name every language in
which that n-gram is typical. A text's n-grams are looked up, hits are counted per
language and corrected for the filter's false positives, and the language with the
most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import ROW_KEY, with_row_key

UNKNOWN = "und"
#: Labelled documents of each language that the filters are learned from, about this many at most.
TRAINING_DOCUMENTS = 40_000
#: N-grams rarer than this in every language are left out, which bounds the model.
LEAST_SHARE = 2e-5
#: An n-gram is typical of a language if its share there reaches this part of its
#: highest share in any language.
TYPICAL = 0.5
#: A document with a smaller share of known n-grams is in none of the languages.
LEAST_KNOWN = 0.05
WORD_BITS = 64

LETTER = regex.compile(r"\p{L}")


def text_grams(text: str) -> np.ndarray:
    """The lower-cased text's runs of four UTF-8 bytes as numbers; a space closes
    either end."""
    data = np.frombuffer(f" {text.lower()}  ".encode(), dtype=np.uint8).astype(np.uint32)
    return data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24


@dataclass(frozen=True)
class LanguageFilters:
    """The bit-sliced filter table and what each language's false positives are.

    Row w of the table holds word w of every slot's bitmask.
    """

    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray

    @staticmethod
    def build(languages: list[str], grams: np.ndarray, spoken: np.ndarray) -> LanguageFilters:
        """``grams[i]`` is typical of the language numbered ``spoken[i]``."""
        # A language only fills bits of its own, so the largest one bounds the slots needed.
        needed = min(16 * len(grams), 64 * int(np.bincount(spoken).max(initial=0)))
        size = 1 << max(10, needed.bit_length())
        table = np.zeros((-(-len(languages) // WORD_BITS), size), dtype=np.uint64)
        masks = np.left_shift(np.uint64(1), (spoken % WORD_BITS).astype(np.uint64))
        for slot in _slots(grams, size):
            np.bitwise_or.at(table.reshape(-1), spoken // WORD_BITS * size + slot, masks)
        filled = [
            (table[i // WORD_BITS] >> np.uint64(i % WORD_BITS) & np.uint64(1)).mean() for i in range(len(languages))
        ]
        return LanguageFilters(languages, table, np.square(filled))

    def hits(self, text: str) -> np.ndarray:
        """Per language the share of the text's n-grams that are typical of it."""
        first, second = _slots(text_grams(text), self.table.shape[1])
        found = []
        for start, word in zip(range(0, len(self.languages), WORD_BITS), self.table, strict=True):
            masks, times = np.unique(word[first] & word[second], return_counts=True)
            own = np.arange(min(WORD_BITS, len(self.languages) - start), dtype=np.uint64)
            bits = masks[None, :] >> own[:, None] & np.uint64(1)
            found.append(bits.astype(np.int64) @ times / times.sum())
        found = np.concatenate(found)
        return np.clip((found - self.false_positives) / (1 - self.false_positives), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The language, the winner's part of its and the next one's hits, and the
        share of n-grams typical of the winner."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, 0.0
        hits = self.hits(text)
        best = int(hits.argmax())
        rest = np.delete(hits, best).max(initial=0.0)
        total = hits[best] + rest
        return self.languages[best], float(hits[best] / total) if total else 0.0, float(hits[best])


def _slots(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    last = np.uint64(size - 1)
    return (mixed & last).astype(np.int64), (mixed >> np.uint64(24) & last).astype(np.int64)


def learn_filters(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Learn the filters from doc_id, text and lang of labelled rows.

    Rows without text or lang are left out. Each language has a bounded sample of its
    own, taken by a hash of doc_id and text, with at least one row however rare the
    language is. N-grams are counted by Spark; the driver gets those frequent enough in
    some language, whose number ``LEAST_SHARE`` bounds.
    """
    draw = F.xxhash64("doc_id", "text") / F.lit(2.0**64) + 0.5
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"), draw.alias("draw")).dropna()
    limits = labelled.groupBy("lang").agg(
        F.greatest(F.lit(float(training_documents)) / F.count("*"), F.min("draw")).alias("limit")
    )
    sample = labelled.join(F.broadcast(limits), "lang").filter("draw <= limit").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(lang, []).append(text_grams(text.as_py()))
            for lang, parts in texts.items():
                grams, times = np.unique(np.concatenate(parts), return_counts=True)
                columns = [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "times"])

    counts = sample.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram")
    counts = counts.agg(F.sum("times").alias("times")).persist()
    totals = counts.groupBy("lang").agg(F.sum("times").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("times") / F.col("total"))
    frequent = shares.filter(F.col("share") >= LEAST_SHARE).select("lang", "gram", "share").toArrow().to_pandas()
    counts.unpersist()
    languages = sorted(frequent["lang"].unique())
    top = frequent.groupby("gram")["share"].transform("max")
    typical = frequent[frequent["share"] >= TYPICAL * top]
    spoken = typical["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilters.build(languages, typical["gram"].to_numpy(np.uint32), spoken)


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of them, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Tell the language of every whole text.

    ``documents`` needs doc_id, text and ``document_row_key``. Returns per row: document_row_key, doc_id,
    lang_pred (``und`` for a text that is missing or has no letter), score (0 to 1) and
    known, the share of n-grams typical of that language. Filters learned from nothing
    answer ``und`` throughout.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(3)]
            if found:
                lang, score, known = zip(*found, strict=True)
                columns = [*batch.columns[:3], pa.array(lang), pa.array(score), pa.array(known)]
                yield pa.RecordBatch.from_arrays(columns, ["file", "row", "doc_id", "lang_pred", "score", "known"])

    rows = documents.select(
        f"{ROW_KEY}.file", f"{ROW_KEY}.row", F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    found = rows.mapInArrow(
        predict, "file long, row long, doc_id long, lang_pred string, score double, known double"
    )
    return found.select(F.struct("file", "row").alias(ROW_KEY), "doc_id", "lang_pred", "score", "known")


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """The documents without those that are in no language: texts without letters and
    texts that share hardly any n-grams with any language that ``lang`` names. If it
    names none, only texts without letters go."""
    filters = learn_filters(documents)
    if not filters.languages:
        return documents.filter(F.col("text").rlike(LETTER.pattern))
    keyed = with_row_key(documents)
    found = identify_languages(keyed, filters)
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("known") >= LEAST_KNOWN)).select(ROW_KEY)
    return keyed.join(kept, ROW_KEY, "left_semi").select(*documents.columns)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each row of ``documents``, learned from three quarters of them."""
    documents = with_row_key(spark.read.parquet(f"{source_dir}/documents.parquet"))
    found = identify_languages(documents, learn_filters(documents.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
