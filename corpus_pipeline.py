"""Prepare the ``documents`` table for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept, written as a table and read
again. A run that was stopped goes on after its last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import __version__
from fleetpulse.llm import exact_dedup, language_id, packing, simhash, substring_dedup
from fleetpulse.sources.snapshots import TableSet, checkpoint_dir, input_fingerprint


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return language_id.keep_known_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document already holds."""
    return substring_dedup.without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents that pass every stage.

    Finished stages are found again by the files of ``documents`` and the library's
    version, so changed input starts afresh, and so does the next run after a finished
    one. At the end the tables between the stages are removed; those of an earlier,
    stopped run stay.
    """
    source = f"{sf_dir}/documents.parquet"
    tables = TableSet(spark, f"{checkpoint_dir(spark)}/corpus")
    name = tables.open_run(f"{input_fingerprint(spark, [source])}v{__version__}")
    finished, docs = tables.completed(name), spark.read.parquet(source)
    for table, stage in STAGES:
        if table not in finished:
            finished[table] = tables.write(name, table, stage(spark, docs, sf_dir), compression="zstd")
        docs = spark.read.parquet(finished[table])
    tables.commit(name)
    for table, _ in STAGES[:-1]:
        tables.discard(name, table)
    return docs
