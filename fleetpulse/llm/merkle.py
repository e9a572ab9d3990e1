"""A Merkle tree over a document table: one digest that vouches for the whole data set,
and for each document a proof that it belongs to it.

Each source has a tree of its own over its documents in order of doc_id, and the roots of
the sources form a last tree. A node is the digest of up to 16 consecutive nodes.

A document's rank within its source, written in base 16, is its way up the tree. Grouping
the last digit away nests 16 documents in a struct, the next digit nests 16 of those, and
after three digits a block of 4,096 documents is one row, whatever the size of the source.
Only the digests of blocks climb further, in blocks of their own. On the way down each
block unfolds its structs again and hands every child the digests beside it, so that proofs
come from the nested rows themselves and not from joins of documents with tree nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import store
from fleetpulse.operators.ordering import sequence_numbers

FANOUT = 16
DIGITS = 3
BLOCK = FANOUT**DIGITS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH_DDL = "array<struct<left: string, right: string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-``
    if it is missing, so that no two different rows read alike."""
    texts = [field.cast("string") for field in fields]
    marked = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(m, F.lit("-")) for m in marked]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to when it is hashed with the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of the digests beside a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per tree and block of 4,096 nodes: tree, size, block and ``node``, a struct
    of digest and children, whose children are such structs down to the given nodes.

    ``nodes`` has tree, size (nodes of the tree), rank (from 0), digest and item. A tree's
    last node is its root, so a level above which nothing is left to join hashes nothing.
    """
    digits = [F.shiftright("rank", 4 * level).bitwiseAND(FANOUT - 1).alias(f"digit{level}") for level in range(DIGITS)]
    frame = nodes.select(
        "tree", "size", F.shiftright("rank", 4 * DIGITS).alias("block"), *digits, F.struct("digest", "item").alias("node")
    ).repartition("tree", "block")
    for level in range(DIGITS):
        keys = ["tree", "size", "block", *[f"digit{above}" for above in range(level + 1, DIGITS)]]
        placed = F.struct(F.col(f"digit{level}").alias("digit"), "node")
        run = frame.groupBy(*keys).agg(F.sort_array(F.collect_list(placed)).alias("run"))
        run = run.select(*keys, F.col("run.node").alias("children"))
        joined = F.sha2(F.array_join("children.digest", ""), 256)
        digest = F.when(F.col("size") > FANOUT**level, joined).otherwise(F.col("children")[0]["digest"])
        frame = run.select(*keys, F.struct(digest.alias("digest"), "children").alias("node"))
    return frame


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks, and so on until each tree is one row."""
    stages = []
    while True:
        stages.append(store(_nested(nodes), "merkle-blocks"))
        larger = stages[-1].filter(F.col("size") > BLOCK)
        if larger.isEmpty():
            return stages
        nodes = larger.select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "node.digest",
            F.lit(True).alias("item"),
        )


def _tops(stages: list[DataFrame]) -> DataFrame:
    """One row per tree: tree, digest of its root, and the stage that completed it."""
    parts = [
        blocks.filter(F.col("size") <= BLOCK).select("tree", "node.digest", F.lit(stage).alias("stage"))
        for stage, blocks in enumerate(stages)
    ]
    tops = parts[0]
    for part in parts[1:]:
        tops = tops.unionByName(part)
    return tops


def _child_with_path(level: int):
    """How ``transform`` makes children of that level: each with its place, and with the
    digests beside it put before the path of its parent."""

    def child(node: Column, place: Column) -> Column:
        digests = F.col("node.children.digest")
        left = F.array_join(F.slice(digests, F.lit(1), place), "")
        right = F.array_join(F.slice(digests, place + 2, F.lit(FANOUT)), "")
        beside = F.array(F.struct(left.alias("left"), right.alias("right")))
        longer = F.when(F.col("size") > FANOUT**level, F.concat(beside, F.col("path"))).otherwise(F.col("path"))
        return F.struct(node.alias("node"), place.alias("place"), longer.alias("path"))

    return child


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The nodes inside blocks, each with its own path; ``block`` becomes the node's rank."""
    for level in reversed(range(DIGITS)):
        children = F.transform("node.children", _child_with_path(level))
        blocks = blocks.select("tree", "size", "block", "subroot", "root", F.explode(children).alias("child")).select(
            "tree", "size", (F.col("block") * FANOUT + F.col("child.place")).alias("block"), "subroot", "root",
            "child.node", "child.path",
        )
    return blocks


def _descend(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node of the first stage with its path, subroot and root.

    ``tops`` has per tree: tree, stage, subroot, path of the subroot, and root. A block and
    the path above it meet by grouping on the block's number.
    """
    above = None
    for stage in reversed(range(len(stages))):
        start = tops.filter(F.col("stage") == stage).select("tree", F.lit(0).cast("long").alias("block"), "path", "subroot", "root")
        above = start if above is None else above.unionByName(start)
        both = stages[stage].unionByName(above, allowMissingColumns=True)
        met = both.groupBy("tree", "block").agg(
            *[F.first(name, ignorenulls=True).alias(name) for name in ("size", "node", "path", "subroot", "root")]
        )
        nodes = _unfolded(met)
        above = nodes.select("tree", "block", "path", "subroot", "root")
    return nodes


def manifest(documents: DataFrame, fields: tuple[str, ...] = FIELDS, carried: dict[str, Column] | None = None) -> DataFrame:
    """The Merkle tree of a table with doc_id and source, one row per document.

    Returns doc_id, leaf (digest of ``fields``), subroot (of its source), root, and path:
    per level the joined digests left and right of the document's branch. ``carried`` adds
    columns computed from the document. Documents without a doc_id come first in their
    source, documents without a source form the first source, and rows with the same doc_id
    are ordered by their digest. An empty table gives an empty result.
    """
    carried = carried or {}
    leaves = documents.select(
        F.col("source").cast("string").alias("tree"), leaf_digest(*[F.col(name) for name in fields]).alias("digest"),
        F.struct(F.col("doc_id").alias("doc_id"), *[column.alias(name) for name, column in carried.items()]).alias("item"),
    )
    order = [F.col("tree").asc_nulls_first(), F.col("item.doc_id").asc_nulls_first(), F.col("digest")]
    numbered = sequence_numbers(leaves, order, "number")
    sizes = numbered.groupBy(F.col("tree").alias("of")).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    ranked = numbered.join(sizes, F.col("tree").eqNullSafe(F.col("of")))
    stages = _climb(ranked.select("tree", "size", (F.col("number") - F.col("first")).alias("rank"), "digest", "item"))

    sources = sequence_numbers(_tops(stages), [F.col("tree").asc_nulls_first()], "number")
    crown = _climb(sources.select(
        F.lit("").alias("tree"), F.lit(sources.count()).alias("size"), (F.col("number") - 1).alias("rank"), "digest",
        F.struct("tree", "stage").alias("item"),
    ))
    root = _tops(crown).select(
        "tree", "stage", F.array().cast(PATH_DDL).alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root")
    )
    subroots = _descend(crown, root).select(
        "node.item.tree", "node.item.stage", "path", F.col("node.digest").alias("subroot"), "root"
    )
    return _descend(stages, subroots).select(
        "node.item.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", "path",
        *[F.col("node.item")[name].alias(name) for name in carried],
    )


def tamper_checked_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proofs of the whole ``documents`` table, tried on altered documents.

    About a fifth of the documents, chosen by a checksum of their doc_id, are checked with
    the letters A-Z of their text in lower case; their proofs must fail unless nothing
    changed. All others must lead back to the root.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    fields = [F.translate("text", UPPER, LOWER) if name == "text" else F.col(name) for name in FIELDS]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf_digest(*fields))
    proven = manifest(documents, carried={"altered": altered}).withColumn(
        "folded_root", folded(F.coalesce("altered", "leaf"), F.col("path"))
    )
    return proven.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
