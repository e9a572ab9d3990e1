"""Exact nearest vectors by inner product, with a pivot table that rules out most.

The distances of every vector to some pivots are computed once. By the triangle
inequality they bound each distance between a query and a candidate from below, and
with the vectors' lengths that bounds the inner product from above. A query looks at
its candidates in the order of this bound and stops when no further one can reach its
best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.sources.snapshots import written_once

PIVOTS = 24
SCALE = 256
CANDIDATE_ROWS = 8192
QUERY_ROWS = 8192
#: Largest sum that double precision still holds exactly.
EXACT = float(1 << 53)


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    data = b"".join(value.as_py() for value in column)
    return np.frombuffer(data, dtype=kind).reshape(len(column), -1)


def _products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    most = np.abs(query).max(initial=0) * np.abs(vectors).max(initial=0) * len(query)
    if most < EXACT:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


def best_candidates(
    query: np.ndarray, own_id: int, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """ids and scores of the k best candidates, ties to the smaller id. ``bounds`` are
    upper bounds of their scores; those below the k-th score are never computed."""
    order = np.argsort(-bounds, kind="stable")
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    start, step = 0, 8 * k
    while start < len(order) and (len(best) < k or bounds[order[start]] >= best[-1]):
        at = order[start : start + step]
        at = at[ids[at] != own_id]
        scores = np.concatenate((best, _products(query, vectors[at])))
        found = np.concatenate((best_ids, ids[at]))
        first = np.lexsort((found, -scores))[:k]
        best_ids, best = found[first], scores[first]
        start, step = start + step, 2 * step
    return best_ids, best


def nearest_vectors(
    embeddings: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS, scale: int = SCALE
) -> DataFrame:
    """Each query's k highest inner products with all other rows.

    Components are scaled and rounded down to whole numbers first, so scores are exact.
    ``embeddings`` needs vec_id and embedding; ``is_query`` picks the queries. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id, and fewer
    rows where there are fewer candidates. Vectors that are missing or hold a missing or
    non-finite component, and rows without vec_id, take no part. Of rows that repeat a
    vec_id the greatest vector counts. Shorter vectors are filled up with zeros. An
    empty table gives an empty result.
    """
    component = F.col("embedding")
    whole = F.forall(component, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"), is_query.alias("is_query")
    )
    rows = rows.filter(F.col("vec_id").isNotNull() & whole).groupBy("vec_id", "is_query").agg(F.max("embedding").alias("embedding"))
    rows = written_once(rows)
    number, queries, width = rows.agg(
        F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("embedding")), F.lit(0))
    ).first()

    def whole_numbers(values: pa.Array) -> np.ndarray:
        lengths = values.value_lengths().to_numpy()
        found = np.zeros((len(values), width))
        found[np.arange(width) < lengths[:, None]] = np.floor(values.flatten().to_numpy() * scale)
        return found

    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("embedding").toArrow()
    centres = whole_numbers(picked.column(0).combine_chunks()) if picked.num_rows else np.zeros((1, width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column("embedding"))
            distances = np.stack([np.sqrt(np.square(vectors - centre).sum(axis=1)) for centre in centres], axis=1)
            blobs = [pa.array([row.tobytes() for row in table], pa.binary()) for table in (vectors, distances)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *blobs], ["vec_id", "is_query", "vector", "distances"])

    table = written_once(rows.mapInArrow(index, "vec_id long, is_query boolean, vector binary, distances binary"))
    candidate_blocks, query_blocks = -(-number // CANDIDATE_ROWS) or 1, -(-queries // QUERY_ROWS) or 1

    def blocks(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = table.withColumn("part", blocks(candidate_blocks)).withColumn("block", every(query_blocks))
    asked = table.filter("is_query").withColumn("block", blocks(query_blocks)).withColumn("part", every(candidate_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        vectors, near = _matrix(left.column("vector")), _matrix(left.column("distances"))
        ids, squares = left.column("vec_id").to_numpy(), np.square(vectors).sum(axis=1)
        found = []
        queries = zip(right.column("vec_id").to_pylist(), _matrix(right.column("vector")), _matrix(right.column("distances")), strict=True)
        for query_id, query, own in queries if len(ids) else ():
            least = np.abs(near - own).max(axis=1)
            bounds = (np.square(query).sum() + squares - np.square(least)) / 2
            bounds += 1 + 1e-9 * np.abs(bounds)
            best_ids, best = best_candidates(query, query_id, bounds, vectors, ids, k)
            found += [(query_id, *pair) for pair in zip(best_ids.tolist(), best.tolist(), strict=True)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    pairs = candidates.groupBy("part", "block").cogroup(asked.groupBy("part", "block"))
    scored = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector of ``embeddings``."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_vectors(embeddings, F.col("vec_id") % 50 == 0)
