"""Connected components of large graphs as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.snapshots import written_once


def _nearest(links: DataFrame) -> DataFrame:
    """Per node a: itself or its smallest neighbour. They are stored, so that Spark can
    split the links of a node with very many of them when it joins the two."""
    return written_once(links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root")))


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its component: (node, component), the smallest node reachable.

    ``links`` has two long columns a and b; direction and repeats do not matter.
    Alternating star steps hang every node under a smaller one until each component
    is a star around its smallest node. Rounds grow with the logarithm of the size.
    """
    stars = written_once(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = _nearest(both)
        large = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.unionByName(nearest.filter("root < a").select("a", F.col("root").alias("b")))
        small = large.join(_nearest(large), "a")
        stars = written_once(
            small.select("a", F.col("root").alias("b"))
            .unionByName(small.filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")))
            .distinct()
        )
