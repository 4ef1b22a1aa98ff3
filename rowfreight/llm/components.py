"""Connected components of an edge table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfreight.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``edges`` (``a, b``): the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour. The number of
    rounds grows with the logarithm of the longest path, and edges never
    outgrow the input. Nodes are compared as signed longs.
    """
    greatest, least = F.greatest("a", "b"), F.least("a", "b")
    stars = materialize(edges.where("a <> b").select(greatest.alias("a"), least.alias("b")).distinct(), "edges")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.where("a <> b").distinct(), "large-star")
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(centre, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(small.unionByName(centre.select("a", F.col("m").alias("b"))).distinct(), "small-star")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
