"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.tables import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b), the lowest node it is connected to:
    columns node and component.

    Every round hangs each node's neighbours onto the lowest of them, first the
    larger ones and then the smaller ones, until only stars are left.  That
    takes about the logarithm of the longest path; a round's edges never
    outnumber the first ones.
    """
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # here every b is lower than its a
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select("a", F.col("low").alias("b")).union(small.where("b <> low").select("b", "low")).distinct()
        edges = cut(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
