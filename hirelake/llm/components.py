"""Connected components of a graph of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any path.

    ``links`` has ``a`` and ``b``; nodes without a link to another node are left out. In each
    round every node hands its smallest neighbour to its larger ones, then to its smaller
    ones, so the number of rounds grows with the logarithm of the longest path. Only minima
    are aggregated, so a node with very many links is no burden to a single task."""
    links = checkpoint(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        rest = least.where("m < a").select("a", F.col("m").alias("b"))
        large = large.union(rest).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = checkpoint(
            large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
