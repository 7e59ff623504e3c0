"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tagflow.session import stored



def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node with a link.

    ``links`` has two long columns ``a`` and ``b``. Each round hangs the larger neighbours of a node, then
    the smaller ones, below the smallest of them, until every node hangs below the smallest node of its
    component. The number of rounds grows with the logarithm of the longest path. Each round is
    written to the shared folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.*").where("a != b").distinct()
        after = stored(small, "links")
        # Links that form stars around smallest nodes: one per node, and no centre below another.
        nodes, distinct = after.agg(F.count("*"), F.count_distinct("a")).first()
        if nodes == distinct and after.join(after.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(after.select("b", "b").distinct())
        links = after
