"""Connected components of a graph given as links, by alternating stars.

A large-star step links every neighbour above a node to the node's smallest
neighbour; a small-star step does so for those below. Repeated, they flatten
each component to a star around its smallest node. Only minima per node are
aggregated, and the links never grow in number, so a node with many links
costs no more than its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwarden.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link in (a, b) but is not its component's smallest.

    Nodes are numbers; a component is named by its smallest. Links may repeat
    and point either way; a link from a node to itself counts for nothing.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars = stored(stars, "links")
    before = None
    while (now := _digest(stars)) != before:
        before = now
        stars = stored(_small_star(_large_star(stars)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _digest(links: DataFrame) -> tuple:
    """Count and hash sum: equal when a round changed nothing."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    above = both.where("b > a").join(least, "a")
    return above.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()
