"""Connected components of a graph held as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from furlong.llm.batches import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    `links` has two columns of one orderable type; direction, repeats and loops don't matter.
    Returns (node, component), one row per node that is linked to another.  Each round hangs
    every node's neighbours on the smallest of them, first those above the node, then those
    below, until nothing changes; the rounds grow with the logarithm of the longest chain.
    Only a count and a checksum of the links reach the driver.
    """
    x, y = links.columns
    scratch, step = Scratch(links.sparkSession, "components"), 0
    edges = scratch.store("0", links.where(F.col(x) != F.col(y))
                          .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        above = both.where("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()
        low = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = scratch.store(str(step + 1), below.union(low).distinct())
        scratch.drop(str(step))
        step += 1
