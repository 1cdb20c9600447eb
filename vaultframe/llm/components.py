"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node reaches: columns node and component.

    `edges` has columns a and b (long), in any direction and number; nodes without an edge, and null
    ends, don't appear. Each step hangs the neighbours of every node on the smallest of them, first
    the greater ones, then the others, so long chains shrink as fast as wide groups. Work and storage
    of a step are in proportion to the edges, and no group is gathered in one task.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # greater neighbours of a node hang on its smallest neighbour
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # of the smaller ones, all but the smallest hang on it, and so does the node
        lower = links.distinct()
        smallest = lower.groupBy("a").agg(F.min("b").alias("least"))
        hung = lower.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(hung.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
