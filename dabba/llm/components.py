"""Connected components of a graph of links, found on the cluster by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the component's smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first
    the larger ones and then the smaller ones, until every component is a star.
    The number of rounds grows with the logarithm of the number of nodes.  No
    links give an empty result.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    edges, before = reliable_checkpoint(edges), None
    while True:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        lowest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(lowest, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        edges = reliable_checkpoint(small.union(lowest).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = state
