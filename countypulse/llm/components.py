"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countypulse.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a`` and ``b``) to the smallest node it is connected to.

    Returns ``node`` and ``root`` for all nodes that are not their own root.
    Each round links nodes to ever smaller neighbours (alternating stars), which
    ends after about the logarithm of the longest chain. Every step is an
    aggregation and a join, so a node with very many links is no single task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        # Larger neighbours of a node move to its smallest neighbour.
        large = edges.select(F.col("root").alias("node"), F.col("node").alias("other")).join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("root"))
        # Then a node's smaller neighbours do, and the node itself.
        own = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(own, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).union(own.select("node", F.col("least").alias("root")))
        edges = stored(small.where("node != root").distinct(), "components")
    return edges


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one root, which has none itself."""
    ends = edges.select(F.explode(F.array(F.struct("node", F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    twice = ends.groupBy("end.node").agg((F.sum("end.up") + F.max("end.down")).alias("n")).where("n > 1")
    return twice.agg(F.count("*")).first()[0] == 0
