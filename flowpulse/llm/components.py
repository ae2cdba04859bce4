"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def are_stars(edges: DataFrame) -> bool:
    """Whether every larger node ``a`` has one edge only, to a ``b`` that has no edge to a smaller node."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return not ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").count()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node of a link (a, b).

    Nodes take turns in pointing their larger neighbours, then their smaller ones, to the smallest
    node that they know, until every node points straight at its component's smallest. Each turn is
    a partial aggregate and a join, so a node with very many links is no burden on one task, and
    each is cut off by a checkpoint. Links that already point there, such as lone pairs, take no turn.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges = edges.checkpoint()
    while not are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.filter("a > least").select("a", F.col("least").alias("b"))).filter("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).filter("a > b").distinct()).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
