"""Groups of rows connected by links, found by jobs over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.working import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component) from links (a, b).

    In each round every node passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones; links turn into stars around the
    smallest nodes in a number of rounds that grows with the logarithm of the
    longest path.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while _unfinished(edges):
        both = edges.union(edges.select("b", "a"))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a <> b").distinct()
        smaller = _smallest(down)
        pulled = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b")))
        edges = stored(pulled.where("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())


def _unfinished(edges: DataFrame) -> bool:
    """Whether a node has two smaller neighbours, or one smaller and one larger: then the links aren't stars yet."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
    roles = roles.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return bool(roles.agg(F.max((F.col("below") > 0) & (F.col("below") + F.col("above") > 1))).first()[0])


def _smallest(edges: DataFrame) -> DataFrame:
    """Adds `least`, the smallest of a and all its b; a join, so that a node with very many links can be split."""
    least = edges.groupBy(F.col("a").alias("owner")).agg(F.min("b").alias("low"))
    return edges.join(least, F.col("a") == F.col("owner")).select("a", "b", F.least("a", "low").alias("least"))
