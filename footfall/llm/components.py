"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or no larger) neighbours to the least node around it."""
    both = edges.select("a", "b")
    if large:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = both.join(least, "a")
    if large:
        found = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return found.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Takes a number of rounds in the order of the logarithm of the longest path.
    Loops and repeated edges change nothing; a node that only loops is left out.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)")))
    before = None
    while (now := edges.agg(mark).first()[0]) != before:
        before = now
        edges = _stars(_stars(edges, large=True), large=False).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
