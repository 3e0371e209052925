"""Connected components of a graph that lies in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.stages import materialize


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge with the least neighbour of its first end: columns a, b, least."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (a, b): columns node and component, the least node.

    Each round hangs nodes onto the least node near them, first larger
    neighbours and then smaller ones, until every component is a star. The number
    of rounds grows with the logarithm of the longest path. Every round is stored,
    so none is computed twice.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).distinct()
        larger = _nearest(both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))
        down = larger.distinct()
        near = _nearest(down)
        edges = materialize(near.select("a", F.col("least").alias("b")).union(
            near.where("b <> least").select("b", "least")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
