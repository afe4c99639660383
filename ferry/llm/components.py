"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.text import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (``a``, ``b``) can reach.

    Alternates two steps until nothing changes: every node hands its greater
    neighbours, then its smaller ones, over to the least node it knows.  The number
    of edges never grows, and rounds grow with the logarithm of the longest path.
    Returns ``node`` and ``component``; nodes without an edge to another one may be missing.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(moved.union(least.select("a", F.col("least").alias("b"))).distinct())
