"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaloom.functions.joins import own_shuffle
from metaloom.llm.tables import keep


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node around it.

    With ``larger``, only neighbours above the node move; otherwise only those
    below it, and the node itself. Aggregates combine within tasks, and the join can
    split a node with a third of all edges over several.
    """
    both = edges if not larger else edges.select(F.col("b").alias("a"), F.col("a").alias("b")).union(edges)
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = both.join(own_shuffle(smallest, "a"), "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    ties = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    return ties.union(smallest.select("a", F.col("root").alias("b"))).where("a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``edges``.

    ``edges`` has bigint columns a and b. Loops and repeated edges are harmless.
    Each pass halves the distance to the smallest node, and is written out.
    """
    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "edges")
    before, now = None, _fingerprint(edges)
    while now != before:
        edges = keep(_star(_star(edges, larger=True), larger=False), "edges")
        before, now = now, _fingerprint(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
