"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest reachable node.

    ``links`` has the long columns a and b; direction, repeats and loops do not
    matter. Links are rewired in turns: each node's larger neighbours move to its
    smallest neighbour, then its smaller ones do, until every node hangs on
    the smallest node of its component. That takes a number of turns in the order
    of the logarithm of the longest path, and no node's neighbours are ever
    gathered in one row. Each turn is checkpointed, so a lost executor costs one turn.
    """
    links = saved(_undirected(links.select(F.col("a").cast("long"), F.col("b").cast("long"))))
    before, now = None, _digest(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both, F.col("b") > F.col("a"))
        links = saved(_hang(larger, F.lit(True)))
        before, now = now, _digest(links)
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hung.unionByName(hung.select(F.col("component").alias("node"), "component").distinct())


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _undirected(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(links: DataFrame, moved) -> DataFrame:
    """Link the ``moved`` neighbours b of each node a to the smallest of a and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    moved = links.where(moved).join(smallest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("n").alias("a"), F.col("m").alias("b"))
    return _undirected(moved.unionByName(own))
