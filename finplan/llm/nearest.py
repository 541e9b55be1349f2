"""Approximate nearest neighbours by cosine, with a vantage-point tree for each shard.

A tree node splits its vectors by their distance to one of them. The triangle inequality
then shows which side cannot hold anything nearer than what is known; that bound is
relaxed by a factor, and factor one searches exactly. Shards and blocks of queries
have bounded sizes and meet pairwise in tasks of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.llm.scratch import saved

SHARD_VECTORS = 8192
QUERY_BLOCK = 8192
LEAF = 128
#: Known distances are divided by this before a side is ruled out.
RELAXED = 1.15
#: Cosines within this of each other are ties, as rounding can tell them apart.
TIE = 2.0**-40
#: Bits of a row's number; rows are in order of their ids.
ROW_BITS = 20
NONE = np.iinfo(np.int64).max


@dataclass
class Node:
    """Either ``rows`` of a leaf, or a vantage point with its two sides, divided at ``radius``."""

    rows: np.ndarray
    point: int = -1
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def build_tree(units: np.ndarray, rows: np.ndarray) -> Node:
    """A vantage-point tree over these ``rows`` of unit vectors."""
    if len(rows) <= LEAF:
        return Node(rows)
    point, rest = rows[0], rows[1:]
    away = _distance(units[rest] @ units[point])
    order = np.argsort(away, kind="stable")
    half = len(order) // 2
    sides = [build_tree(units, rest[side]) for side in (order[:half], order[half:])]
    return Node(rows[:1], int(point), float(away[order[half]]), *sides)


def _distance(cosine: np.ndarray) -> np.ndarray:
    """Between unit vectors, as a metric."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class Search:
    """The ``k`` nearest rows of a tree for many queries at once; a node is visited once for all of them."""

    def __init__(self, units: np.ndarray, queries: np.ndarray, k: int, relaxed: float):
        self.units, self.queries, self.relaxed = units, queries, relaxed
        #: The nearest so far, as numbers that order them by distance, then by row.
        self.found = np.full((len(queries), k), NONE)
        #: An upper bound of the distance to the k-th nearest, from a first walk to one leaf.
        self.bound = np.full(len(queries), np.inf)

    def run(self, tree: Node) -> None:
        self._first(tree, np.arange(len(self.queries)))
        self._visit(tree, np.arange(len(self.queries)))

    def rows(self) -> np.ndarray:
        """For each query the rows found, -1 where there are fewer."""
        return np.where(self.found < NONE, self.found & ((1 << ROW_BITS) - 1), -1)

    def _first(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.inside is None:
            away = _distance(self.queries[active] @ self.units[node.rows].T)
            k = self.found.shape[1]
            if away.shape[1] >= k:
                self.bound[active] = np.partition(away, k - 1, axis=1)[:, k - 1]
            return
        near = _distance(self.queries[active] @ self.units[node.point]) < node.radius
        self._first(node.inside, active[near])
        self._first(node.outside, active[~near])

    def _visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        cosine = self.queries[active] @ self.units[node.rows].T
        away = _distance(cosine[:, 0])
        steps = np.rint(np.maximum(0, 1 - cosine) / TIE).astype(np.int64)
        k = self.found.shape[1]
        best = np.partition(np.concatenate((self.found[active], steps << ROW_BITS | node.rows), axis=1), k - 1, axis=1)[:, :k]
        self.found[active] = best
        last = best.max(axis=1)
        reached = np.where(last < NONE, np.sqrt(2 * TIE * ((last >> ROW_BITS) + 1)), np.inf)
        self.bound[active] = np.minimum(self.bound[active], reached)
        if node.inside is not None:
            # Rounding must not rule out a side that touches the bound.
            reach = self.bound[active] / self.relaxed + 1e-7
            self._visit(node.inside, active[away - reach <= node.radius])
            reach = self.bound[active] / self.relaxed + 1e-7
            self._visit(node.outside, active[away + reach >= node.radius])


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, v) of rows with an id and a vector with a length, all of whose components are finite numbers."""
    values = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), values.alias("v")).where("id is not null and v is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("v", lambda x: x != 0))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    relaxed: float = RELAXED,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest others found, by cosine.

    ``queries`` has the columns of ``vectors``; a query never finds the row with its own id. Equal scores are in
    order of vec_id. Vectors that are NULL, zero, or hold NULL or non-finite components take
    no part, nor do rows with a NULL id; vectors of different lengths are not compared. Equal vectors are
    searched as one, so however many copies there are, each costs nothing and none is missed.
    """
    first = Window.partitionBy("v").orderBy("id")
    classes = usable(vectors, vec_id, vector).distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    classes = saved(classes.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    asked = saved(usable(queries, vec_id, vector).distinct())
    distinct = saved(asked.groupBy("v").agg(F.min("id").alias("q")))
    shards = -(-classes.count() // shard_vectors) or 1
    blocks = -(-distinct.count() // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    one_of = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    here = classes.select(F.size("v").alias("dims"), one_of("v", shards).alias("shard"), every(blocks).alias("block"), "v", "ids")
    there = distinct.select(F.size("v").alias("dims"), every(shards).alias("shard"), one_of("q", blocks).alias("block"), "v", "q")
    keys = ("dims", "shard", "block")

    def search(shard: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or wanted.empty:
            return pd.DataFrame({"q": [], "score": [], "id": []})
        shard = shard.iloc[np.argsort([ids[0] for ids in shard["ids"]])]
        own, asking = np.stack(shard["v"]), np.stack(wanted["v"])
        lengths, asking_lengths = np.linalg.norm(own, axis=1), np.linalg.norm(asking, axis=1)
        units = own / lengths[:, None]
        found = Search(units, asking / asking_lengths[:, None], min(k + 1, len(own)), relaxed)
        found.run(build_tree(units, np.arange(len(own))))
        query, row = np.repeat(np.arange(len(asking)), found.found.shape[1]), found.rows().ravel()
        query, row = query[row >= 0], row[row >= 0]
        score = (own[row] * asking[query]).sum(axis=1) / (lengths[row] * asking_lengths[query])
        return pd.DataFrame({"q": wanted["q"].to_numpy()[query], "score": score, "id": shard["ids"].to_numpy()[row]}).explode("id")

    found = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(search, "q long, score double, id long")
    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    best = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    lists = best.groupBy("q").agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("found")).join(distinct, "q")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (
        asked.withColumnRenamed("id", "query_id")
        .join(lists, "v")
        .select("query_id", F.posexplode(others).alias("i", "f"))
        .select("query_id", (F.col("i") + 1).alias("rank"), F.col("f.id").alias("vec_id"), F.col("f.score").alias("score"))
    )
