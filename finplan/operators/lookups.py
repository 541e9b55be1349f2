"""Joins from facts to small lookup tables.

A lookup whose size is bounded by construction (the date spine, one FX rate or
lock row per month) is always broadcast.  A lookup that grows with the
business (cost centers, subsidiaries, the chart of accounts) carries no hint:
Spark broadcasts it only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks that against the
actual size at run time); above it the join is a shuffle join, so no task
ever receives an unbounded broadcast.  ``checked`` offers the same decision
from a known row count, for callers that have one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Mark a lookup of bounded size (calendar, monthly rates, locks) for broadcast."""
    return F.broadcast(df)


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several small tables in one Spark job."""
    if not frames:
        return {}
    parts = [df.select(F.lit(name).alias("_t")) for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["_t"]: r["count"] for r in union.groupBy("_t").count().collect()}
    return {name: int(counts.get(name, 0)) for name in frames}


def checked(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """Broadcast ``df`` when its known row count is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def left_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    pairs: Sequence[tuple[str, str]],
    take: Sequence[str],
    prefix: str = "_lk_",
) -> DataFrame:
    """Left join ``fact`` to ``lookup`` on fact column = lookup column pairs.

    Only the ``take`` columns of the lookup are added; its join columns are
    renamed so nothing collides with the fact.  Equality is not NULL-safe: a
    NULL or unknown code keeps its row and gets NULLs.
    """
    renamed = [F.col(r).alias(prefix + r) for _, r in pairs]
    right = lookup.select(*renamed, *[F.col(c) for c in take])
    cond = None
    for left_col, right_col in pairs:
        c = fact[left_col] == right[prefix + right_col]
        cond = c if cond is None else cond & c
    out = fact.join(right, cond, "left")
    return out.drop(*[prefix + r for _, r in pairs])
