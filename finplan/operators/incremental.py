"""Incremental building blocks: high-water marks, keyed merges, schema sync.

All are pure DataFrame transforms; writing and committing happens in
``finplan.plans.incremental``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.functions.timestamps import ntz


class BatchKeyError(ValueError):
    """A batch to merge has NULL or repeated keys."""


def high_water_mark(target: DataFrame | None, column: str = "_loaded_at"):
    """Greatest load time in ``target``; None when it is missing or empty."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def incremental_rows(source: DataFrame, mark, column: str = "_loaded_at") -> DataFrame:
    """Source rows loaded strictly after ``mark``; every row when there is no mark.

    ``mark`` is a plain value, so the filter reaches the Parquet scan (and
    prunes whole partitions of a table partitioned by load time).
    """
    if mark is None:
        return source
    dtype = source.schema[column].dataType
    bound = ntz(mark) if isinstance(dtype, T.TimestampNTZType) else F.lit(mark).cast(dtype)
    return source.filter(F.col(column) > bound)


def check_batch_keys(batch: DataFrame, key: str) -> None:
    """Reject a batch with a NULL key or a key on two rows, before anything is written."""
    bad = (
        batch.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col(key).isNull() | (F.col("_n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise BatchKeyError(f"batch has a NULL or repeated {key}: {bad[0][key]!r}")


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in the batch and insert the rest; never delete.

    A corrected row replaces the old one even when its period moved.  Batch
    keys must be unique and non-NULL (``check_batch_keys``).  The anti join
    shuffles the target by key once; a hot key cannot exist on either side
    because keys are unique.
    """
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def sync_columns(target: DataFrame, batch_schema: T.StructType) -> DataFrame:
    """Project ``target`` onto a new batch schema: add, drop and retype columns.

    Columns the batch no longer has are dropped, new ones appear as typed
    NULLs, and kept ones are cast to the batch's type, in the batch's order.
    """
    have = {f.name for f in target.schema.fields}
    cols = []
    for f in batch_schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def latest_by_key(rows: DataFrame, key: str, order: str = "_loaded_at") -> DataFrame:
    """Per non-NULL key, the row with the greatest ``order``; identical repeats collapse.

    A max over a struct led by ``order``: it aggregates map-side, so a key
    repeated in every batch is reduced inside each task before the shuffle.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    best = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(order, *others)).alias("_r"))
    return best.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in rows.columns])


def conflicting_batches(rows: DataFrame, key: str, batch: str = "_loaded_at") -> DataFrame:
    """Load batches holding two different rows for one key (one row per batch)."""
    # The hash skips NULLs, so it also takes which columns are NULL.
    fingerprint = F.xxhash64(*[x for c in rows.columns for x in (F.col(c), F.col(c).isNull())])
    per_key = rows.filter(F.col(key).isNotNull()).groupBy(batch, key).agg(
        F.min(fingerprint).alias("_lo"), F.max(fingerprint).alias("_hi")
    )
    return per_key.filter(F.col("_lo") != F.col("_hi")).select(batch).distinct()


def merge_latest(target: DataFrame | None, changes: DataFrame, key: str, order: str = "_loaded_at") -> DataFrame:
    """Keep per key the row with the greatest ``order`` across target and changes.

    Commutative and idempotent: replaying a batch, or merging batches out of
    order, gives the same table.
    """
    if target is None:
        return latest_by_key(changes, key, order)
    return latest_by_key(target.unionByName(changes.select(*target.columns)), key, order)
