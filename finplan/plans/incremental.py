"""Incremental fact loads: merge new load batches into keyed fact tables.

A run takes the bronze rows loaded after the fact's high-water mark (kept in
the fact's run records, so rows that were set aside are not re-read
forever), optionally only the next ``max_batches`` load batches, and:

1. sets aside rows without a key;
2. rejects whole load batches that hold two different rows for one key;
3. builds fact rows for the rest and keeps, per key, the latest load;
4. rewrites only the fiscal periods the changes land in, plus the periods
   where their keys live now (a correction can move a line to another
   month), and notes the new mark.

Because step 3 keeps the latest row per key across old and new rows, the
result equals one build over all batches, and a repeated run produces the same table.  Finding the
periods of changed keys reads only the key and period columns of the fact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.functions.timestamps import ntz
from finplan.operators import incremental as I
from finplan.plans.periods import PeriodTable, fiscal_period


@dataclass
class LoadResult:
    table: DataFrame
    mark: object
    rejected_batches: DataFrame
    unkeyed_rows: DataFrame


def periods_of(rows: DataFrame) -> set[str]:
    return {r[0] for r in rows.select(fiscal_period()).distinct().collect()}


def merge_into_periods(table: PeriodTable, changes: DataFrame, mark=None) -> DataFrame:
    """Merge keyed fact rows into the table, which takes over their columns; returns the fact.

    Columns that ``changes`` lacks are dropped, and new ones are NULL in older rows. Only periods that gain or lose rows are
    written, but if a column got another type, all are, since the files of a table must agree on types.
    """
    old = table.read()
    if old is None:
        return table.replace(I.latest_by_key(changes, table.key), [], mark)
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        types = {f.name: f.dataType for f in old.schema}
        if any(types.get(f.name, f.dataType) != f.dataType for f in changes.schema):
            touched = periods_of(old) | periods_of(changes)
        else:
            touched = periods_of(changes) | periods_of(old.join(changes.select(table.key).distinct(), table.key, "left_semi"))
        stored = I.sync_columns(table.read(sorted(touched)), changes.schema)
        return table.replace(I.merge_latest(stored, changes, table.key), sorted(touched), mark)
    finally:
        changes.unpersist()


def pending_loads(rows: DataFrame, mark) -> list[datetime]:
    """The load times after ``mark``, oldest first."""
    times = I.incremental_rows(rows, mark).select("_loaded_at").where("_loaded_at is not null").distinct()
    return [r[0] for r in times.orderBy("_loaded_at").collect()]


def merge_batches(
    table: PeriodTable,
    staged: DataFrame,
    key: str,
    build_fact: Callable[[DataFrame], DataFrame],
    reject_root: str,
    max_batches: int | None = None,
    loads: list[datetime] | None = None,
) -> LoadResult | None:
    """One incremental run over staged rows (staging output with ``_loaded_at``).

    ``loads`` are the ``pending_loads`` after the table's mark, if the caller knows them. Returns None when there is nothing new.

    Several steps use the run's rows, and a load can lie in any staged file. So they are read once for all steps
    and kept on disk, where they take no memory from the merge.
    """
    mark = table.mark()
    loads = (pending_loads(staged, mark) if loads is None else loads)[:max_batches]
    if not loads:
        return None
    batch = I.incremental_rows(staged, mark)
    if max_batches is not None:
        batch = batch.filter(F.col("_loaded_at") <= ntz(loads[-1]))
    batch = batch.persist(StorageLevel.DISK_ONLY)
    try:
        return merge_changes(table, batch, key, build_fact, reject_root, loads[-1])
    finally:
        batch.unpersist()


def whole_loads(batch: DataFrame, history: DataFrame) -> DataFrame:
    """All rows of ``history`` from the loads that ``batch`` has rows of."""
    first, last = batch.agg(F.min("_loaded_at"), F.max("_loaded_at")).first()
    if first is None:
        return batch
    near = history.filter(F.col("_loaded_at").between(ntz(first), ntz(last)))  # plain values reach the scan
    return near.join(batch.select("_loaded_at").distinct(), "_loaded_at", "left_semi")


def withdraw_loads(
    table: PeriodTable, loads: DataFrame, history: DataFrame, key: str, build_fact: Callable[[DataFrame], DataFrame]
) -> None:
    """Take the rows of ``loads`` out of the fact, and put back what their keys had before.

    Only the periods of these rows and of what replaces them are written. Once they are
    out, doing it again changes nothing.
    """
    fact = table.read()
    if fact is None:
        return
    stale = fact.join(loads, "_loaded_at", "left_semi")
    touched = periods_of(stale)
    if not touched:
        return
    accepted = history.join(I.conflicting_batches(history, key), "_loaded_at", "left_anti")
    before = build_fact(I.latest_by_key(accepted.join(stale.select(key), key, "left_semi"), key))
    touched |= periods_of(before)
    kept = table.read(sorted(touched)).join(loads, "_loaded_at", "left_anti")
    table.replace(I.merge_latest(kept, before, key), sorted(touched), table.mark())


def merge_changes(
    table: PeriodTable,
    batch: DataFrame,
    key: str,
    build_fact: Callable[[DataFrame], DataFrame],
    reject_root: str,
    mark=None,
    name: str | None = None,
    history: DataFrame | None = None,
) -> LoadResult:
    """Merge one set of staged rows into the fact (steps 1-4 of a run).

    ``name`` identifies the run for what is set aside; by default its ``mark`` does.
    ``batch`` may hold a part of a load only if ``history`` has all staged rows that have arrived: conflicts are then
    sought in whole loads, and a load whose conflict shows late is taken out of the fact again.
    """
    # Each run has a folder of its own, which a replay of the run replaces.
    run = f"run={name}" if name else f"run={mark:%Y%m%dT%H%M%S%f}"
    unkeyed = batch.filter(F.col(key).isNull())
    unkeyed.write.mode("overwrite").parquet(f"{reject_root}/unkeyed/{run}")
    loads = batch if history is None else whole_loads(batch, history)
    found = f"{reject_root}/rejected_batches/{run}"
    I.conflicting_batches(loads, key).write.mode("overwrite").parquet(found)
    conflicts = batch.sparkSession.read.schema("_loaded_at timestamp_ntz").parquet(found)
    if history is not None and conflicts.head(1):
        withdraw_loads(table, conflicts, history, key, build_fact)
    accepted = batch.filter(F.col(key).isNotNull()).join(conflicts, "_loaded_at", "left_anti")
    changes = build_fact(I.latest_by_key(accepted, key))
    mark = table.mark() if mark is None else mark
    written = merge_into_periods(table, changes, mark)
    return LoadResult(written, mark, conflicts, unkeyed)


def run_until_current(
    table: PeriodTable,
    staged: DataFrame,
    key: str,
    build_fact: Callable[[DataFrame], DataFrame],
    reject_root: str,
    max_batches: int | None = None,
) -> DataFrame:
    """Repeat incremental runs until no load batch is pending; return the fact.

    The first run takes up to ``max_batches`` load batches, and each later one up to twice as many as the one before.
    A run rewrites the periods that it touches, so a long backlog needs few runs.
    """
    loads = pending_loads(staged, table.mark())
    while merge_batches(table, staged, key, build_fact, reject_root, max_batches, loads) is not None:
        loads = loads[max_batches:] if max_batches else []
        max_batches = max_batches and 2 * max_batches
    return table.read()
