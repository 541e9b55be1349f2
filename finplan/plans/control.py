"""The period lock table as stored data: seeding and closing rewrite it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finplan.config import DEFAULT
from finplan.operators import close as C
from finplan.plans.storage import VersionedTable


def lock_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> VersionedTable:
    """The lock table at ``path``; ``initial`` rows become its first version if it is empty."""
    table = VersionedTable(spark, path)
    if table.head() is None and initial is not None:
        table.commit(initial.select(*C.LOCK_COLUMNS))
    return table


def seed_locks(table: VersionedTable, years) -> DataFrame:
    """Add OPEN rows for the missing months of ``years`` and rewrite the table."""
    current = table.read()
    return table.commit(C.seed_period_locks(table.spark, current, years))


def close_locked_period(
    table: VersionedTable, year: int, month: int, closed_on: date, closed_by: str = DEFAULT.default_closer
) -> DataFrame:
    """Close (year, month) and rewrite the table; an invalid month changes nothing."""
    current = table.read()
    result = C.close_period(table.spark, current, year, month, closed_on, closed_by)
    return table.commit(result)
