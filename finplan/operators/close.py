"""Period close: the lock table and the late-posting control.

The lock table holds one row per fiscal period with its close status.  All
operators here are pure transforms of it; ``finplan.plans.control`` writes
the result back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.config import DEFAULT

from finplan.operators.lookups import bounded

LOCK_COLUMNS = ("fiscal_year", "fiscal_month", "period_status", "closed_date", "closed_by")


def latest_closed_period(locks: DataFrame) -> DataFrame:
    """The greatest closed (year, month) pair, compared as a pair; no row when none is closed."""
    closed = locks.filter(F.col("period_status") == "CLOSED")
    latest = closed.groupBy(F.lit(1).alias("_one")).agg(F.max(F.struct("fiscal_year", "fiscal_month")).alias("_p"))
    return latest.select(F.col("_p.fiscal_year").alias("fiscal_year"), F.col("_p.fiscal_month").alias("fiscal_month"))


def seed_period_locks(spark: SparkSession, locks: DataFrame, years: range | list[int]) -> DataFrame:
    """Add an OPEN row for every month of ``years`` that has no lock row.

    Existing rows are returned unchanged, so running it again adds nothing.
    """
    ys = [int(y) for y in years]
    slot = F.col("id")
    wanted = spark.range(len(ys) * 12).select(
        F.element_at(F.array(*[F.lit(y) for y in ys]), (slot / 12).cast("int") + 1).alias("fiscal_year"),
        (slot % 12 + 1).cast("int").alias("fiscal_month"),
    )
    missing = wanted.join(locks.select("fiscal_year", "fiscal_month"), ["fiscal_year", "fiscal_month"], "left_anti")
    new_rows = missing.select(
        "fiscal_year",
        "fiscal_month",
        F.lit("OPEN").alias("period_status"),
        F.lit(None).cast("date").alias("closed_date"),
        F.lit(None).cast("string").alias("closed_by"),
    )
    return locks.select(*LOCK_COLUMNS).unionByName(new_rows)


def close_period(
    spark: SparkSession,
    locks: DataFrame,
    year: int,
    month: int,
    closed_on: date,
    closed_by: str = DEFAULT.default_closer,
) -> DataFrame:
    """Mark (year, month) CLOSED, replacing its lock row or adding one.

    Values travel as typed literals, never pasted into SQL text, so names with
    quotes or accents are stored exactly.  A month outside 1-12 is rejected
    before anything is computed.
    """
    if not 1 <= int(month) <= 12:
        raise ValueError(f"fiscal month must be 1-12, got {month}")
    row = spark.createDataFrame(
        [(int(year), int(month), "CLOSED", closed_on, closed_by)],
        "fiscal_year int, fiscal_month int, period_status string, closed_date date, closed_by string",
    )
    kept = locks.select(*LOCK_COLUMNS).join(row.select("fiscal_year", "fiscal_month"), ["fiscal_year", "fiscal_month"], "left_anti")
    return kept.unionByName(row)


def closed_periods(locks: DataFrame) -> DataFrame:
    """Closed periods with the moment after which a load counts as late.

    A load exactly at midnight of the close date is on time; one second later
    is late.
    """
    return locks.filter(F.col("period_status") == "CLOSED").select(
        F.col("fiscal_year").alias("_ly"),
        F.col("fiscal_month").alias("_lm"),
        F.col("closed_date"),
        F.col("closed_date").cast("timestamp_ntz").alias("_cutoff"),
    )


def late_lines(ledger_with_period: DataFrame, locks: DataFrame) -> DataFrame:
    """Ledger rows loaded after their period closed, with the close date.

    The lock table is one row per period, so it is broadcast and the join
    needs no shuffle of the ledger.
    """
    closed = bounded(closed_periods(locks))
    cond = (
        (ledger_with_period["fiscal_year"] == closed["_ly"])
        & (ledger_with_period["fiscal_month"] == closed["_lm"])
        & (ledger_with_period["_loaded_at"] > closed["_cutoff"])
    )
    return ledger_with_period.join(closed, cond, "inner").drop("_ly", "_lm", "_cutoff")


def late_postings(fct_gl: DataFrame, locks: DataFrame) -> DataFrame:
    """Per closed period, the number of ledger lines loaded after its close date.

    Each fact row counts once (repeats each time); periods without late lines
    are absent, and any row returned is a failed control.
    """
    late = late_lines(fct_gl.select("fiscal_year", "fiscal_month", "_loaded_at"), locks)
    return late.groupBy("fiscal_year", "fiscal_month").agg(F.count(F.lit(1)).alias("late_postings"))



def late_posting_impact(fct_gl: DataFrame, locks: DataFrame, accounts: DataFrame) -> DataFrame:
    """How far each closed period moved after its close, per account type.

    Sums the peso amounts of the ledger lines loaded after the period's close
    date (the same lines ``late_postings`` counts), by the account type of
    their active account (NULL for an unknown one).
    """
    late = late_lines(fct_gl.select("fiscal_year", "fiscal_month", "account_key", "net_amount_php", "_loaded_at"), locks)
    types = accounts.select(F.col("account_key").alias("_ak"), "account_type")
    typed = late.join(types, late["account_key"] == types["_ak"], "left")
    return typed.groupBy("fiscal_year", "fiscal_month", "account_type").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("net_amount_php").cast("decimal(18,2)").alias("late_amount_php"),
    )
