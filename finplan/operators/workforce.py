"""Roster-based analyses: headcount and personnel cost against the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.functions.money import MONEY
from finplan.operators.dimensions import Dimensions
from finplan.operators.lookups import left_lookup


def headcount_by_cost_center(stg_roster: DataFrame) -> DataFrame:
    """Active, terminated and other headcount and active base pay per cost center and subsidiary."""
    roster = stg_roster.dropDuplicates()
    status = F.col("employment_status")
    return roster.groupBy("cost_center", "subsidiary").agg(
        F.count_if(status == "ACTIVE").alias("active_headcount"),
        F.count_if(status == "TERMINATED").alias("terminated_headcount"),
        F.count_if(~status.isin("ACTIVE", "TERMINATED") | status.isNull()).alias("other_status_count"),
        F.coalesce(F.sum(F.when(status == "ACTIVE", F.col("monthly_base_php"))), F.lit(0))
        .cast(MONEY)
        .alias("active_monthly_base_php"),
    )


def roster_months(stg_roster: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """One row per roster row and month of the window in which the person was employed.

    Employed in a month means hired on or before its last day and not
    terminated before its first day, whatever the status.  Each row expands
    to its own months only, so the work grows with headcount times tenure,
    never with headcount times the whole window.
    """
    lo, hi = F.lit(first_month), F.lit(last_month)
    start = F.greatest(lo, F.trunc("hire_date", "month"))
    end = F.least(hi, F.coalesce(F.trunc("termination_date", "month"), hi))
    # greatest() skips NULLs, so a missing hire date must be excluded explicitly.
    employed = F.col("hire_date").isNotNull() & (start <= end)
    months = F.when(employed, F.sequence(start, end, F.expr("interval 1 month")))
    return stg_roster.select("*", F.explode(months).alias("_month"))


def personnel_cost_variance(
    fct_gl: DataFrame, stg_roster: DataFrame, dims: Dimensions, first_month: date, last_month: date
) -> DataFrame:
    """Booked personnel costs against roster pay per cost center and month.

    Both sides are stacked and aggregated together, so NULL cost centers of
    the ledger and of the roster meet in one row.
    """
    personnel = dims.account.filter(F.col("pnl_line") == "Personnel Costs").select("account_key")
    ledger = fct_gl.join(personnel, "account_key", "left_semi")
    ledger = left_lookup(ledger, dims.cost_center, [("cost_center_key", "cost_center_key")], ["cost_center_code"], "_c_")
    in_window = (F.make_date("fiscal_year", "fiscal_month", F.lit(1))).between(F.lit(first_month), F.lit(last_month))
    none = F.lit(None).cast(MONEY)
    ledger_rows = ledger.filter(in_window).select(
        "cost_center_code", "fiscal_year", "fiscal_month", F.col("net_amount_php").alias("_ledger"), none.alias("_roster")
    )
    roster = roster_months(stg_roster.dropDuplicates(), first_month, last_month)
    roster_rows = roster.select(
        F.col("cost_center").alias("cost_center_code"),
        F.year("_month").alias("fiscal_year"),
        F.month("_month").alias("fiscal_month"),
        none.alias("_ledger"),
        F.col("monthly_base_php").cast(MONEY).alias("_roster"),
    )
    totals = ledger_rows.unionByName(roster_rows).groupBy("cost_center_code", "fiscal_year", "fiscal_month").agg(
        F.coalesce(F.sum("_ledger"), F.lit(0)).cast(MONEY).alias("ledger_personnel_php"),
        F.coalesce(F.sum("_roster"), F.lit(0)).cast(MONEY).alias("roster_cost_php"),
    )
    return totals.withColumn(
        "variance_php", (F.col("ledger_personnel_php") - F.col("roster_cost_php")).cast(MONEY)
    )
