"""Planning operators: the fiscal calendar and seasonal phasing of a budget base."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.functions.money import round_money

# Seasonal factors of the annual plan: revenue peaks in December; March,
# April and November carry 10% more for every account.
DECEMBER_REVENUE_FACTOR = Decimal("1.3")
PEAK_MONTHS = (3, 4, 11)
PEAK_FACTOR = Decimal("1.1")


def fiscal_calendar(spark: SparkSession, years: list[int] | range) -> DataFrame:
    """Twelve periods per fiscal year (the fiscal year is the calendar year)."""
    ys = [int(y) for y in years]
    slot = F.col("id")
    year = F.element_at(F.array(*[F.lit(y) for y in ys]), (slot / 12).cast("int") + 1)
    month = (slot % 12 + 1).cast("int")
    quarter = ((month - 1) / 3).cast("int") + 1
    return spark.range(len(ys) * 12).select(
        year.alias("fiscal_year"),
        month.alias("fiscal_month"),
        quarter.alias("fiscal_quarter"),
        F.format_string("%04d-%02d", year, month).alias("period_name"),
        F.format_string("%04d-Q%d", year, quarter).alias("quarter_name"),
        (quarter == 4).alias("is_q4"),
        (month == 12).alias("is_year_end"),
    )


def fiscal_calendar_for(years: DataFrame) -> DataFrame:
    """Twelve periods for every fiscal year in a ``fiscal_year`` column (NULL years skipped).

    Each distinct year expands to its months with a generator, so the
    calendar follows whatever years the data holds.
    """
    month = F.col("fiscal_month")
    quarter = ((month - 1) / 3).cast("int") + 1
    ys = years.select("fiscal_year").filter(F.col("fiscal_year").isNotNull()).distinct()
    months = ys.select("fiscal_year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("fiscal_month"))
    return months.select(
        "fiscal_year",
        "fiscal_month",
        quarter.alias("fiscal_quarter"),
        F.format_string("%04d-%02d", F.col("fiscal_year"), month).alias("period_name"),
        F.format_string("%04d-Q%d", F.col("fiscal_year"), quarter).alias("quarter_name"),
        (quarter == 4).alias("is_q4"),
        (month == 12).alias("is_year_end"),
    )


def seasonal_factor(month: Column, account_type: Column, settings: Settings = DEFAULT) -> Column:
    return (
        F.when((month == 12) & (account_type == settings.revenue_account_type), F.lit(DECEMBER_REVENUE_FACTOR))
        .when(month.isin(*PEAK_MONTHS), F.lit(PEAK_FACTOR))
        .otherwise(F.lit(Decimal("1.0")))
    )


def phase_budget(
    base: DataFrame, accounts: DataFrame, years: list[int] | range, settings: Settings = DEFAULT
) -> DataFrame:
    """Spread a monthly base per account, cost center and subsidiary over the calendar.

    ``base`` has gl_account, cost_center, subsidiary and base_amount.  Each
    base row expands to the months of ``years`` (a generator, not a join) and
    takes the seasonal factor of its month and account type.
    """
    ys = [int(y) for y in years]
    types = accounts.select(F.col("gl_account_code").alias("_code"), F.col("account_type").alias("_type"))
    keyed = base.join(types, base["gl_account"] == types["_code"], "left")
    periods = F.sequence(F.lit(0), F.lit(len(ys) * 12 - 1))
    expanded = keyed.select("*", F.explode(periods).alias("_slot"))
    year = F.element_at(F.array(*[F.lit(y) for y in ys]), (F.col("_slot") / 12).cast("int") + 1)
    month = (F.col("_slot") % 12 + 1).cast("int")
    return expanded.select(
        "gl_account",
        "cost_center",
        "subsidiary",
        year.alias("fiscal_year"),
        month.alias("fiscal_month"),
        round_money(F.col("base_amount") * seasonal_factor(month, F.col("_type"), settings)).alias("phased_amount_php"),
    )


def budget_base(budget_lines: DataFrame, year: int, month: int, version: str) -> DataFrame:
    """Monthly base per account, cost center and subsidiary from one budget month.

    The smallest non-NULL amount of the chosen period and version; NULL key
    parts group together.
    """
    rows = budget_lines.filter(
        (F.col("fiscal_year") == year)
        & (F.col("fiscal_month") == month)
        & (F.col("version") == version)
        & F.col("budget_amount").isNotNull()
    )
    return rows.groupBy("gl_account", "cost_center", "subsidiary").agg(F.min("budget_amount").alias("base_amount"))
