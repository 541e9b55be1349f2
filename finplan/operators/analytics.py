"""Follow-up analyses over the star schema: alerts, reconciliations, mapping gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.functions.money import MONEY, pct
from finplan.operators.dimensions import Dimensions
from finplan.operators.facts import monthly_rates, with_period
from finplan.operators.lookups import left_lookup


def gross_profit_alerts(pnl: DataFrame) -> DataFrame:
    """P&L rows with negative gross profit, for escalation (zero is not an alert)."""
    return pnl.filter(F.col("gross_profit") < 0).select(
        "fiscal_year", "fiscal_month", "subsidiary_code", "subsidiary_name", "revenue", "cogs", "gross_profit"
    )


def missing_fx_rates(stg_gl: DataFrame, dims: Dimensions, fx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Foreign-currency ledger lines that silently convert at rate 1.

    A line not in the reporting currency (NULL included) whose period has no
    rate row is converted at 1 by the lenient rule; this lists them per
    period and raw currency code with their original-currency total.
    """
    ledger = with_period(stg_gl.select("posting_date", "currency", "net_amount"), dims, "posting_date")
    rates = monthly_rates(fx)
    joined = ledger.join(
        rates, (ledger["fiscal_year"] == rates["_fx_y"]) & (ledger["fiscal_month"] == rates["_fx_m"]), "left"
    )
    foreign = ~F.col("currency").eqNullSafe(settings.reporting_currency)
    return (
        joined.filter(foreign & F.col("_fx_rate").isNull())
        .groupBy("fiscal_year", "fiscal_month", "currency")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("net_amount").cast(MONEY).alias("net_amount"))
    )


def unmapped_postings(stg_gl: DataFrame, dims: Dimensions) -> DataFrame:
    """Ledger codes that find no account, cost center or subsidiary.

    One pass over the ledger: the three lookups are broadcast joins, each line
    emits one row per failed lookup, and a single aggregation (combined
    map-side) counts lines and sums amounts per dimension and raw value.
    """
    base = stg_gl.select("gl_account", "cost_center", "subsidiary", "net_amount")
    base = left_lookup(base, dims.account, [("gl_account", "gl_account_code")], ["account_key"], "_a_")
    base = left_lookup(base, dims.cost_center, [("cost_center", "cost_center_code")], ["cost_center_key"], "_c_")
    base = left_lookup(base, dims.subsidiary, [("subsidiary", "subsidiary_code")], ["subsidiary_key"], "_s_")
    def miss(dimension: str, raw: str, key: str):
        return F.struct(
            F.lit(dimension).alias("dimension"), F.col(raw).alias("raw_value"), F.col(key).isNull().alias("miss")
        )

    misses = F.array(
        miss("account", "gl_account", "account_key"),
        miss("cost_center", "cost_center", "cost_center_key"),
        miss("subsidiary", "subsidiary", "subsidiary_key"),
    )
    exploded = base.select(F.explode(F.filter(misses, lambda m: m["miss"])).alias("m"), "net_amount")
    return exploded.groupBy(F.col("m.dimension").alias("dimension"), F.col("m.raw_value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("net_amount").cast(MONEY).alias("net_amount")
    )


def pnl_year_to_date(pnl: DataFrame) -> DataFrame:
    """Year-to-date revenue, gross profit, EBITDA and net income per subsidiary and month.

    The window runs over the already aggregated P&L (one row per subsidiary
    and month), so its partitions are tiny whatever the ledger size.
    """
    w = (
        Window.partitionBy("subsidiary_code", "fiscal_year")
        .orderBy("fiscal_month")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = pnl.filter(F.col("fiscal_year").isNotNull() & F.col("fiscal_month").isNotNull())
    return rows.select(
        "fiscal_year",
        "fiscal_month",
        "subsidiary_code",
        *[F.sum(m).over(w).cast(MONEY).alias(f"{m}_ytd") for m in ("revenue", "gross_profit", "ebitda", "net_income")],
    )


def reconcile_report_totals(
    fct_gl: DataFrame, fct_budget: DataFrame, fct_forecast: DataFrame, variance: DataFrame
) -> DataFrame:
    """Variance-report totals against fact totals per period and measure.

    Both sides are stacked into (period, measure, amount) rows and aggregated
    together, which pairs NULL periods as well; any non-zero difference means
    the report lost or duplicated amounts.  The report is read once: its three
    measures become rows of their own.
    """
    none = F.lit(None).cast(MONEY)
    period = ["fiscal_year", "fiscal_month"]

    def fact(df: DataFrame, measure: str, amount: str) -> DataFrame:
        return df.select(*period, F.lit(measure).alias("measure"), F.col(amount).cast(MONEY).alias("_fact"), none.alias("_report"))

    measures = [F.col(f"{m}_php").cast(MONEY).alias(m) for m in ("actual", "budget", "forecast")]
    report = variance.select(*period, *measures).unpivot(period, ["actual", "budget", "forecast"], "measure", "_report")
    stacked = (
        fact(fct_gl, "actual", "net_amount_php")
        .unionByName(fact(fct_budget, "budget", "budget_amount_php"))
        .unionByName(fact(fct_forecast, "forecast", "forecast_amount_php"))
        .unionByName(report.withColumn("_fact", none))
    )
    totals = stacked.groupBy(*period, "measure").agg(
        F.coalesce(F.sum("_fact"), F.lit(0)).cast(MONEY).alias("fact_total"),
        F.coalesce(F.sum("_report"), F.lit(0)).cast(MONEY).alias("report_total"),
    )
    return totals.withColumn("difference", (F.col("report_total") - F.col("fact_total")).cast(MONEY))


def budget_utilization_ytd(variance: DataFrame) -> DataFrame:
    """Year-to-date actual against year-to-date budget per subsidiary and account type.

    Budget and actuals are both magnitudes per account type (revenue made
    positive in the actuals fact), so their ratio is the share of the plan
    used so far.  Built over the variance report's cells aggregated to one
    row per subsidiary, account type and month, so the window is tiny.
    """
    from finplan.functions.money import pct

    monthly = (
        variance.filter(F.col("fiscal_year").isNotNull() & F.col("fiscal_month").isNotNull())
        .groupBy("fiscal_year", "fiscal_month", "subsidiary_code", "account_type")
        .agg(F.sum("actual_php").alias("_actual"), F.sum("budget_php").alias("_budget"))
    )
    w = (
        Window.partitionBy("subsidiary_code", "account_type", "fiscal_year")
        .orderBy("fiscal_month")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    actual = F.sum("_actual").over(w).cast(MONEY)
    budget = F.sum("_budget").over(w).cast(MONEY)
    out = monthly.select(
        "fiscal_year", "fiscal_month", "subsidiary_code", "account_type",
        actual.alias("actual_ytd_php"), budget.alias("budget_ytd_php"),
    )
    return out.withColumn("utilization_pct", pct(F.col("actual_ytd_php"), F.col("budget_ytd_php")))


def intercompany_by_pair(fct_ic: DataFrame, dims: Dimensions) -> DataFrame:
    """Intercompany charges per period, sending and receiving company and charge type.

    The elimination in the consolidation takes these amounts off group
    revenue; this view shows which pairs of companies they come from.
    """
    subs = dims.subsidiary
    ic = left_lookup(fct_ic, subs, [("from_subsidiary_key", "subsidiary_key")], ["subsidiary_code"], "_f_")
    ic = ic.withColumnRenamed("subsidiary_code", "from_subsidiary_code")
    ic = left_lookup(ic, subs, [("to_subsidiary_key", "subsidiary_key")], ["subsidiary_code"], "_t_")
    ic = ic.withColumnRenamed("subsidiary_code", "to_subsidiary_code")
    return ic.groupBy("fiscal_year", "fiscal_month", "from_subsidiary_code", "to_subsidiary_code", "ic_type").agg(
        F.count(F.lit(1)).alias("charge_count"), F.sum("amount_php").cast(MONEY).alias("amount_php")
    )


def forecast_bias(accuracy: DataFrame) -> DataFrame:
    """Bias of each reforecast version per subsidiary: total signed error and error share.

    A positive bias means actuals came in above the forecast.  The share
    divides the summed error by the summed absolute forecast, so large cells
    weigh more than small ones.
    """
    from finplan.functions.money import pct

    agg = accuracy.groupBy("forecast_version", "subsidiary_code").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("forecast_php").cast(MONEY).alias("forecast_php"),
        F.sum("actual_php").cast(MONEY).alias("actual_php"),
        F.sum("forecast_error_php").cast(MONEY).alias("total_error_php"),
        F.sum(F.abs("forecast_php")).alias("_abs_forecast"),
    )
    return agg.select(
        "forecast_version", "subsidiary_code", "cells", "forecast_php", "actual_php", "total_error_php",
        pct(F.col("total_error_php"), F.col("_abs_forecast")).alias("bias_pct"),
    )


#: From the group down, each level splits the one before it by one more column.
LEVELS = {"group": None, "subsidiary": "subsidiary_code", "division": "division", "department": "department", "cost_center": "cost_center_code"}


def variance_drilldown(variance: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Actual against budget at every level from the group to cost centers, ranked among the units of one parent.

    All levels come from one aggregation over the variance report. NULL is a unit like any other.
    """
    owners = cost_centers.select(F.col("cost_center_code").alias("_code"), "division")
    rows = variance.join(owners, F.col("cost_center_code") == F.col("_code"), "left")
    period, units = ["fiscal_year", "fiscal_month", "account_type"], [c for c in LEVELS.values() if c]
    sets = [[F.col(c) for c in (*period, *units[:depth])] for depth in range(len(LEVELS))]
    totals = rows.groupingSets(sets, *period, *units).agg(
        # One bit is set for each column that a level lacks.
        F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(len(LEVELS)) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("actual_php").cast(MONEY).alias("actual_php"),
        F.sum("budget_php").cast(MONEY).alias("budget_php"),
    )
    difference = (F.col("actual_php") - F.col("budget_php")).cast(MONEY)
    names = list(LEVELS)
    parents = [F.when(F.col("level").isin(names[depth + 2 :]), F.col(unit)) for depth, unit in enumerate(units[:-1])]
    among = Window.partitionBy(*period, "level", *parents).orderBy(F.abs("variance_php").desc())
    return totals.withColumn("variance_php", difference).select(
        "fiscal_year", "fiscal_month", "account_type", "level", *units, "actual_php", "budget_php", "variance_php",
        pct(F.col("variance_php"), F.abs("budget_php")).alias("variance_pct"), F.rank().over(among).cast("long").alias("rank_in_parent"),
    )
