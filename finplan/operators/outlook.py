"""Forward-looking reports: the full-year outlook, liquidity, a statistical baseline, and plans side by side."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.functions.money import MONEY, pct
from finplan.operators.incremental import latest_by_key
from finplan.operators.lookups import bounded, left_lookup
from finplan.operators.receivables import latest_invoices

WEEKS = 13
PNL_TYPES = ("Revenue", "COGS", "OpEx")


def full_year_outlook(variance: DataFrame, locks: DataFrame, year: int) -> DataFrame:
    """Actuals of the closed months of ``year`` plus the forecast of the others, against the budget.

    ``variance`` is the variance report with the latest forecast only. Ledger lines booked early in open months and
    forecasts of closed months count nowhere. One row per subsidiary and P&L line.
    """
    closed = locks.where((F.col("fiscal_year") == year) & (F.col("period_status") == "CLOSED"))
    closed = bounded(closed.select(F.col("fiscal_month").alias("_closed")).distinct())
    months = variance.where(F.col("fiscal_year") == year).join(closed, F.col("fiscal_month") == F.col("_closed"), "left")
    is_open = F.col("_closed").isNull()
    sums = months.groupBy("subsidiary_code", "pnl_line").agg(
        F.sum(F.when(is_open, 0).otherwise(F.col("actual_php"))).cast(MONEY).alias("actual_php"),
        F.sum(F.when(is_open, F.col("forecast_php")).otherwise(0)).cast(MONEY).alias("remaining_forecast_php"),
        F.sum("budget_php").cast(MONEY).alias("budget_php"),
    )
    outlook = (F.col("actual_php") + F.col("remaining_forecast_php")).cast(MONEY)
    variance_php = (outlook - F.col("budget_php")).cast(MONEY)
    return sums.select(
        "subsidiary_code",
        "pnl_line",
        "actual_php",
        "remaining_forecast_php",
        outlook.alias("outlook_php"),
        "budget_php",
        variance_php.alias("variance_php"),
        pct(variance_php, F.abs("budget_php")).alias("variance_pct"),
    )


def scenario_comparison(
    facts: list[tuple[DataFrame, str]], scenarios: DataFrame, accounts: DataFrame, subsidiaries: DataFrame
) -> DataFrame:
    """Profit and loss of every scenario and version side by side, per period and subsidiary.

    ``facts`` are fact tables with the name of their peso amount. They are summed by key first, so scenarios,
    accounts and subsidiaries are looked up for few rows.
    """
    keys = ["fiscal_year", "fiscal_month", "account_key", "subsidiary_key", "scenario_key"]
    cells = None
    for fact, amount in facts:
        part = fact.groupBy(*keys).agg(F.sum(amount).alias("amount"))
        cells = part if cells is None else cells.unionByName(part)
    cells = left_lookup(cells, scenarios, [("scenario_key", "scenario_key")], ["scenario_type", "version"], "_v_")
    cells = left_lookup(cells, accounts, [("account_key", "account_key")], ["account_type"], "_a_")
    cells = left_lookup(cells, subsidiaries, [("subsidiary_key", "subsidiary_key")], ["subsidiary_code"], "_s_")

    def total(*account_types: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("account_type").isin(*account_types), F.col("amount"))), F.lit(0))

    revenue = total("Revenue")
    return cells.groupBy("fiscal_year", "fiscal_month", "subsidiary_code", "scenario_type", "version").agg(
        revenue.cast(MONEY).alias("revenue"),
        (revenue - total("COGS")).cast(MONEY).alias("gross_profit"),
        (revenue - total("COGS", "OpEx")).cast(MONEY).alias("ebitda"),
        (revenue - total("COGS", "OpEx", "Finance Cost", "Tax")).cast(MONEY).alias("net_income"),
    )


def shared_service_allocation(variance: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The shared-service center's operating cost of each month, spread over subsidiaries by positive revenue.

    Shares are rounded to cents, and the subsidiary with the greatest revenue takes what rounding leaves over, so they
    add up to the cost. In a month without positive revenue everyone keeps what is booked.
    """
    cost = (F.col("cost_center_code") == settings.shared_service_cost_center) & (F.col("account_type") == "OpEx")
    revenue = F.col("account_type") == settings.revenue_account_type
    month = ["fiscal_year", "fiscal_month"]
    rows = variance.dropna(subset=[*month, "subsidiary_code"]).groupBy(*month, "subsidiary_code").agg(
        F.sum(F.when(revenue, F.col("actual_php")).otherwise(0)).cast(MONEY).alias("revenue_php"),
        F.sum(F.when(cost, F.col("actual_php")).otherwise(0)).cast(MONEY).alias("booked_php"),
    )
    whole = Window.partitionBy(*month)
    cents = lambda amount: (amount * 100).cast("decimal(18,0)")
    rows = rows.withColumns(
        {
            "pool": F.sum("booked_php").over(whole).cast(MONEY),
            "base": F.sum(F.greatest("revenue_php", F.lit(0))).over(whole).cast(MONEY),
            "place": F.row_number().over(whole.orderBy(F.desc("revenue_php"), "subsidiary_code")),
        }
    )
    # Half away from zero in whole cents: (2 * pool * revenue + base) div (2 * base), with the pool's sign.
    base = F.nullif(cents(F.col("base")), F.lit(0))
    twice = cents(F.abs("pool")) * cents(F.greatest("revenue_php", F.lit(0))) * 2
    share = F.call_function("div", twice + base, base * 2) * F.signum("pool").cast("int")
    rows = rows.withColumn("share", (share.cast("decimal(18,0)") / 100).cast(MONEY))
    left_over = F.when(F.col("place") == 1, F.col("pool") - F.sum("share").over(whole)).otherwise(0)
    allocated = F.when(F.col("base") > 0, F.col("share") + left_over).otherwise(F.col("booked_php")).cast(MONEY)
    return rows.select(
        *month,
        "subsidiary_code",
        "revenue_php",
        "booked_php",
        allocated.alias("allocated_php"),
        (allocated - F.col("booked_php")).cast(MONEY).alias("to_charge_php"),
    )


def liquidity_forecast(bank: DataFrame, invoices: DataFrame, as_of: date, weeks: int = WEEKS) -> DataFrame:
    """Cash of each subsidiary over the weeks from ``as_of``: the bank position, then open invoices as they fall due.

    ``bank`` and ``invoices`` are staged rows; each reference and invoice counts once. Overdue and undated invoices
    are expected in the first week.
    """
    opening = latest_by_key(bank, "bank_ref").where(F.col("txn_date") < F.lit(as_of))
    due = F.floor(F.datediff("due_date", F.lit(as_of)) / 7).cast("int") + 1
    open_items = latest_invoices(invoices).where(~F.col("status").eqNullSafe("PAID"))
    to_pay = F.col("doc_type").eqNullSafe("AP")
    zero = F.lit(0).cast(MONEY)
    amount = F.coalesce("amount_php", zero)
    flows = opening.select(
        "subsidiary", F.lit(0).alias("week"), F.coalesce("net_amount", zero).alias("receipts"), zero.alias("payments")
    ).unionByName(
        open_items.select(
            "subsidiary",
            F.least(F.greatest(F.coalesce(due, F.lit(1)), F.lit(1)), F.lit(weeks + 1)).alias("week"),
            F.when(to_pay, zero).otherwise(amount).alias("receipts"),
            F.when(to_pay, amount).otherwise(zero).alias("payments"),
        )
    )
    totals = [F.sum("receipts").cast(MONEY).alias("receipts"), F.sum("payments").cast(MONEY).alias("payments")]
    summed = flows.groupBy("subsidiary", "week").agg(*totals)
    quiet = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda w: F.struct(w.alias("week"), zero.alias("receipts"), zero.alias("payments")))
    every = summed.select("subsidiary", F.inline(F.concat(F.array(F.struct("week", "receipts", "payments")), quiet)))
    weekly = every.groupBy("subsidiary", "week").agg(*totals)
    so_far = Window.partitionBy("subsidiary").orderBy("week")
    net = F.col("receipts") - F.col("payments")
    closing = F.sum(net).over(so_far)
    return weekly.select("*", closing.alias("closing"), (closing - net).alias("opening")).where(F.col("week").between(1, weeks)).select(
        "subsidiary",
        "week",
        F.date_add(F.lit(as_of), (F.col("week") - 1) * 7).alias("week_start"),
        F.col("opening").cast(MONEY).alias("opening_php"),
        F.col("receipts").alias("receipts_php"),
        F.col("payments").alias("payments_php"),
        F.col("closing").cast(MONEY).alias("closing_php"),
    )


def baseline_pnl_forecast(
    ledger: DataFrame, accounts: DataFrame, first: date, start: date, months: int = 6, settings: Settings = DEFAULT
) -> DataFrame:
    """Revenue and costs of the ``months`` from ``start`` on, forecast from the months between ``first`` and ``start``.

    A series is a subsidiary and an account type. Single series are noisy, so each gets its own monthly
    mean, moved along the straight line that fits the account type's total over all subsidiaries. Amounts from ``start``
    on are only shown. A series without a past is forecast as 0.
    """
    learned = (start.year - first.year) * 12 + start.month - first.month
    latest = latest_by_key(ledger, "journal_id").where(F.col("currency") == settings.reporting_currency).drop("account_type")
    types = accounts.where(F.col("account_type").isin(*PNL_TYPES)).select(F.col("gl_account_code").alias("_code"), "account_type")
    month = (F.year("posting_date") - first.year) * 12 + F.month("posting_date") - first.month
    lines = latest.withColumn("month", month).where(F.col("month").between(0, learned + months - 1))
    lines = lines.join(types, F.col("gl_account") == F.col("_code"))
    net = F.col("debit_amount") - F.col("credit_amount")
    amount = F.coalesce(F.when(F.col("account_type") == settings.revenue_account_type, -net).otherwise(net), F.lit(0))
    lines = lines.withColumn("amount", amount)
    # The line's slope is a sum over months of (month - middle) * amount, so it adds up over series.
    middle = (learned - 1) / 2
    past = F.col("month") < learned
    spread = sum((m - middle) ** 2 for m in range(learned))
    monthly = F.array(*(F.coalesce(F.sum(F.when(F.col("month") == learned + k, F.col("amount"))), F.lit(0)).cast(MONEY) for k in range(months)))
    series = lines.groupBy("subsidiary", "account_type").agg(
        F.coalesce(F.sum(F.when(past, F.col("amount"))).cast("double"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.when(past, F.col("amount") * (2 * F.col("month") - (learned - 1)))).cast("double") / 2, F.lit(0.0)).alias("tilt"),
        monthly.alias("actual"),
    )
    pooled = Window.partitionBy("account_type")
    growth = F.sum("tilt").over(pooled) / spread / F.nullif(F.sum("total").over(pooled) / learned, F.lit(0.0))
    rows = series.withColumn("growth", F.coalesce(growth, F.lit(0.0))).select("*", F.posexplode("actual").alias("ahead", "actual_php"))
    day = F.add_months(F.lit(start), F.col("ahead"))
    along = F.greatest(1 + F.col("growth") * (F.col("ahead") + learned - middle), F.lit(0.0))
    return rows.select(
        "subsidiary",
        "account_type",
        F.year(day).alias("fiscal_year"),
        F.month(day).alias("fiscal_month"),
        "actual_php",
        (F.col("total") / learned * along).alias("forecast_php"),
    )
