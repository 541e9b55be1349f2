"""Checks that hold one source of figures against another, and the trial balance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.functions.money import MONEY, convert
from finplan.operators.incremental import latest_by_key
from finplan.operators.planning import seasonal_factor

CASH_IN_BANKS = "1001"
ON_RULE = Decimal("0.01")


def latest_or_unkeyed(rows: DataFrame, key: str) -> DataFrame:
    """The latest load of each keyed row, and all rows without a key."""
    return latest_by_key(rows, key).unionByName(rows.where(F.col(key).isNull()))


def cash_to_ledger(bank: DataFrame, ledger: DataFrame) -> DataFrame:
    """Net cash on the bank's side against the ledger's movement on cash in banks, per month and subsidiary.

    ``bank`` is staged bank lines, ``ledger`` the ledger with ``net_amount_php``. A side without rows is 0;
    NULL dates and subsidiaries are groups that both sides share.
    """
    sides = [(latest_by_key(bank, "bank_ref"), "txn_date", "net_amount"), (ledger.where(F.col("gl_account") == CASH_IN_BANKS), "posting_date", "net_amount_php")]
    none = F.lit(0).cast(MONEY)
    parts = []
    for n, (rows, day, amount) in enumerate(sides):
        value = F.coalesce(F.col(amount), none)
        parts.append(
            rows.select(
                F.year(day).alias("fiscal_year"),
                F.month(day).alias("fiscal_month"),
                "subsidiary",
                (none if n else value).alias("bank"),
                (value if n else none).alias("ledger"),
            )
        )
    sums = parts[0].unionByName(parts[1]).groupBy("fiscal_year", "fiscal_month", "subsidiary").agg(F.sum("bank").alias("b"), F.sum("ledger").alias("l"))
    return sums.select(
        "fiscal_year",
        "fiscal_month",
        "subsidiary",
        F.col("b").cast(MONEY).alias("bank_net_cash_php"),
        F.col("l").cast(MONEY).alias("ledger_movement_php"),
        (F.col("b") - F.col("l")).cast(MONEY).alias("difference_php"),
    )


def budget_phasing(budget: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every budget month against its January base times the month's seasonal factor.

    Repeated rows count once. A cell's base is its smallest January amount; the status is NO_BASE without one or
    without a month, ON_RULE up to a cent of difference, else DEPARTS.
    """
    cell = ["fiscal_year", "gl_account", "cost_center", "subsidiary", "version"]
    rows = budget.select(*cell, "fiscal_month", "budget_amount_php").distinct()
    january = F.min(F.when(F.col("fiscal_month") == 1, F.col("budget_amount_php"))).over(Window.partitionBy(*cell))
    types = accounts.select(F.col("gl_account_code").alias("_code"), "account_type")
    rows = rows.withColumn("_base", january).join(types, F.col("gl_account") == F.col("_code"), "left")
    factor = seasonal_factor(F.col("fiscal_month"), F.col("account_type"))
    rows = rows.withColumn("expected_php", F.when(F.col("fiscal_month").isNotNull(), F.round(F.col("_base") * factor, 2).cast(MONEY)))
    rows = rows.withColumn("difference_php", (F.col("budget_amount_php") - F.col("expected_php")).cast(MONEY))
    status = F.when(F.col("expected_php").isNull(), "NO_BASE").when(F.abs("difference_php") <= ON_RULE, "ON_RULE").otherwise("DEPARTS")
    return rows.select(
        "fiscal_year", "fiscal_month", "gl_account", "cost_center", "subsidiary", "version",
        "budget_amount_php", "expected_php", "difference_php", status.alias("status"),
    )


def trial_balance(ledger: DataFrame, accounts: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Opening balance, debits, credits and closing balance per subsidiary, account and month.

    ``ledger`` has ``reporting_rate``. Each account has a row for every month from its first posting on. Income
    statement accounts start each January at 0, others carry their balance on.
    """
    inside = ledger.where(F.year("posting_date").between(first_year, last_year))
    amount = lambda side: F.coalesce(convert(F.col(f"{side}_amount"), F.col("reporting_rate"), F.lit(1)), F.lit(0).cast(MONEY)).alias(side)
    posted = inside.select("subsidiary", "gl_account", F.trunc("posting_date", "month").alias("month"), amount("debit"), amount("credit"))
    posted = posted.groupBy("subsidiary", "gl_account", "month").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    end = F.make_date(F.lit(last_year), F.lit(12), F.lit(1))
    spans = posted.groupBy("subsidiary", "gl_account").agg(F.min("month").alias("from"))
    months = F.explode(F.sequence("from", end, F.expr("interval 1 month"))).alias("month")
    zero = F.lit(0).cast(MONEY)
    quiet = spans.select("subsidiary", "gl_account", months, zero.alias("debit"), zero.alias("credit"))
    monthly = posted.unionByName(quiet).groupBy("subsidiary", "gl_account", "month").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    income = accounts.where("financial_statement = 'IS'").select(F.col("gl_account_code").alias("_code"))
    monthly = monthly.join(income, F.col("gl_account") == F.col("_code"), "left")
    restart = F.when(F.col("_code").isNotNull(), F.year("month"))
    carried = Window.partitionBy("subsidiary", "gl_account", restart).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("debit") - F.col("credit")).over(carried)
    return monthly.withColumn("closing", closing).select(
        "subsidiary",
        "gl_account",
        F.year("month").alias("fiscal_year"),
        F.month("month").alias("fiscal_month"),
        (F.col("closing") - F.col("debit") + F.col("credit")).cast(MONEY).alias("opening_php"),
        F.col("debit").cast(MONEY).alias("debit_php"),
        F.col("credit").cast(MONEY).alias("credit_php"),
        F.col("closing").cast(MONEY).alias("closing_php"),
    )


def balance_sheet(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assets, liabilities, equity and the profit earned so far, per subsidiary and month of a trial balance.

    ``difference_php`` is what the ledger leaves unbalanced: it equals all debits less all credits so far. Profit stays with
    its years, as no entry moves it to equity. Accounts that the chart lacks are kept apart as unmapped.
    """
    chart = accounts.select(F.col("gl_account_code").alias("_code"), "account_type", "financial_statement")
    rows = balances.join(chart, F.col("gl_account") == F.col("_code"), "left")
    total = lambda condition, value, name: F.sum(F.when(condition, value).otherwise(F.lit(0))).cast(MONEY).alias(name)
    of_type = lambda kind: F.col("account_type") == kind
    closing = F.col("closing_php")
    months = rows.groupBy("subsidiary", "fiscal_year", "fiscal_month").agg(
        total(of_type("Asset"), closing, "assets_php"),
        total(of_type("Liability"), -closing, "liabilities_php"),
        total(of_type("Equity"), -closing, "equity_php"),
        total(F.col("financial_statement") == "IS", F.col("credit_php") - F.col("debit_php"), "_profit"),
        total(F.col("_code").isNull(), closing, "unmapped_php"),
    )
    so_far = Window.partitionBy("subsidiary").orderBy("fiscal_year", "fiscal_month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("profit_to_date_php", F.sum("_profit").over(so_far).cast(MONEY))
    difference = F.expr("assets_php + unmapped_php - liabilities_php - equity_php - profit_to_date_php").cast(MONEY)
    return months.select(
        "subsidiary", "fiscal_year", "fiscal_month", "assets_php", "liabilities_php", "equity_php", "profit_to_date_php", "unmapped_php",
        difference.alias("difference_php"),
    )
