"""Bank-side operators: transaction classification, balances and daily positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.functions.money import MONEY, zero
from finplan.operators.incremental import latest_by_key


def classify_bank_transactions(raw: DataFrame) -> DataFrame:
    """Debit, credit, signed net and cash-flow category from amount and direction.

    The line's amount is credit plus debit (NULL as 0); it is an inflow when
    the credit is positive.  Operating and payroll accounts are operating
    cash; every other account type, NULL included, is financing.
    """
    credit = F.coalesce(F.col("credit_amount"), zero())
    amount = (credit + F.coalesce(F.col("debit_amount"), zero())).cast(MONEY)
    inflow = F.coalesce(F.col("credit_amount") > 0, F.lit(False))
    debit_out = F.when(inflow, zero()).otherwise(amount).cast(MONEY)
    credit_out = F.when(inflow, amount).otherwise(zero()).cast(MONEY)
    category = F.when(F.col("account_type").isin("OPERATING", "PAYROLL"), "Operating").otherwise("Financing")
    return raw.select(
        "bank_ref",
        "bank_account",
        "account_type",
        debit_out.alias("debit_amount"),
        credit_out.alias("credit_amount"),
        (credit_out - debit_out).cast(MONEY).alias("net_amount"),
        category.alias("cf_category"),
    )


#: Characters of the bank reference, behind what a day's references have in common, that split the day.
REF_BUCKET_CHARS = 2


def _reference_width(stg_bank: DataFrame) -> DataFrame:
    """One row: how many leading characters tell the references of the busiest account-day apart."""
    days = stg_bank.groupBy("bank_account", "txn_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("bank_ref").alias("low"), F.max("bank_ref").alias("high")
    )
    # What the smallest and the greatest text have in common, all texts between them have.
    common = F.regexp_extract(F.concat_ws("\n", "low", "high"), r"^(.*).*\n\1", 1)
    return days.agg((F.coalesce(F.max_by(F.length(common), "n"), F.lit(0)) + REF_BUCKET_CHARS).alias("width"))


def bank_running_balance(stg_bank: DataFrame) -> DataFrame:
    """Each account's balance after every transaction, from a zero opening balance.

    Lines are ordered by date, then bank reference; lines sharing account,
    date and reference are peers and all show the balance after the last of
    them.  The running sum is computed in two levels so that no busy account,
    and no busy day of one, lands in a single task: references compare as
    text, so their leading characters cut each account-day into buckets that
    keep the order.  A window inside each bucket gives the sum within it, and
    a window over bucket totals (one row per bucket) gives everything before
    it.  Window, totals and join share one key, so lines are shuffled once.
    """
    net = F.coalesce(F.col("net_amount"), zero())
    # Equal structs have equal fields, NULL included, so accounts without a number stay one group.
    bucket = F.struct("bank_account", "txn_date", F.substring("bank_ref", F.lit(1), _reference_width(stg_bank).scalar()).alias("ref"))
    lines = stg_bank.select("bank_ref", "bank_account", "txn_date", "net_amount", net.alias("_net"), bucket.alias("_bucket"))
    inside = Window.partitionBy("_bucket").orderBy("bank_ref").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_bucket.bank_account").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = lines.groupBy("_bucket").agg(F.sum("_net").alias("_total"))
    totals = totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return (
        lines.withColumn("_within", F.sum("_net").over(inside))
        .join(totals, "_bucket")
        .select(
            "bank_ref",
            "bank_account",
            "txn_date",
            "net_amount",
            (F.col("_before") + F.col("_within")).cast(MONEY).alias("running_balance_php"),
        )
    )


def daily_cash_position(stg_bank: DataFrame) -> DataFrame:
    """Daily inflow, outflow and closing position per bank account.

    Resent and doubled lines count once (the latest load of each reference).
    The closing position accumulates daily net changes from zero; its window
    runs over one row per account and day.
    """
    latest = latest_by_key(stg_bank, "bank_ref")  # all columns decide between rows of one load
    daily = latest.groupBy("bank_account", "txn_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum("credit_amount"), F.lit(0)).cast(MONEY).alias("inflow_php"),
        F.coalesce(F.sum("debit_amount"), F.lit(0)).cast(MONEY).alias("outflow_php"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("net_change_php"),
    )
    w = Window.partitionBy("bank_account").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("closing_position_php", F.sum("net_change_php").over(w).cast(MONEY))
