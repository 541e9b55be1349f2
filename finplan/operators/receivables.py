"""Payables and receivables analyses: ageing, days outstanding, counterparties."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.functions.money import MONEY, ratio
from finplan.operators.incremental import latest_by_key


def latest_invoices(stg_ap_ar: DataFrame) -> DataFrame:
    """Each invoice once: its latest extraction (re-extracted invoices change status)."""
    return latest_by_key(stg_ap_ar, "invoice_id")


def ageing_bucket(days_past_due) -> "F.Column":
    return (
        F.when(days_past_due.isNull(), "unknown")
        .when(days_past_due <= 0, "current")
        .when(days_past_due <= 30, "1-30")
        .when(days_past_due <= 60, "31-60")
        .when(days_past_due <= 90, "61-90")
        .otherwise("over_90")
    )


def ap_ar_ageing(stg_ap_ar: DataFrame, as_of: date) -> DataFrame:
    """Open payables and receivables by past-due bucket per subsidiary and document type."""
    open_items = latest_invoices(stg_ap_ar).filter(~F.col("status").eqNullSafe("PAID"))
    bucket = ageing_bucket(F.datediff(F.lit(as_of), F.col("due_date")))
    return (
        open_items.groupBy("subsidiary", "doc_type", bucket.alias("ageing_bucket"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("amount_php").cast(MONEY).alias("amount_php"))
    )


def average_days_outstanding(stg_ap_ar: DataFrame) -> DataFrame:
    """Mean days outstanding per subsidiary, document type and invoice month."""
    inv = latest_invoices(stg_ap_ar)
    return inv.groupBy("subsidiary", "doc_type", "fiscal_year", "fiscal_month").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_if(F.col("status") == "PAID").alias("paid_count"),
        F.avg("days_outstanding").cast("double").alias("avg_days_outstanding"),
    )


def approx_distinct_counterparties(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct counterparties per subsidiary and document type.

    HyperLogLog++ sketches merge map-side, so a subsidiary with a huge
    long-tailed supplier base never needs its values in one place.
    """
    return invoices.groupBy("subsidiary", "doc_type").agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.approx_count_distinct("counterparty", rsd).cast("double").alias("distinct_counterparties_est"),
    )


def approx_days_outstanding_quantiles(stg_ap_ar: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile days outstanding per subsidiary and document type.

    Greenwald-Khanna summaries (``percentile_approx``) combine map-side; with
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    values = stg_ap_ar.filter(F.col("days_outstanding").isNotNull())
    q = F.percentile_approx("days_outstanding", [0.5, 0.9, 0.99], accuracy)
    agg = values.groupBy("subsidiary", "doc_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "subsidiary",
        "doc_type",
        "n",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def working_capital_by_month(stg_ap_ar: DataFrame, pnl: DataFrame, first: date, last: date) -> DataFrame:
    """Receivables and payables open at each month's end from ``first`` to ``last``, and the days of sales and purchases they stand for.

    An invoice opens in the month of its date and closes in that of its payment, so each adds two changes to a
    running total, however long it stays open. Paid invoices without a payment date are left out.
    """
    invoices = latest_invoices(stg_ap_ar)
    dated = F.col("invoice_date").isNotNull() & (F.col("paid_date").isNotNull() | ~F.col("status").eqNullSafe("PAID"))
    stays = F.col("paid_date").isNull() | (F.col("paid_date") > F.col("invoice_date"))
    amount = F.coalesce("amount_php", F.lit(0))
    change = lambda day, value: F.struct(F.greatest(F.trunc(day, "month"), F.lit(first)).alias("month"), value.alias("amount"))
    changes = F.array(change("invoice_date", amount), F.when(F.col("paid_date").isNotNull(), change("paid_date", -amount)))
    payable = F.col("doc_type").eqNullSafe("AP").alias("payable")
    moved = invoices.where(dated & stays).select("subsidiary", payable, F.explode(changes).alias("c")).where("c is not null")
    of = lambda is_payable: F.sum(F.when(F.col("payable") == is_payable, F.col("c.amount")).otherwise(0))
    moved = moved.groupBy("subsidiary", F.col("c.month").alias("month")).agg(of(False).alias("received"), of(True).alias("paid"))
    every_month = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    quiet = invoices.select("subsidiary").distinct().select("subsidiary", every_month, F.lit(0).alias("received"), F.lit(0).alias("paid"))
    monthly = moved.unionByName(quiet).groupBy("subsidiary", "month").agg(F.sum("received").alias("received"), F.sum("paid").alias("paid"))
    so_far = Window.partitionBy("subsidiary").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    still_open = monthly.select(
        "subsidiary",
        F.year("month").alias("fiscal_year"),
        F.month("month").alias("fiscal_month"),
        F.sum("received").over(so_far).cast(MONEY).alias("receivables_php"),
        F.sum("paid").over(so_far).cast(MONEY).alias("payables_php"),
        F.dayofmonth(F.last_day("month")).alias("days"),
        "month",
    ).where(F.col("month") <= F.lit(last))
    profit = pnl.select(F.col("subsidiary_code").alias("subsidiary"), "fiscal_year", "fiscal_month", "revenue", "cogs")
    days = lambda owed, per_month: ratio(F.col(owed) * F.col("days"), F.col(per_month))
    return still_open.join(profit, ["subsidiary", "fiscal_year", "fiscal_month"], "left").select(
        "subsidiary", "fiscal_year", "fiscal_month", "receivables_php", "payables_php",
        days("receivables_php", "revenue").alias("dso_days"), days("payables_php", "cogs").alias("dpo_days"),
    )


#: Payments later, or earlier, than this many days from the due date count as so many days.
LONGEST_DELAY = 365


def payment_date_forecast(stg_ap_ar: DataFrame, start: date) -> DataFrame:
    """When each invoice that is open on ``start`` will be paid, learned from the payments known by then.

    Past delays are those of invoices that were first extracted unpaid, as the open ones were. An invoice is expected after
    the median of the delays that are still possible for it: one that is 20 days overdue can't be paid 5 days late any more.
    Without such a delay it is expected on its due date, or on ``start`` if that is later.

    ``paid_date`` is what the newest extraction says, to hold against the forecast.
    """
    known = F.col("_loaded_at") < F.lit(start).cast("timestamp_ntz")
    row = F.struct("_loaded_at", *(c for c in stg_ap_ar.columns if c not in ("invoice_id", "_loaded_at")))
    invoices = stg_ap_ar.groupBy("invoice_id").agg(
        F.max(F.when(known, row)).alias("known"),
        F.max(row).alias("newest"),
        F.bool_or(known & F.col("paid_date").isNull()).alias("was_open"),
    )
    bounded_days = lambda end: F.greatest(F.lit(-LONGEST_DELAY), F.least(F.lit(LONGEST_DELAY), F.datediff(end, "known.due_date")))
    delays = invoices.where("was_open and known.paid_date is not null and known.due_date is not null")
    delays = delays.groupBy(bounded_days(F.col("known.paid_date")).alias("delay")).count()
    # One row for each number of days overdue at which a delay is still possible.
    possible = delays.withColumn("overdue", F.explode(F.sequence(F.lit(-LONGEST_DELAY), "delay")))
    expected = possible.groupBy("overdue").agg(F.round(F.percentile("delay", 0.5, F.col("count"))).cast("int").alias("delay"))
    still_open = invoices.where("known.due_date is not null and known.paid_date is null and not known.status <=> 'PAID'")
    still_open = still_open.withColumn("overdue", bounded_days(F.lit(start)))
    due = F.col("known.due_date")
    return still_open.join(F.broadcast(expected), "overdue", "left").select(
        "invoice_id",
        due.alias("due_date"),
        F.greatest(F.lit(start), F.date_add(due, F.coalesce("delay", F.lit(0)))).alias("expected_paid_date"),
        F.col("newest.paid_date").alias("paid_date"),
    )
