"""Staging: light cleaning of each raw feed.

No staging step deduplicates, trims or changes case: text is copied exactly,
repeated rows are kept, and ``_source`` is dropped while ``_loaded_at`` stays.
Each function is a projection plus filters, so Catalyst pushes the filters
into the Parquet scan and prunes every column a later step does not read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.functions.money import MONEY, zero


def stg_gl_actuals(raw_gl: DataFrame, raw_adjustments: DataFrame) -> DataFrame:
    """One actuals ledger from ERP lines and manual adjustments.

    ERP lines need a journal id; their net is recomputed as debit - credit
    (the feed's own net is not trusted).  Adjustments are taken as sent, NULL
    ids and unlisted types included; their period comes from the posting date
    and the signed amount is split into debit and credit.
    """
    erp = raw_gl.filter(F.col("journal_id").isNotNull()).select(
        "journal_id",
        "posting_date",
        "fiscal_year",
        "fiscal_month",
        "gl_account",
        "account_type",
        "cost_center",
        "subsidiary",
        "debit_amount",
        "credit_amount",
        (F.col("debit_amount") - F.col("credit_amount")).cast(MONEY).alias("net_amount"),
        "currency",
        F.lit("ERP").alias("entry_source"),
        "_loaded_at",
    )
    amount = F.col("amount")
    adjustments = raw_adjustments.select(
        F.col("adjustment_id").alias("journal_id"),
        "posting_date",
        F.year("posting_date").alias("fiscal_year"),
        F.month("posting_date").alias("fiscal_month"),
        "gl_account",
        F.lit(None).cast("string").alias("account_type"),
        "cost_center",
        "subsidiary",
        F.when(amount > 0, amount).otherwise(zero()).cast(MONEY).alias("debit_amount"),
        F.when(amount < 0, -amount).otherwise(zero()).cast(MONEY).alias("credit_amount"),
        amount.cast(MONEY).alias("net_amount"),
        F.lit("PHP").alias("currency"),
        F.lit("EXCEL_UPLOAD").alias("entry_source"),
        "_loaded_at",
    )
    return erp.unionByName(adjustments)


def stg_budget(raw: DataFrame) -> DataFrame:
    """Budget rows with an amount and a year; the amount is already in pesos."""
    return raw.filter(F.col("budget_amount").isNotNull() & F.col("fiscal_year").isNotNull()).select(
        "fiscal_year",
        "fiscal_month",
        "gl_account",
        "account_type",
        "cost_center",
        "subsidiary",
        F.col("budget_amount").alias("budget_amount_php"),
        "scenario",
        "version",
        "_loaded_at",
    )


def stg_forecast(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Forecast rows of the valid reforecast versions with an amount and a year."""
    return raw.filter(
        F.col("forecast_amount").isNotNull()
        & F.col("fiscal_year").isNotNull()
        & F.col("version").isin(*settings.forecast_versions)
    ).select(
        "fiscal_year",
        "fiscal_month",
        "gl_account",
        "cost_center",
        "subsidiary",
        F.col("forecast_amount").alias("forecast_amount_php"),
        "currency",
        "scenario",
        "version",
        "created_date",
        "created_by",
        "_loaded_at",
    )


def stg_bank_statements(raw: DataFrame) -> DataFrame:
    """Bank lines with a reference and a date; resends are kept."""
    return raw.filter(F.col("bank_ref").isNotNull() & F.col("txn_date").isNotNull()).drop("_source")


def stg_manual_adjustments(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Identified adjustments of the accepted types (exact spelling)."""
    return raw.filter(
        F.col("adjustment_id").isNotNull() & F.col("adjustment_type").isin(*settings.adjustment_types)
    ).drop("_source")


def stg_employee_roster(raw: DataFrame) -> DataFrame:
    """Roster rows with an employee id, statuses in any spelling."""
    return raw.filter(F.col("employee_id").isNotNull()).drop("_source")


def stg_ap_ar(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Invoices with an id, and their days outstanding as of a date.

    Days run from the invoice date to the paid date, or to ``as_of`` (today by
    default) while unpaid, whatever the status; a future invoice gives a
    negative count.
    """
    end = F.coalesce(F.col("paid_date"), F.lit(as_of) if as_of else F.current_date())
    return raw.filter(F.col("invoice_id").isNotNull()).select(
        "invoice_id",
        "doc_type",
        "invoice_date",
        "due_date",
        "fiscal_year",
        "fiscal_month",
        "subsidiary",
        "counterparty",
        "amount_php",
        "status",
        "paid_date",
        F.datediff(end, F.col("invoice_date")).alias("days_outstanding"),
        "_loaded_at",
    )


def stg_intercompany(raw: DataFrame) -> DataFrame:
    """Intercompany postings with an id between two different companies.

    The comparison is exact and not NULL-safe, so a posting with a missing
    side is dropped as well.
    """
    return raw.filter(
        F.col("intercompany_id").isNotNull() & (F.col("from_subsidiary") != F.col("to_subsidiary"))
    ).drop("_source")
