"""Declared schemas of the eight feeds and four lookups.

Feed columns are listed in file order: CSV fields bind by position.  Every
stored feed table also carries ``_source`` (feed tag) and ``_loaded_at`` (one
load time per batch).
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_COLUMNS: dict[str, str] = {
    "gl_lines": (
        "journal_id string, journal_line int, entry_type string, posting_date date, "
        "fiscal_year int, fiscal_month int, period_name string, gl_account string, "
        "account_name string, account_type string, pnl_line string, cost_center string, "
        "subsidiary string, debit_amount decimal(18,2), credit_amount decimal(18,2), "
        "net_amount decimal(18,2), currency string, exchange_rate decimal(10,6), "
        "amount_php decimal(18,2), description string, approved_by string, source_doc string"
    ),
    "gl_adjustments": (
        "adjustment_id string, posting_date date, fiscal_year int, fiscal_month int, "
        "gl_account string, cost_center string, subsidiary string, amount decimal(18,2), "
        "adjustment_type string, description string, supporting_doc string, prepared_by string, "
        "approved_by string, approved_date date, notes string"
    ),
    "budget_lines": (
        "fiscal_year int, fiscal_month int, period_name string, gl_account string, "
        "account_name string, account_type string, pnl_line string, cost_center string, "
        "subsidiary string, budget_amount decimal(18,2), currency string, scenario string, "
        "version string, approved_date date, approved_by string"
    ),
    "forecast_lines": (
        "fiscal_year int, fiscal_month int, period_name string, gl_account string, "
        "cost_center string, subsidiary string, forecast_amount decimal(18,2), currency string, "
        "scenario string, version string, created_date date, created_by string"
    ),
    "bank_txns": (
        "bank_ref string, txn_date date, fiscal_year int, fiscal_month int, bank_account string, "
        "subsidiary string, bank_name string, account_type string, description string, "
        "reference string, debit_amount decimal(18,2), credit_amount decimal(18,2), "
        "net_amount decimal(18,2), running_balance decimal(18,2), currency string, "
        "cf_category string"
    ),
    "invoices": (
        "invoice_id string, doc_type string, invoice_date date, due_date date, fiscal_year int, "
        "fiscal_month int, subsidiary string, counterparty string, amount_php decimal(18,2), "
        "status string, paid_date date"
    ),
    "ic_postings": (
        "intercompany_id string, posting_date date, fiscal_year int, fiscal_month int, "
        "from_subsidiary string, to_subsidiary string, ic_type string, amount_php decimal(18,2), "
        "description string"
    ),
    "roster": (
        "employee_id string, full_name string, cost_center string, subsidiary string, "
        "job_level string, monthly_base_php decimal(18,2), hire_date date, "
        "termination_date date, employment_status string"
    ),
}

# Feed tag stamped into ``_source`` for each feed.
FEED_TAGS: dict[str, str] = {
    "gl_lines": "ERP",
    "gl_adjustments": "EXCEL_UPLOAD",
    "budget_lines": "BUDGET_UPLOAD",
    "forecast_lines": "FORECAST_UPLOAD",
    "bank_txns": "BANK_FEED",
    "invoices": "ERP",
    "ic_postings": "ERP",
    "roster": "HRIS",
}

LOAD_COLUMNS = "_source string, _loaded_at timestamp_ntz"

LOOKUP_COLUMNS: dict[str, str] = {
    "accounts": (
        "gl_account_code string, account_name string, account_type string, pnl_line string, "
        "financial_statement string, normal_balance string, sort_order int, is_active boolean"
    ),
    "cost_centers": (
        "cost_center_code string, cost_center_name string, department string, division string, "
        "subsidiary_code string, subsidiary_name string, reporting_currency string, "
        "is_active boolean, industry string"
    ),
    "fx_rates": (
        "fiscal_year int, fiscal_month int, period_name string, from_currency string, "
        "to_currency string, usd_php_rate decimal(10,6), source string"
    ),
    "fiscal_calendar": (
        "fiscal_year int, fiscal_month int, fiscal_quarter int, period_name string, "
        "quarter_name string, is_q4 boolean, is_year_end boolean"
    ),
}

PERIOD_LOCK_COLUMNS = (
    "fiscal_year int, fiscal_month int, period_status string, closed_date date, closed_by string"
)

FEEDS = tuple(FEED_COLUMNS)


def feed_schema(feed: str) -> T.StructType:
    """Schema of a feed file's columns (no load stamps)."""
    return T._parse_datatype_string(FEED_COLUMNS[feed])


def bronze_schema(feed: str) -> T.StructType:
    """Schema of a stored feed table: file columns plus load stamps."""
    return T._parse_datatype_string(FEED_COLUMNS[feed] + ", " + LOAD_COLUMNS)


def lookup_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(LOOKUP_COLUMNS[name])
