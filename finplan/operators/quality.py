"""Data-quality rules and the combined quality report.

Rules are declared per column and evaluated in as few passes as possible:
all not-null, accepted-value and range rules of one table become a single
aggregation over that table (one scan, combined map-side), and each
uniqueness rule is one grouped count.  Each rule yields a failure count;
any count above zero fails the run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("rule_type", "table_name", "column_name", "failures")


@dataclass(frozen=True)
class Rule:
    """One column rule: ``kind`` is not_null, unique, accepted_values or range."""

    kind: str
    table: str
    column: str
    values: tuple = ()
    low: Decimal | int | None = None
    high: Decimal | int | None = None

    def failure(self) -> Column:
        """Per-row failure condition (for the fused rules)."""
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.kind == "range":
            return c.isNotNull() & ~c.between(F.lit(self.low), F.lit(self.high))
        raise ValueError(f"rule {self.kind} is not a row rule")


def not_null(table: str, *columns: str) -> list[Rule]:
    return [Rule("not_null", table, c) for c in columns]


def accepted(table: str, column: str, *values) -> Rule:
    return Rule("accepted_values", table, column, tuple(values))


def between(table: str, column: str, low, high) -> Rule:
    return Rule("range", table, column, low=low, high=high)


def unique(table: str, column: str) -> Rule:
    return Rule("unique", table, column)


# The group's rule book.  Text comparisons are exact: case and blanks matter.
NOT_NULL_RULES = not_null(
    "gl_lines",
    "journal_id",
    "journal_line",
    "entry_type",
    "posting_date",
    "fiscal_year",
    "fiscal_month",
    "gl_account",
    "cost_center",
    "subsidiary",
)
UNIQUE_RULES = [
    unique("bank_txns", "bank_ref"),
    unique("invoices", "invoice_id"),
    unique("ic_postings", "intercompany_id"),
    unique("roster", "employee_id"),
    unique("gl_adjustments", "adjustment_id"),
]
ACCEPTED_VALUE_RULES = [
    accepted("gl_lines", "entry_type", "ACTUAL", "ACCRUAL", "REVERSAL", "RECLASSIFICATION"),
    accepted("gl_adjustments", "adjustment_type", "ACCRUAL", "REVERSAL", "RECLASSIFICATION", "CORRECTION"),
    accepted("forecast_lines", "version", "RF1", "RF2", "RF3"),
    accepted("bank_txns", "cf_category", "Operating", "Investing", "Financing"),
    accepted("invoices", "doc_type", "AP", "AR"),
    accepted("invoices", "status", "OPEN", "PAID", "OVERDUE"),
    accepted("ic_postings", "ic_type", "SHARED_SERVICE_CHARGE", "INTERCOMPANY_LOAN", "MGMT_FEE"),
    accepted("roster", "employment_status", "ACTIVE", "TERMINATED"),
]
RANGE_RULES = [
    between("budget_lines", "budget_amount", 0, 500_000_000),
    between("forecast_lines", "forecast_amount", 0, 500_000_000),
    between("fct_gl_actuals", "net_amount_php", -100_000_000, 100_000_000),
]
ALL_RULES = NOT_NULL_RULES + UNIQUE_RULES + ACCEPTED_VALUE_RULES + RANGE_RULES

# Integrity of the star schema itself: dimension and fact keys are unique, every
# fact carries its key and amount, periods are real months and codes are known.
STAR_RULES = [
    unique("dim_date", "date_key"),
    unique("dim_account", "account_key"),
    unique("dim_cost_center", "cost_center_key"),
    unique("dim_subsidiary", "subsidiary_key"),
    unique("dim_scenario", "scenario_key"),
    unique("fct_gl_actuals", "journal_id"),
    unique("fct_budget", "budget_key"),
    unique("fct_forecast", "forecast_key"),
    unique("fct_cash_flow", "bank_ref"),
    unique("fct_ap_ar", "invoice_id"),
    unique("fct_intercompany", "intercompany_id"),
    *not_null("fct_gl_actuals", "journal_id", "scenario_key", "net_amount_php"),
    *not_null("fct_budget", "budget_key", "scenario_key", "budget_amount_php"),
    *not_null("fct_forecast", "forecast_key", "scenario_key", "forecast_amount_php"),
    *not_null("fct_cash_flow", "bank_ref", "net_cash_php"),
    *not_null("fct_ap_ar", "ap_ar_key"),
    *not_null("fct_intercompany", "intercompany_id", "amount_php"),
    between("dim_date", "fiscal_month", 1, 12),
    between("fct_gl_actuals", "fiscal_month", 1, 12),
    between("fct_budget", "budget_amount_php", 0, 500_000_000),
    between("fct_forecast", "forecast_amount_php", 0, 500_000_000),
    accepted("dim_scenario", "scenario_type", "Actual", "Budget", "Revised Forecast"),
    accepted("fct_cash_flow", "cf_category", "Operating", "Investing", "Financing"),
    accepted("fct_ap_ar", "doc_type", "AP", "AR"),
    accepted("fct_ap_ar", "status", "OPEN", "PAID", "OVERDUE"),
    accepted("fct_intercompany", "ic_type", "SHARED_SERVICE_CHARGE", "INTERCOMPANY_LOAN", "MGMT_FEE"),
]

# What readers of the reports rely on: a period and a subsidiary in every row, and known flags.
REPORT_RULES = [
    *not_null("rpt_forecast_accuracy", "fiscal_year", "fiscal_month", "subsidiary_code", "actual_php", "forecast_php"),
    accepted("rpt_forecast_accuracy", "forecast_version", "RF1", "RF2", "RF3"),
    *not_null("rpt_cost_center_variance", "fiscal_year", "fiscal_month"),
    *not_null("rpt_executive_dashboard", "profitability_status", "operating_cf_status", "budget_status"),
    accepted("rpt_executive_dashboard", "profitability_status", "PROFITABLE", "BREAK-EVEN", "LOSS"),
    accepted("rpt_executive_dashboard", "operating_cf_status", "POSITIVE", "NEGATIVE"),
    accepted("rpt_executive_dashboard", "budget_status", "ON-BUDGET", "WITHIN-5%", "OVER-BUDGET"),
]


REPORTS = (
    "rpt_variance_analysis", "rpt_pnl_summary", "rpt_cost_center_variance", "rpt_cash_flow_statement",
    "rpt_forecast_accuracy", "rpt_subsidiary_consolidation", "rpt_executive_dashboard",
)
#: Report columns that may be empty, besides percentages: unknown subsidiaries have no name there.
OPTIONAL_COLUMNS = {("rpt_cost_center_variance", "subsidiary_name"), ("rpt_forecast_accuracy", "subsidiary_name")}
MART_RULES = [
    unique("fct_gl_actuals", "journal_id"),
    unique("fct_budget", "budget_key"),
    unique("fct_forecast", "forecast_key"),
    unique("fct_cash_flow", "bank_ref"),
    unique("fct_ap_ar", "ap_ar_key"),
    unique("fct_ap_ar", "invoice_id"),
    unique("fct_intercompany", "intercompany_id"),
    accepted("rpt_variance_analysis", "account_type", "Revenue", "COGS", "OpEx", "Finance Cost", "Tax"),
    *(rule for rule in REPORT_RULES if rule.kind == "accepted_values"),
]


def mart_rules(columns_of: Callable[[str], list[str]]) -> list[Rule]:
    """Unique fact keys, known codes in the reports, and no NULL in any report column but percentages."""
    filled = [
        rule
        for report in REPORTS
        for rule in not_null(report, *columns_of(report))
        if "pct" not in rule.column and (report, rule.column) not in OPTIONAL_COLUMNS
    ]
    return [*MART_RULES, *filled]


FEED_OF_STAGING = {
    "stg_manual_adjustments": "gl_adjustments", "stg_forecast": "forecast_lines", "stg_bank_statements": "bank_txns",
    "stg_ap_ar": "invoices", "stg_intercompany": "ic_postings", "stg_employee_roster": "roster",
}
SOURCES = (
    "gl_lines", "gl_adjustments", "budget_lines", "forecast_lines", "bank_txns", "invoices", "ic_postings", "roster", "period_locks",
    "stg_gl_actuals", "stg_budget", *FEED_OF_STAGING,
)
IDS = ("journal_id", "adjustment_id", "bank_ref", "employee_id", "invoice_id", "intercompany_id")
#: Columns that must be filled wherever they occur, but for ``MAY_BE_EMPTY``.
FILLED = (
    *IDS, "journal_line", "entry_type", "adjustment_type", "ic_type", "doc_type", "status", "employment_status", "period_status",
    "posting_date", "txn_date", "invoice_date", "fiscal_year", "fiscal_month", "gl_account", "cost_center", "subsidiary",
    "from_subsidiary", "to_subsidiary", "amount", "budget_amount", "forecast_amount", "monthly_base_php", "amount_php", "version", "hire_date",
)
MAY_BE_EMPTY = {("gl_lines", "amount_php"), ("budget_lines", "version"), ("stg_employee_roster", "hire_date")}
#: Columns that must be filled once a feed is staged.
FILLED_IN_STAGING = (
    "budget_amount_php", "forecast_amount_php", "debit_amount", "credit_amount", "net_amount", "cf_category", "entry_source", "_loaded_at",
)
ACCOUNT_TYPES = ("Revenue", "COGS", "OpEx", "Finance Cost", "Tax")
BANK_ACCOUNT_TYPES = ("OPERATING", "PAYROLL", "TAX_PAYMENT")
SOURCE_VALUE_RULES = [
    *ACCEPTED_VALUE_RULES,
    *(accepted(staged, r.column, *r.values) for staged, feed in FEED_OF_STAGING.items() for r in ACCEPTED_VALUE_RULES if r.table == feed),
    *(accepted(table, "account_type", *ACCOUNT_TYPES) for table in ("gl_lines", "stg_budget")),
    *(accepted(table, "account_type", *BANK_ACCOUNT_TYPES) for table in ("bank_txns", "stg_bank_statements")),
    *(accepted(table, "fiscal_year", 2024, 2025, 2026) for table in ("budget_lines", "stg_budget")),
    accepted("stg_gl_actuals", "entry_source", "ERP", "EXCEL_UPLOAD"),
    accepted("stg_manual_adjustments", "approved_by", "CFO", "Controller", "Finance Manager", "VP Finance"),
    accepted("period_locks", "period_status", "OPEN", "CLOSED"),
    between("stg_budget", "budget_amount_php", 0, 500_000_000),
    between("stg_forecast", "forecast_amount_php", 0, 500_000_000),
]


def source_rules(columns_of: Callable[[str], list[str]]) -> list[Rule]:
    """Every rule for feeds, the lock table and staging tables: filled columns, unique ids and known values."""
    rules = list(SOURCE_VALUE_RULES)
    for table in SOURCES:
        columns = columns_of(table)
        filled = (*FILLED, *(FILLED_IN_STAGING if table.startswith("stg_") else ()))
        rules += not_null(table, *(c for c in filled if c in columns and (table, c) not in MAY_BE_EMPTY))
        rules += [unique(table, c) for c in IDS if c in columns and table != "gl_lines"]
    return rules


def _result_rows(rows: list[tuple[Rule, Column]], source: DataFrame) -> DataFrame:
    """One aggregation computing every rule's count, reshaped to one row per rule."""
    counts = source.agg(*[expr.alias(f"_r{i}") for i, (_, expr) in enumerate(rows)])
    entries = F.array(
        *[
            F.struct(
                F.lit(rule.kind).alias("rule_type"),
                F.lit(rule.table).alias("table_name"),
                F.lit(rule.column).alias("column_name"),
                F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("bigint").alias("failures"),
            )
            for i, (rule, _) in enumerate(rows)
        ]
    )
    return counts.select(F.explode(entries).alias("_e")).select("_e.*")


def evaluate(rules: Sequence[Rule], tables: Mapping[str, DataFrame] | Callable[[str], DataFrame]) -> DataFrame:
    """Failure counts for ``rules``, one row per rule (rule_type, table, column, failures)."""
    get = tables if callable(tables) else tables.__getitem__
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    parts: list[DataFrame] = []
    for table, table_rules in by_table.items():
        df = get(table)
        row_rules = [r for r in table_rules if r.kind != "unique"]
        if row_rules:
            parts.append(_result_rows([(r, F.count_if(r.failure())) for r in row_rules], df))
        for r in table_rules:
            if r.kind == "unique":
                repeated = df.filter(F.col(r.column).isNotNull()).groupBy(r.column).count().filter("count > 1")
                parts.append(_result_rows([(r, F.count(F.lit(1)))], repeated))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def without_rule_type(report: DataFrame) -> DataFrame:
    return report.select("table_name", "column_name", "failures")


def quality_report(rule_results: DataFrame, late_postings: DataFrame) -> DataFrame:
    """All rule results plus the late-posting control as one more rule."""
    late = late_postings.agg(F.coalesce(F.sum("late_postings"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit("late_postings").alias("rule_type"),
        F.lit("fct_gl_actuals").alias("table_name"),
        F.lit("_loaded_at").alias("column_name"),
        "failures",
    )
    return rule_results.select(*REPORT_COLUMNS).unionByName(late)


class DataQualityError(RuntimeError):
    """Raised when a written quality report holds failing rules."""
