"""Small hand-built tables for operator tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from finplan.sources.schemas import LOOKUP_COLUMNS, PERIOD_LOCK_COLUMNS, bronze_schema

D = Decimal
T0 = datetime(2025, 2, 1, 2, 0)


def rows(spark: SparkSession, schema, data) -> DataFrame:
    return spark.createDataFrame(data, schema)


def accounts(spark):
    return rows(spark, LOOKUP_COLUMNS["accounts"], [
        ("4001", "Store Sales", "Revenue", "Net Revenue", "IS", "Credit", 1, True),
        ("4009", "Old Sales", "Revenue", "Net Revenue", "IS", "Credit", 2, False),
        ("5001", "Cost of Goods", "COGS", "COGS", "IS", "Debit", 3, True),
        ("6001", "Salaries", "OpEx", "Personnel Costs", "IS", "Debit", 4, True),
        ("6004", "Depreciation", "OpEx", "D&A", "IS", "Debit", 5, True),
        ("7001", "Interest", "Finance Cost", "Finance Costs", "IS", "Debit", 6, True),
        ("8001", "Income Tax", "Tax", "Tax", "IS", "Debit", 7, True),
    ])


def cost_centers(spark):
    return rows(spark, LOOKUP_COLUMNS["cost_centers"], [
        ("CC-B", "Branch B", "Sales", "Commercial", "SUB_A", "Alpha Holding", "PHP", True, "Holding"),
        ("CC-A", "Branch A", "Sales", "Commercial", "SUB_A", "Alpha Holdings Inc.", "PHP", True, "Holding"),
        ("CC-SHARED-SVC", "Shared", "Shared Services", "Corporate", "SUB_B", "Beta Corp", "PHP", False, None),
    ])


def fx_rates(spark):
    return rows(spark, LOOKUP_COLUMNS["fx_rates"], [
        (2025, 1, "2025-01", "USD", "PHP", D("56.000000"), "BANK"),
    ])


def locks(spark, data=None):
    return rows(spark, PERIOD_LOCK_COLUMNS, data if data is not None else [
        (2025, 1, "CLOSED", date(2025, 2, 8), "Controller"),
        (2025, 2, "OPEN", None, None),
    ])


def gl_lines(spark, data):
    """Ledger rows from (journal_id, posting_date, gl_account, cost_center, subsidiary, debit, credit, currency, loaded_at)."""
    full = []
    for jid, pdate, acct, cc, sub, debit, credit, cur, loaded in data:
        y = pdate.year if pdate else None
        m = pdate.month if pdate else None
        net = (debit - credit) if debit is not None and credit is not None else None
        full.append((jid, 1, "ACTUAL", pdate, y, m, None, acct, None, "X", None, cc, sub, debit, credit, net,
                     cur, None, None, "made-up line", None, None, "ERP", loaded))
    return rows(spark, bronze_schema("gl_lines"), full)


def no_adjustments(spark):
    return rows(spark, bronze_schema("gl_adjustments"), [])
