"""A hand-worked month through all seven reports and the late-posting control.

Every row here is made up for the test: one subsidiary's January with a USD
sale, a late reversal, a plan, two reforecasts, bank lines (one for the group
treasury) and intercompany charges (one to itself, one dated before the spine).
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from finplan.plans import jobs
from finplan.sources.schemas import LOOKUP_COLUMNS, PERIOD_LOCK_COLUMNS, bronze_schema

DAY = date(2025, 1, 15)
LOADED = datetime(2025, 2, 1)
LATE = datetime(2025, 2, 10)


def _ledger_row(jid, account, debit, credit, currency="PHP"):
    return (jid, 1, "ACTUAL", DAY, 2025, 1, "2025-01", account, None, None, None, "CC-MKTG", "SUB_B",
            D(debit), D(credit), D(debit) - D(credit), currency, None, None, "made-up", None, None, "ERP", LOADED)


@pytest.fixture(scope="module")
def month(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def table(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    table("accounts", LOOKUP_COLUMNS["accounts"], [
        ("4001", "Store Sales", "Revenue", "Net Revenue", "IS", "Credit", 1, True),
        ("5001", "Cost of Goods", "COGS", "COGS", "IS", "Debit", 2, True),
        ("6002", "Rent", "OpEx", "Occupancy", "IS", "Debit", 3, True),
        ("6003", "Advertising", "OpEx", "Marketing", "IS", "Debit", 4, True),
        ("6004", "Depreciation", "OpEx", "D&A", "IS", "Debit", 5, True),
        ("7001", "Interest", "Finance Cost", "Finance Costs", "IS", "Debit", 6, True),
        ("8001", "Income Tax", "Tax", "Tax", "IS", "Debit", 7, True),
    ])
    table("cost_centers", LOOKUP_COLUMNS["cost_centers"], [
        ("CC-MKTG", "Marketing", "Marketing", "Commercial", "SUB_B", "Sub B Inc.", "PHP", True, "Retail"),
        ("CC-A1", "Ops A", "Operations", "Operations", "SUB_A", "Sub A Inc.", "PHP", True, "Retail"),
        ("CC-C1", "Ops C", "Operations", "Operations", "SUB_C", "Sub C Inc.", "PHP", True, "Retail"),
    ])
    table("fx_rates", LOOKUP_COLUMNS["fx_rates"], [(2025, 1, "2025-01", "USD", "PHP", D("58.390600"), "BANK")])
    table("period_locks", PERIOD_LOCK_COLUMNS, [
        (2025, 1, "CLOSED", date(2025, 2, 5), "Controller"), (2025, 2, "OPEN", None, None)])
    table("gl_lines", bronze_schema("gl_lines"), [
        _ledger_row("J1", "4001", "0", "1000"), _ledger_row("J2", "4001", "0", "10", "USD"),
        _ledger_row("J3", "5001", "400", "0"), _ledger_row("J4", "6004", "100", "0"),
        _ledger_row("J5", "7001", "30", "0"), _ledger_row("J6", "8001", "20", "0"),
    ])
    table("gl_adjustments", bronze_schema("gl_adjustments"), [
        ("ADJ-1", DAY, 2025, 1, "5001", "CC-MKTG", "SUB_B", D("-50.00"), "REVERSAL", "made-up", None, None,
         None, None, None, "EXCEL_UPLOAD", LATE)])
    table("budget_lines", bronze_schema("budget_lines"), [
        (2025, 1, "2025-01", a, None, None, None, "CC-MKTG", "SUB_B", D(v), "PHP", "ANNUAL_PLAN", "v1.0", None, None,
         "BUDGET_UPLOAD", LOADED)
        for a, v in (("4001", "1500"), ("5001", "300"), ("6003", "200"))])
    table("forecast_lines", bronze_schema("forecast_lines"), [
        (2025, 1, "2025-01", a, "CC-MKTG", "SUB_B", D(v), "PHP", "ROLLING_FORECAST", ver, None, None,
         "FORECAST_UPLOAD", LOADED)
        for a, ver, v in (("4001", "RF1", "1400"), ("4001", "RF2", "1600"), ("6003", "RF1", "180"), ("6002", "RF1", "0"))])
    table("bank_txns", bronze_schema("bank_txns"), [
        (ref, DAY, 2025, 1, acct, sub, "Bank", "OPERATING", None, None, D(debit), D(credit), D(credit) - D(debit),
         None, "PHP", cat, "BANK_FEED", LOADED)
        for ref, acct, sub, cat, debit, credit in (
            ("B1", "1", "SUB_B", "Operating", "0", "700"), ("B2", "1", "SUB_B", "Investing", "200", "0"),
            ("B3", "9", "GROUP", "Financing", "50", "0"))])
    table("ic_postings", bronze_schema("ic_postings"), [
        ("IC-1", DAY, 2025, 1, "SUB_A", "SUB_B", "MGMT_FEE", D("100.00"), None, "ERP", LOADED),
        ("IC-2", DAY, 2025, 1, "SUB_B", "SUB_B", "MGMT_FEE", D("999.00"), None, "ERP", LOADED),
        ("IC-3", date(2024, 6, 1), 2024, 6, "SUB_A", "SUB_C", "MGMT_FEE", D("77.00"), None, "ERP", LOADED)])
    table("invoices", bronze_schema("invoices"), [])
    table("roster", bronze_schema("roster"), [])
    return root


def test_variance_report(spark, month):
    rows = {r["gl_account_code"]: r for r in jobs.rpt_variance_analysis(spark, month).collect()}
    want = {
        "4001": ("1583.91", "1500.00", "3000.00", "83.91", "-1416.09", "5.59"),
        "5001": ("350.00", "300.00", "0.00", "50.00", "350.00", "16.67"),
        "6002": ("0.00", "0.00", "0.00", "0.00", "0.00", None),
        "6003": ("0.00", "200.00", "180.00", "-200.00", "-180.00", "-100.00"),
        "6004": ("100.00", "0.00", "0.00", "100.00", "100.00", None),
        "7001": ("30.00", "0.00", "0.00", "30.00", "30.00", None),
        "8001": ("20.00", "0.00", "0.00", "20.00", "20.00", None),
    }
    assert set(rows) == set(want)
    cols = ("actual_php", "budget_php", "forecast_php", "variance_vs_budget_php", "variance_vs_forecast_php",
            "variance_pct_vs_budget")
    for code, values in want.items():
        assert tuple(rows[code][c] for c in cols) == tuple(None if v is None else D(v) for v in values), code


def test_pnl_cost_center_cash_and_consolidation(spark, month):
    pnl = jobs.rpt_pnl_summary(spark, month).collect()
    assert len(pnl) == 1
    p = pnl[0]
    assert (p["revenue"], p["cogs"], p["gross_profit"], p["opex"], p["ebitda"], p["finance_cost"], p["tax_expense"],
            p["net_income"]) == tuple(D(v) for v in ("1583.91", "350.00", "1233.91", "100.00", "1133.91", "30.00",
                                                       "20.00", "1083.91"))
    cc = jobs.rpt_cost_center_variance(spark, month).collect()
    assert [(r["actual_php"], r["budget_php"], r["variance_vs_budget_php"], r["variance_pct_vs_budget"]) for r in cc] == [
        (D("2083.91"), D("2000.00"), D("83.91"), D("4.20"))]
    cash = jobs.rpt_cash_flow_statement(spark, month).collect()
    assert [(r["subsidiary_code"], r["operating_cf"], r["investing_cf"], r["financing_cf"], r["net_cash_movement"])
            for r in cash] == [("SUB_B", D("700.00"), D("-200.00"), D("0.00"), D("500.00"))]
    cons = jobs.rpt_subsidiary_consolidation(spark, month).collect()
    assert [(r["intercompany_eliminations_php"], r["consolidated_revenue"], r["consolidated_net_income"]) for r in cons] == [
        (D("100.00"), D("1483.91"), D("1083.91"))]


def test_forecast_accuracy(spark, month):
    got = sorted((r["forecast_version"], r["forecast_php"], r["forecast_error_php"], r["abs_pct_error"])
                 for r in jobs.rpt_forecast_accuracy(spark, month).collect())
    assert got == sorted([
        ("RF1", D("1400.00"), D("183.91"), D("13.14")), ("RF2", D("1600.00"), D("-16.09"), D("1.01")),
        ("RF1", D("180.00"), D("-180.00"), D("100.00")), ("RF1", D("0.00"), D("0.00"), None)])


def test_dashboard_and_late_postings(spark, month):
    dash = jobs.rpt_executive_dashboard(spark, month).collect()
    assert len(dash) == 1
    d = dash[0]
    assert (d["fiscal_year"], d["fiscal_month"]) == (2025, 1)
    assert (d["gross_margin_pct"], d["ebitda_margin_pct"], d["net_margin_pct"]) == (D("77.90"), D("71.59"), D("68.43"))
    assert (d["personnel_costs"], d["total_budget"], d["total_forecast"], d["total_variance_vs_budget"],
            d["variance_pct_vs_budget"]) == (D("0.00"), D("2000.00"), D("3180.00"), D("83.91"), D("4.20"))
    assert (d["operating_cf"], d["investing_cf"], d["financing_cf"], d["net_cash_movement"]) == (
        D("700.00"), D("-200.00"), D("-50.00"), D("450.00"))
    assert (d["profitability_status"], d["operating_cf_status"], d["budget_status"]) == ("PROFITABLE", "POSITIVE", "ON-BUDGET")
    assert [tuple(r) for r in jobs.late_postings(spark, month).collect()] == [(2025, 1, 1)]


def test_latest_forecast_counts_only_the_last_version(spark, month):
    rows = {r["gl_account_code"]: r["forecast_php"] for r in jobs.variance_latest_forecast(spark, month).collect()}
    assert rows["4001"] == D("1600.00") and rows["6003"] == D("180.00")


def test_late_posting_impact(spark, month):
    got = [tuple(r) for r in jobs.late_posting_impact(spark, month).collect()]
    assert got == [(2025, 1, "COGS", 1, D("-50.00"))]
