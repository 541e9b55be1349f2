"""Invariants that hold for any input: row counts, reconciliation, agreement between reports."""

import pytest
from pyspark.sql import functions as F

from finplan.plans import jobs

PAIRS = [
    ("stg_gl_actuals", "fct_gl_actuals"),
    ("stg_budget", "fct_budget"),
    ("stg_forecast", "fct_forecast"),
    ("stg_bank_statements", "fct_cash_flow"),
    ("stg_ap_ar", "fct_ap_ar"),
    ("stg_intercompany", "fct_intercompany"),
    ("stg_employee_roster", "dim_employee"),
]


@pytest.mark.parametrize("root_name", ["tiny", "odd"])
@pytest.mark.parametrize("staged,fact", PAIRS)
def test_facts_keep_staging_row_counts(spark, request, root_name, staged, fact):
    root = request.getfixturevalue(root_name)
    assert getattr(jobs, staged)(spark, root).count() == getattr(jobs, fact)(spark, root).count()


@pytest.mark.parametrize("root_name", ["tiny", "odd"])
def test_variance_report_reconciles_with_facts(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    diffs = jobs.reconcile_report_totals(spark, root).filter(F.col("difference") != 0).count()
    assert diffs == 0


@pytest.mark.parametrize("root_name", ["tiny", "odd"])
def test_pnl_summary_and_dashboard_agree_on_net_income(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    dash = jobs.executive_dashboard_for_period(spark, root).collect()
    year, month = jobs.RUN.dashboard_period
    pnl = jobs.rpt_pnl_summary(spark, root).filter((F.col("fiscal_year") == year) & (F.col("fiscal_month") == month))
    total = pnl.agg(F.sum("net_income"), F.sum("revenue")).first()
    assert len(dash) == 1
    assert dash[0]["net_income"] == total[0]
    assert dash[0]["total_revenue"] == total[1]


def test_latest_forecast_changes_only_the_forecast_side(spark, tiny):
    all_versions = jobs.rpt_variance_analysis(spark, tiny)
    latest = jobs.variance_latest_forecast(spark, tiny)
    assert all_versions.count() == latest.count()
    a = all_versions.agg(F.sum("actual_php"), F.sum("budget_php")).first()
    b = latest.agg(F.sum("actual_php"), F.sum("budget_php")).first()
    assert tuple(a) == tuple(b)
