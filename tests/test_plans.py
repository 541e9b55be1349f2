"""Physical plans stay JVM-side and never pair rows without a key."""

import pytest

from finplan.plans import jobs

READ_ONLY_JOBS = [
    "stg_gl_actuals", "stg_budget", "stg_forecast", "stg_bank_statements", "stg_manual_adjustments",
    "stg_employee_roster", "stg_ap_ar", "stg_intercompany", "dim_date", "dim_account", "dim_cost_center",
    "dim_subsidiary", "dim_scenario", "dim_employee", "fct_gl_actuals", "fct_budget", "fct_forecast",
    "fct_cash_flow", "fct_ap_ar", "fct_intercompany", "to_reporting_currency", "strict_fx_conversion",
    "rpt_variance_analysis", "variance_latest_forecast", "rpt_pnl_summary", "rpt_cost_center_variance",
    "rpt_cash_flow_statement", "rpt_forecast_accuracy", "rpt_subsidiary_consolidation", "rpt_executive_dashboard",
    "executive_dashboard_for_period", "latest_closed_period", "late_postings", "gross_profit_alerts",
    "missing_fx_rates", "unmapped_postings", "pnl_year_to_date", "reconcile_report_totals",
    "classify_bank_transactions", "bank_running_balance", "daily_cash_position", "ap_ar_ageing",
    "average_days_outstanding", "approx_distinct_counterparties", "approx_days_outstanding_quantiles",
    "headcount_by_cost_center", "personnel_cost_variance", "phase_budget", "check_not_null", "check_unique",
    "check_accepted_values", "check_between", "stamp_load", "incremental_rows", "sync_columns",
    "budget_utilization_ytd", "intercompany_by_pair", "forecast_bias", "fiscal_calendar", "star_schema_checks", "report_checks", "late_posting_impact",
    "intercompany_reconciliation", "full_year_outlook", "scenario_comparison", "shared_service_allocation",
    "liquidity_forecast", "baseline_pnl_forecast", "payment_date_forecast",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "InPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_or_keyless_joins(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_dashboard_period_filter_reaches_the_ledger_scan(spark, tiny):
    plan = _plan(jobs.executive_dashboard_for_period(spark, tiny))
    assert "PushedFilters: [IsNotNull(posting_date), GreaterThanOrEqual(posting_date,2026-01-01)" in plan


def test_ledger_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(jobs.rpt_variance_analysis(spark, tiny))
    ledger_scans = [line for line in plan.splitlines() if "gl_lines" in line and "ReadSchema" in line]
    assert ledger_scans
    for line in ledger_scans:
        assert "description" not in line and "approved_by" not in line


@pytest.mark.parametrize("name", ["rpt_variance_analysis", "rpt_pnl_summary", "rpt_forecast_accuracy"])
def test_ledger_lines_are_summed_before_dimensions_are_joined(spark, tiny, name):
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    ledger = next(i for i, line in enumerate(plan) if "journal_id" in line and "Relation" in line)
    above, own = [], depth(plan[ledger])
    for line in reversed(plan[:ledger]):  # the operators that the ledger's lines pass, from the scan up
        if depth(line) < own:
            own = depth(line)
            above.append(line.lstrip(" :+-").split(" ")[0])
    assert "Join" in above and above[: above.index("Aggregate")].count("Join") <= 1  # the month's rate
