"""Facts and reports on small hand-built tables with odd rows."""

from datetime import date, datetime
from decimal import Decimal as D
from types import SimpleNamespace

from pyspark.sql import functions as F

from finplan.operators import close as C
from finplan.operators import facts as X
from finplan.operators import reports as R
from finplan.operators import staging as S
from finplan.operators.dimensions import build_dimensions
from finplan.sources.schemas import bronze_schema
from tests import builders as B

T = datetime(2025, 2, 1, 2, 0)


def _dims(spark):
    return build_dimensions(spark, B.accounts(spark), B.cost_centers(spark), B.locks(spark))


def _ledger(spark):
    return B.gl_lines(spark, [
        ("J1", date(2025, 1, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("100.00"), "PHP", T),
        ("J2", date(2025, 1, 11), "4001", "CC-A", "SUB_A", D("0.00"), D("10.00"), "USD", T),
        ("J3", date(2025, 1, 12), "5001", "CC-A", "SUB_A", D("1.00"), D("0.00"), "php", T),
        ("J4", date(2025, 1, 13), "5001", "cc-a", "SUB_A", D("2.00"), D("0.00"), None, T),
        ("J5", date(2025, 2, 13), "5001", "CC-A", "SUB_A", D("3.00"), D("0.00"), "EUR", T),
        ("J6", date(2024, 12, 31), "4009", "CC-A", "SUB_A", D("0.00"), D("4.00"), "PHP", T),
        ("J7", date(2025, 1, 14), "5001", "CC-A", "SUB_A", D("5.00"), None, "PHP", T),
        (None, date(2025, 1, 14), "5001", "CC-A", "SUB_A", D("6.00"), D("0.00"), "PHP", T),
    ])


def _fact(spark, strict=False):
    stg = S.stg_gl_actuals(_ledger(spark), B.no_adjustments(spark))
    dims = _dims(spark)
    if strict:
        return X.to_reporting_currency(stg, dims, B.fx_rates(spark), strict=True)
    return X.fct_gl_actuals(stg, dims, B.fx_rates(spark))


def test_actuals_fact_conversion_and_sign(spark):
    got = {r["journal_id"]: r for r in _fact(spark).collect()}
    assert None not in got
    assert got["J1"]["net_amount_php"] == D("100.00")
    assert got["J2"]["net_amount_php"] == D("560.00")
    assert got["J3"]["net_amount_php"] == D("56.00")
    assert got["J4"]["net_amount_php"] == D("112.00")
    assert got["J4"]["cost_center_key"] is None
    assert got["J5"]["net_amount_php"] == D("3.00")
    assert got["J6"]["account_key"] is None and got["J6"]["fiscal_year"] is None
    assert got["J6"]["net_amount_php"] == D("-4.00")
    assert got["J7"]["net_amount"] is None and got["J7"]["net_amount_php"] is None


def test_strict_conversion_leaves_unknown_currencies_null(spark):
    got = {r["journal_id"]: r["net_amount_php"] for r in _fact(spark, strict=True).collect()}
    assert got["J1"] == D("100.00")
    assert got["J2"] == D("560.00")
    assert got["J3"] is None and got["J4"] is None and got["J5"] is None


def test_variance_keeps_null_key_cells_per_source(spark):
    dims = _dims(spark)
    fact = _fact(spark)
    budget_raw = spark.createDataFrame(
        [(2025, 1, "2025-01", "4001", None, "Revenue", None, "CC-A", "SUB_A", D("50.00"), "PHP", "ANNUAL_PLAN", "v1.0", None, None, "BUDGET_UPLOAD", T),
         (2025, 1, "2025-01", "5001", None, "COGS", None, "cc-a", "SUB_A", D("7.00"), "PHP", "ANNUAL_PLAN", "v1.0", None, None, "BUDGET_UPLOAD", T)],
        bronze_schema("budget_lines"),
    )
    budget = X.fct_budget(S.stg_budget(budget_raw), dims)
    forecast = X.fct_forecast(S.stg_forecast(spark.createDataFrame([], bronze_schema("forecast_lines"))), dims)
    rows = R.rpt_variance_analysis(fact, budget, forecast, dims).collect()
    null_cc = [r for r in rows if r["cost_center_code"] is None and r["fiscal_month"] == 1 and r["gl_account_code"] == "5001"]
    assert sorted((r["actual_php"], r["budget_php"]) for r in null_cc) == [(D("0.00"), D("7.00")), (D("112.00"), D("0.00"))]
    revenue = [r for r in rows if r["gl_account_code"] == "4001" and r["fiscal_month"] == 1]
    assert len(revenue) == 1
    assert revenue[0]["actual_php"] == D("660.00") and revenue[0]["budget_php"] == D("50.00")
    assert revenue[0]["variance_pct_vs_budget"] == D("1220.00")


def test_dashboard_status_flags(spark):
    schema = "fiscal_year int, fiscal_month int, pnl_line string, actual_php decimal(18,2), budget_php decimal(18,2), forecast_php decimal(18,2), variance_vs_budget_php decimal(18,2)"
    cash_schema = "fiscal_year int, fiscal_month int, cf_category string, net_cash_php decimal(18,2)"

    def run(variance_rows, cash_rows):
        v = spark.createDataFrame(variance_rows, schema)
        c = spark.createDataFrame(cash_rows, cash_schema)
        return R.rpt_executive_dashboard(v, c, (2025, 1)).collect()

    exact = run([(2025, 1, "Net Revenue", D("95.00"), D("100.00"), D("0.00"), D("-5.00"))], [])
    assert exact[0]["budget_status"] == "WITHIN-5%" and exact[0]["variance_pct_vs_budget"] == D("-5.00")
    within = run([(2025, 1, "Net Revenue", D("100.00"), D("100.00"), D("0.00"), D("-4.00")),
                  (2025, 1, "COGS", D("100.00"), D("0.00"), D("0.00"), D("0.00"))], [])
    assert within[0]["budget_status"] == "WITHIN-5%"
    assert within[0]["profitability_status"] == "BREAK-EVEN"
    assert within[0]["operating_cf"] is None and within[0]["operating_cf_status"] == "NEGATIVE"
    zero_budget = run([(2025, 1, "Net Revenue", D("0.00"), D("0.00"), D("0.00"), D("-1.00"))],
                      [(2025, 1, "Operating", D("5.00")), (2025, 1, "operating", D("7.00"))])
    assert zero_budget[0]["budget_status"] == "OVER-BUDGET"
    assert zero_budget[0]["gross_margin_pct"] is None
    assert zero_budget[0]["operating_cf"] == D("5.00") and zero_budget[0]["net_cash_movement"] == D("12.00")
    assert run([(2025, 2, "Net Revenue", D("1.00"), D("1.00"), D("1.00"), D("0.00"))], []) == []


def test_latest_closed_period_compares_pairs(spark):
    locks = B.locks(spark, [(2025, 12, "CLOSED", date(2026, 1, 8), "x"), (2026, 1, "CLOSED", date(2026, 2, 8), "x"),
                            (2026, 12, "OPEN", None, None)])
    row = C.latest_closed_period(locks).collect()
    assert [(r[0], r[1]) for r in row] == [(2026, 1)]
    assert C.latest_closed_period(B.locks(spark, [(2026, 1, "OPEN", None, None)])).collect() == []


def test_late_postings_cutoff_is_midnight_of_close_date(spark):
    fact = spark.createDataFrame(
        [(2025, 1, datetime(2025, 2, 8, 0, 0, 0)), (2025, 1, datetime(2025, 2, 8, 0, 0, 1)),
         (2025, 1, datetime(2025, 2, 8, 0, 0, 1)), (2025, 2, datetime(2025, 9, 1)), (None, None, datetime(2030, 1, 1))],
        "fiscal_year int, fiscal_month int, _loaded_at timestamp_ntz",
    )
    got = [tuple(r) for r in C.late_postings(fact, B.locks(spark)).collect()]
    assert got == [(2025, 1, 2)]


def test_close_period_rejects_bad_month_and_overwrites(spark):
    import pytest

    locks = B.locks(spark)
    with pytest.raises(ValueError):
        C.close_period(spark, locks, 2025, 13, date(2025, 3, 1))
    name = "Ma. Concepción D'Angelo \"QA\""
    once = C.close_period(spark, locks, 2025, 2, date(2025, 3, 8), name)
    twice = C.close_period(spark, once, 2025, 2, date(2025, 3, 9), "Other")
    rows = {(r[0], r[1]): r for r in once.collect()}
    assert rows[(2025, 2)]["closed_by"] == name and rows[(2025, 2)]["period_status"] == "CLOSED"
    again = {(r[0], r[1]): r for r in twice.collect()}
    assert len(again) == 2 and again[(2025, 2)]["closed_date"] == date(2025, 3, 9)


def test_seed_period_locks_is_idempotent(spark):
    locks = B.locks(spark)
    once = C.seed_period_locks(spark, locks, [2025])
    twice = C.seed_period_locks(spark, once, [2025])
    assert once.count() == 12 and twice.count() == 12
    kept = {(r[0], r[1]): r[2] for r in once.collect()}
    assert kept[(2025, 1)] == "CLOSED" and kept[(2025, 7)] == "OPEN"


def test_subsidiary_dimension_takes_smallest_cost_center(spark):
    dims = _dims(spark)
    rows = {r["subsidiary_code"]: r for r in dims.subsidiary.collect()}
    assert rows["SUB_A"]["subsidiary_name"] == "Alpha Holdings Inc."
    assert dims.cost_center.filter(F.col("is_shared_service")).count() == 1


def test_variance_can_count_one_named_forecast_version(spark):
    from finplan.plans import jobs
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    s = jobs.star(spark, root)
    rf2 = s.variance("RF2").agg(F.sum("forecast_php")).first()[0]
    want = s.fct_forecast.filter(F.col("version") == "RF2").agg(F.sum("forecast_amount_php")).first()[0]
    assert rf2 == want


def test_subsidiary_names_do_not_depend_on_row_order(spark):
    from finplan.operators.dimensions import dim_subsidiary

    hierarchy = B.cost_centers(spark)
    shuffled = spark.createDataFrame(list(reversed(hierarchy.collect())), hierarchy.schema).repartition(3)
    assert sorted(dim_subsidiary(hierarchy).collect()) == sorted(dim_subsidiary(shuffled).collect())


def test_cash_flow_of_nothing_but_null_amounts_is_null(spark):
    cash = spark.createDataFrame(
        [(2025, 1, "k", "Operating", None), (2025, 2, "k", "Operating", None), (2025, 2, "k", "Capex", D("3.00"))],
        "fiscal_year int, fiscal_month int, subsidiary_key string, cf_category string, net_cash_php decimal(18,2)",
    )
    dims = SimpleNamespace(subsidiary=spark.createDataFrame([("k", "S")], "subsidiary_key string, subsidiary_code string"))
    rows = {r.fiscal_month: tuple(r)[3:] for r in R.rpt_cash_flow_statement(cash, dims).collect()}
    assert rows == {1: (None, D("0.00"), D("0.00"), None), 2: (D("0.00"), D("0.00"), D("0.00"), D("3.00"))}
