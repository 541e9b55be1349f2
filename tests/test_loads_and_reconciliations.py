"""CSV lines, currency rounding, merges and stored tables by hand-worked cases; all values are made up."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from finplan.functions.money import convert
from finplan.operators import incremental as I
from finplan.operators import reconciliation as RC
from finplan.plans import bronze, core, jobs
from finplan.plans.incremental import merge_changes
from finplan.plans.periods import PeriodTable
from finplan.plans.star import Star
from finplan.plans.storage import VersionedTable
from finplan.sources import csv_feeds
from finplan.sources.schemas import feed_schema
from tests.compare import  rows_of_spark


def write_feed(path, feed, rows, header=None):
    names = [f.name for f in feed_schema(feed).fields]
    lines = [header or ",".join(names), *(",".join(row.get(n, "") for n in names) if isinstance(row, dict) else row for row in rows)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_csv_lines_load_or_are_rejected(spark, tmp_path):
    names = [f.name for f in feed_schema("gl_adjustments").fields]
    good = {"adjustment_id": "a", "posting_date": "2025-06-07", "amount": "1.50"}
    rows = [
        {**good, "notes": '"' + 'x, ""y"" ' * 20000 + '"'},  # a long quoted field
        ",".join(names),  # a header again
        *({**good, "posting_date": d} for d in ("2025", "2025-06", "2025-06-07 junk", "2025-02-30")),
        "too,short",
        good,
    ]
    path = write_feed(tmp_path / "f.csv", "gl_adjustments", rows, header=",".join(["renamed", *names[1:]]))
    loaded, rejects = csv_feeds.split_bad_rows(spark, path, "gl_adjustments")
    assert sorted(len(r.notes or "") for r in loaded.collect()) == [0, len('x, "y" ' * 20000)]
    found = sorted((r.line_number, r.reason) for r in rejects.collect())
    assert found == [(2, "bad_value"), (3, "bad_value"), (4, "bad_value"), (5, "bad_value"), (6, "bad_value"), (7, "field_count")]


def test_a_missing_feed_leaves_an_empty_table(spark, tmp_path):
    write_feed(tmp_path / "gl_adjustments.csv", "gl_adjustments", [{"adjustment_id": "a"}])
    report = bronze.load_bronze(spark, str(tmp_path), str(tmp_path / "bronze"), datetime(2025, 1, 1))
    assert {r.feed: r.rows_loaded for r in report.collect()}["gl_adjustments"] == 1
    assert bronze.read_bronze(spark, str(tmp_path / "bronze"), "roster").count() == 0


def test_conversion_rounds_once(spark):
    row = spark.sql("select 292.45BD as a, 56.123457BD as r").select(convert(F.col("a"), F.col("r"), F.lit(-1)).alias("x")).first()
    assert row.x == D("-16413.30")


def test_rows_that_swap_a_null_are_different(spark):
    rows = spark.createDataFrame([("k", "x", None, 1), ("k", None, "x", 1), ("j", "x", None, 2)], "id string, a string, b string, _loaded_at int")
    assert [r[0] for r in I.conflicting_batches(rows, "id").collect()] == [1]


def test_a_replayed_merge_sets_rows_aside_once(spark, tmp_path):
    rows = spark.createDataFrame(
        [(None, 2025, 1, datetime(2025, 1, 1)), ("a", 2025, 1, datetime(2025, 1, 1))],
        "id string, fiscal_year int, fiscal_month int, _loaded_at timestamp_ntz",
    )
    table = PeriodTable(spark, str(tmp_path / "t"), "id")
    for _ in range(2):
        merge_changes(table, rows, "id", lambda r: r, str(tmp_path / "rejects"), datetime(2025, 1, 1))
    assert spark.read.parquet(str(tmp_path / "rejects" / "unkeyed")).count() == 1
    assert table.read().count() == 1


def test_partitioned_tables_keep_their_column_order(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 2).alias("part"), "id", F.lit("x").alias("last")).repartition(20)
    read = VersionedTable(spark, str(tmp_path / "t"), ["part"]).commit(rows)
    assert read.columns == ["part", "id", "last"] and read.count() == 1000
    assert len(read.inputFiles()) <= 4
    assert VersionedTable(spark, str(tmp_path / "t")).read().columns == ["part", "id", "last"]


def test_a_closed_period_stays_closed(spark, tiny, tmp_path):
    keep = jobs.RunParameters(target=str(tmp_path))
    jobs.close_period(spark, tiny, keep)
    later = jobs.seed_period_locks(spark, tiny, keep)
    assert later.where("fiscal_year = 2026 and fiscal_month = 4").first().period_status == "CLOSED"


LEDGER = "subsidiary string, gl_account string, posting_date date, debit_amount decimal(18,2), credit_amount decimal(18,2), reporting_rate decimal(10,6)"


def test_trial_balance(spark):
    one, rate = D("1"), D("56.123457")
    rows = [
        ("A", "1", date(2025, 11, 5), D("292.45"), None, rate),
        ("A", "1", date(2026, 1, 5), None, D("10.00"), one),
        ("A", "9", date(2025, 12, 5), D("5.00"), D("1.00"), one),
        (None, None, date(2026, 12, 1), D("7.00"), D("0.00"), one),
        ("A", "1", date(2027, 1, 1), D("99.00"), None, one),
    ]
    accounts = spark.createDataFrame([("1", "BS"), ("9", "IS")], "gl_account_code string, financial_statement string")
    found = {(r[0], r[1], r[2], r[3]): tuple(r)[4:] for r in RC.trial_balance(spark.createDataFrame(rows, LEDGER), accounts, 2025, 2026).collect()}
    assert len(found) == 14 + 13 + 1
    assert found["A", "1", 2025, 11] == (0, D("16413.30"), 0, D("16413.30"))
    assert found["A", "1", 2026, 1] == (D("16413.30"), 0, 10, D("16403.30"))
    assert found["A", "9", 2025, 12] == (0, 5, 1, 4) and found["A", "9", 2026, 1] == (0, 0, 0, 0)
    assert found[None, None, 2026, 12] == (0, 7, 0, 7)


def test_budget_phasing(spark):
    schema = "fiscal_year int, fiscal_month int, gl_account string, cost_center string, subsidiary string, version string, budget_amount_php decimal(18,2)"
    cell = lambda month, amount, account="r": (2025, month, account, "c", None, "v", D(amount))
    rows = [cell(1, "100.05"), cell(1, "100.05"), cell(1, "200.00"), cell(12, "130.07"), cell(3, "111.00"), cell(None, "1.00"), cell(2, "5.00", "x")]
    accounts = spark.createDataFrame([("r", "Revenue")], "gl_account_code string, account_type string")
    found = sorted(((r.fiscal_month or 0, r.expected_php, r.status) for r in RC.budget_phasing(spark.createDataFrame(rows, schema), accounts).collect()), key=str)
    expected = [(0, None, "NO_BASE"), (1, D("100.05"), "DEPARTS"), (1, D("100.05"), "ON_RULE"), (12, D("130.07"), "ON_RULE"), (2, None, "NO_BASE"), (3, D("110.06"), "DEPARTS")]
    assert found == sorted(expected, key=str)


def test_cash_to_ledger(spark):
    at = datetime(2025, 1, 1)
    bank = spark.createDataFrame(
        [("a", date(2025, 3, 1), "S", D("5.00"), at), ("a", date(2025, 3, 1), "S", D("6.00"), datetime(2025, 1, 2)), ("b", date(2025, 4, 1), None, None, at)],
        "bank_ref string, txn_date date, subsidiary string, net_amount decimal(18,2), _loaded_at timestamp_ntz",
    )
    ledger = spark.createDataFrame(
        [("1001", date(2025, 3, 9), "S", D("4.00")), ("1002", date(2025, 3, 9), "S", D("9.00")), ("1001", date(2025, 4, 9), None, D("2.00"))],
        "gl_account string, posting_date date, subsidiary string, net_amount_php decimal(18,2)",
    )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in RC.cash_to_ledger(bank, ledger).collect()}
    assert found == {(2025, 3, "S"): (6, 4, 2), (2025, 4, None): (0, 2, -2)}


@pytest.mark.parametrize("job", ["trial_balance", "budget_phasing_check", "cash_to_ledger_reconciliation"])
def test_reconciliation_jobs_run_on_odd_tables(spark, odd, job):
    assert getattr(jobs, job)(spark, odd).count() > 0


def test_published_views_follow_the_stored_tables(spark, tiny, tmp_path):
    roster = spark.read.parquet(f"{tiny}/roster.parquet")
    roster.write.parquet(str(tmp_path / "roster"))
    published = core.publish_report_views(Star(spark, tiny, paths={"roster": str(tmp_path / "roster")}))
    before = {r.view_name: r.rows for r in published.collect()}["stg_employee_roster"]
    roster.write.mode("append").parquet(str(tmp_path / "roster"))
    assert spark.sql("select count(*) from stg_employee_roster").first()[0] == 2 * before


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_each_published_view_equals_its_job(spark, tables, request):
    star = Star(spark, request.getfixturevalue(tables), as_of=date(2027, 1, 1))
    core.publish_report_views(star)
    for name in core.STAGING + core.REPORTS:
        view, job = spark.table(name), getattr(star, name)
        assert view.dtypes == job.dtypes, name
        assert rows_of_spark(view) == rows_of_spark(job), name


def test_the_reconciliation_reads_the_ledger_twice_at_most(spark, tiny):
    plan = jobs.reconcile_report_totals(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert sum("gl_lines" in line and "ReadSchema" in line for line in plan.splitlines()) == 2


EVOLVED = """
WITH fact AS ({fact}), runs AS (
    SELECT * REPLACE (CASE WHEN _loaded_at >= '2026-01-01' THEN entry_source END AS entry_source) FROM fact WHERE journal_id IS NOT NULL
)
SELECT * EXCLUDE (scenario_key) REPLACE (CAST(fiscal_year AS BIGINT) AS fiscal_year, CAST(fiscal_month AS BIGINT) AS fiscal_month) FROM runs
QUALIFY row_number() OVER (PARTITION BY journal_id ORDER BY _loaded_at DESC, {ties}) = 1
"""
