"""Periods redone after changes, and payment dates learned from past payments."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from finplan.operators import incremental as I
from finplan.operators.receivables import payment_date_forecast
from finplan.plans import jobs, refresh
from finplan.plans.jobs import RunParameters
from finplan.plans.periods import PeriodTable
from finplan.plans.star import Star
from tests import builders as B

D = Decimal


def refreshed(spark, path, lines, runs=None):
    """All results after ``runs``, or those that ``lines`` call for, as {(run, year, month): figures}."""
    from finplan.operators.dimensions import build_dimensions
    from finplan.operators.staging import stg_gl_actuals

    dims = build_dimensions(spark, B.accounts(spark), B.cost_centers(spark), B.locks(spark))
    stored = refresh.stored_lines(stg_gl_actuals(lines, B.no_adjustments(spark)), dims, B.fx_rates(spark))
    ledger = PeriodTable(spark, f"{path}/ledger", refresh.KEY)
    due = stored.select(refresh.run_date(F.col("_loaded_at")).alias("run")).distinct().orderBy("run")
    for run in runs or [row["run"] for row in due.collect()]:
        refresh.refresh_periods(ledger, f"{path}/results", stored, run)
    rows = spark.read.parquet(f"{path}/results").collect()
    return ledger, {
        (r.run_date, r.fiscal_year, r.fiscal_month): (r.lines_added, r.lines_removed, r.lines_changed, r.revenue, r.net_income) for r in rows
    }


def test_only_changed_periods_are_redone(spark, tmp_path):
    def line(key, day, account, debit, credit, loaded):
        return (key, day, account, "CC-A", "SUB_A", D(debit), D(credit), "PHP", loaded)

    jan, feb, march = date(2025, 1, 5), date(2025, 2, 5), date(2025, 3, 5)
    first = [
        line("sale", jan, "4001", 0, 100, datetime(2025, 2, 9, 23, 59)),
        line("rent", jan, "6001", 30, 0, datetime(2025, 2, 1)),
        line("moved", jan, "6001", 5, 0, datetime(2025, 2, 1)),
        line("alone", march, "6001", 7, 0, datetime(2025, 2, 1)),
        line("none", date(2031, 1, 1), "6001", 1, 0, datetime(2025, 2, 1)),
    ]
    later = [
        line("sale", jan, "4001", 0, 100, datetime(2025, 2, 10)),  # sent again unchanged, after the first run
        line("moved", feb, "6001", 5, 0, datetime(2025, 2, 20)),
        line("alone", feb, "6001", 8, 0, datetime(2025, 3, 1)),
        line("alone", feb, "6001", 9, 0, datetime(2025, 3, 1)),  # the greater one of two with the same load time
        line("rent", jan, "6001", 31, 0, datetime(2025, 4, 1)),
        line("none", date(2031, 1, 1), "6001", 1, 0, datetime(2025, 5, 1)),  # a run that changes nothing
    ]
    ledger, found = refreshed(spark, tmp_path, B.gl_lines(spark, first + later))
    r1, r2, r3 = date(2025, 2, 10), date(2025, 3, 10), date(2025, 4, 10)
    want = {
        (r1, 2025, 1): (3, 0, 0, D(100), D(65)),
        (r1, 2025, 3): (1, 0, 0, D(0), D(-7)),
        (r1, None, None): (1, 0, 0, D(0), D(-1)),
        (r2, 2025, 1): (0, 1, 0, D(100), D(70)),
        (r2, 2025, 2): (2, 0, 0, D(0), D(-14)),
        (r2, 2025, 3): (0, 1, 0, D(0), D(0)),
        (r3, 2025, 1): (0, 0, 1, D(100), D(69)),
    }
    assert found == want
    assert ledger.read().count() == 5 and ledger.mark() == datetime(2025, 5, 10)
    files = {p for p in tmp_path.rglob("*.parquet")}
    assert refreshed(spark, tmp_path, B.gl_lines(spark, first + later))[1] == want  # runs that were finished do nothing
    assert {p for p in tmp_path.rglob("*.parquet")} == files


def test_missed_runs_have_their_own_results_and_write_the_ledger_once(spark, tmp_path):
    jan, feb = date(2025, 1, 5), date(2025, 2, 5)
    sent = [(jan, 30, datetime(2025, 2, 1)), (jan, 31, datetime(2025, 2, 20)), (feb, 31, datetime(2025, 3, 20)), (feb, 31, datetime(2025, 4, 20))]
    lines = B.gl_lines(spark, [("rent", day, "6001", "CC-A", "SUB_A", D(debit), D(0), "PHP", loaded) for day, debit, loaded in sent])
    ledger, found = refreshed(spark, tmp_path, lines, [date(2025, 2, 10), date(2025, 5, 10)])
    assert found == {
        (date(2025, 2, 10), 2025, 1): (1, 0, 0, D(0), D(-30)),
        (date(2025, 3, 10), 2025, 1): (0, 0, 1, D(0), D(-31)),
        (date(2025, 4, 10), 2025, 1): (0, 1, 0, D(0), D(0)),
        (date(2025, 4, 10), 2025, 2): (1, 0, 0, D(0), D(-31)),
    }
    assert ledger.last_run()["run"] == 2
    assert [(r.fiscal_month, r._loaded_at) for r in ledger.read().collect()] == [(2, datetime(2025, 3, 20))]


def test_last_results_equal_a_full_rebuild(spark, odd, tmp_path):
    found = jobs.incremental_period_refresh(spark, odd, RunParameters(target=str(tmp_path)))
    last = found.groupBy("fiscal_year", "fiscal_month").agg(F.max_by(F.struct("revenue", "net_income"), "run_date").alias("r"))
    star = Star(spark, odd)
    lines = refresh.stored_lines(star.stg_gl_actuals, star.dims, star.tables.fx_rates)
    rebuilt = refresh.profit(I.latest_by_key(lines, "journal_id"))
    plain = {(r.fiscal_year, r.fiscal_month): (r.revenue, r.net_income) for r in rebuilt.collect()}
    assert {(r.fiscal_year, r.fiscal_month): tuple(r.r) for r in last.collect()} == plain
    lines_now = found.agg(F.sum(F.col("lines_added") - F.col("lines_removed"))).first()[0]
    assert lines_now == star.stg_gl_actuals.select("journal_id").distinct().where("journal_id is not null").count()


def test_a_run_without_rows_keeps_rows_without_a_period(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path), "k")
    schema = "k string, fiscal_year int, fiscal_month int"
    table.replace(spark.createDataFrame([("a", None, None)], schema), [])
    for reader in (table, PeriodTable(spark, str(tmp_path), "k")):
        assert reader.replace(spark.createDataFrame([], schema), []).count() == 1


INVOICES = "invoice_id string, due_date date, status string, paid_date date, _loaded_at timestamp_ntz"


def test_open_invoices_wait_as_long_as_past_ones_did(spark):
    start, seen = date(2026, 7, 1), datetime(2026, 1, 1)
    day = lambda n: start + timedelta(days=n)
    rows = []
    for i, delay in enumerate((2, 10, 30, 40, 50)):
        rows += [(f"past{i}", day(-90), "OPEN", None, seen), (f"past{i}", day(-90), "PAID", day(delay - 90), datetime(2026, 6, 1))]
    rows += [(f"prompt{i}", day(-90), "PAID", day(-95), seen) for i in range(20)]  # never seen open
    rows += [
        ("fresh", day(5), "OPEN", None, seen),
        ("late", day(-20), "OVERDUE", None, seen),
        ("late", day(-20), "PAID", day(33), datetime(2026, 8, 5)),
        ("very late", day(-200), None, None, seen),
        ("paid without a date", day(-20), "PAID", None, seen),
        ("no due date", None, "OPEN", None, seen),
        ("unknown yet", day(3), "OPEN", None, datetime(2026, 7, 1)),
    ]
    found = payment_date_forecast(spark.createDataFrame(rows, INVOICES), start)
    assert {r.invoice_id: (r.expected_paid_date, r.paid_date) for r in found.collect()} == {
        "fresh": (day(35), None),  # half of all waited 30 days or less
        "late": (day(20), day(33)),  # half of those that waited 20 days or more: 40
        "very late": (start, None),
    }
    alone = payment_date_forecast(spark.createDataFrame(rows[-7:-6], INVOICES), start)
    assert [r.expected_paid_date for r in alone.collect()] == [day(5)]


def test_payment_forecast_beats_due_dates(spark, odd):
    found = jobs.payment_date_forecast(spark, odd).where("paid_date is not null")
    error = lambda c: F.avg(F.abs(F.datediff("paid_date", c)))
    own, plain = found.agg(error("expected_paid_date"), error(F.greatest("due_date", F.lit(date(2026, 7, 1))))).first()
    assert own <= 0.85 * plain
