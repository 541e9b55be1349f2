"""Matching and outlook reports against plain versions and hand-worked cases; all values are made up unless read from the tables."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from finplan.operators import matching as M
from finplan.operators import outlook as O
from finplan.operators.quality import DataQualityError
from finplan.plans import jobs
from tests import builders as B

LOADED = datetime(2025, 1, 1)
DAY = date(2025, 3, 1)
BANK = "bank_ref string, bank_account string, net_amount decimal(18,2), reference string, txn_date date, _loaded_at timestamp_ntz"
BOOK = "journal_id string, bank_account string, net_amount decimal(18,2), payment_ref string, posting_date date, _loaded_at timestamp_ntz"


def plain_matches(bank, book):
    """Each line looks through all free postings, first for its reference, then for the amount."""
    free = {p[0]: p for p in sorted(book, key=lambda p: (p[4] is None, p[4] or DAY, p[0]))}
    lines = sorted(bank, key=lambda b: (b[4], b[0]))
    found = {}
    code = lambda c: c.strip().upper()
    same_reference = lambda b, p: None not in (b[3], p[3]) and code(b[3]) == code(p[3])
    near = lambda b, p: p[4] is not None and abs((b[4] - p[4]).days) <= 5
    for kind, fits in (("REFERENCE", same_reference), ("AMOUNT", near)):
        for b in lines:
            if b[0] in found or None in b[1:3]:
                continue
            partner = next((p for p in free.values() if p[1:3] == b[1:3] and fits(b, p)), None)
            if partner:
                found[b[0]] = (partner[0], kind)
                del free[partner[0]]
    pairs = {(b[0], *found.get(b[0], (None, "BANK_ONLY"))) for b in bank}
    return pairs | {(None, p, "BOOK_ONLY") for p in free}


@pytest.mark.parametrize("seed", range(4))
def test_bank_lines_match_as_when_each_looks_through_all_postings(spark, seed):
    rng = random.Random(seed)

    def rows(name, count, undated):
        return [
            (
                f"{name}{i}",
                rng.choice(["acc", "acc", "other", None]),
                rng.choice([D("5.00"), D("5.00"), D("7.25"), None]),
                rng.choice([None, None, "ref", " REF ", f"r{rng.randrange(30)}"]),
                None if undated and rng.random() < 0.1 else DAY + timedelta(rng.randrange(60)),
                LOADED,
            )
            for i in range(count)
        ]

    bank, book = rows("b", 150, False), rows("j", 160, True)
    found = M.bank_reconciliation(spark.createDataFrame(bank, BANK), spark.createDataFrame(book, BOOK)).collect()
    assert len(found) == len({(r.bank_ref, r.journal_id) for r in found})
    assert {(r.bank_ref, r.journal_id, r.match_type) for r in found} == plain_matches(bank, book)


def test_one_account_and_amount_is_matched_by_daily_numbers(spark):
    rng = random.Random(9)
    day = lambda: DAY + timedelta(int(rng.triangular(0, 45, 10)))
    bank = [(f"b{i:03}", "acc", D("5.00"), None, day(), LOADED) for i in range(400)]
    book = [(f"j{i:03}", "acc", D("5.00"), None, day(), LOADED) for i in range(380)]
    found = M.bank_reconciliation(spark.createDataFrame(bank, BANK), spark.createDataFrame(book, BOOK)).collect()
    assert {(r.bank_ref, r.journal_id, r.match_type) for r in found} == plain_matches(bank, book)


def test_every_stored_bank_line_and_posting_appears_once(spark, odd):
    found = jobs.bank_reconciliation(spark, odd)
    s = jobs.star(spark, odd)
    for rows, key in ((s.stg_bank_statements, "bank_ref"), (s.tables.cash_postings, "journal_id")):
        expected = rows.where(f"{key} is not null").select(key).distinct().count()
        shown = found.where(f"{key} is not null")
        assert shown.count() == expected == shown.select(key).distinct().count()


def test_intercompany_sides_meet_by_id_in_any_month(spark):
    columns = "posting_date date, from_subsidiary string, to_subsidiary string, amount_php decimal(18,2), _loaded_at timestamp_ntz"
    jan, feb = date(2025, 1, 31), date(2025, 2, 3)
    charges = [("c1", jan, "A", "B", D(10), LOADED), ("c2", feb, "A", "B", D(5), LOADED), ("c3", None, "A", "B", D(1), LOADED)]
    receipts = [
        ("r1", " C1 ", feb, "A", "B", D(9), LOADED),
        ("r2", None, feb, "A", "B", D(2), LOADED),
        ("r3", "c2", feb, "A", "A", D(5), LOADED),
        (None, "c2", feb, "A", "B", D(5), LOADED),
    ]
    found = M.intercompany_reconciliation(
        spark.createDataFrame(charges, "intercompany_id string, " + columns),
        spark.createDataFrame(receipts, "receipt_id string, intercompany_id string, " + columns),
    )
    assert {tuple(r)[3:] for r in found.collect()} == {
        (1, D(10), D(0), D(0), D(0), D(10), D(10)),
        (2, D(5), D(11), D(5), D(2), D(-6), D(4)),
        (None, D(1), D(0), D(1), D(0), D(1), None),
    }


def test_outlook_takes_actuals_of_closed_months_and_forecasts_of_others(spark):
    rows = [
        ("A", "COGS", 2026, 1, D(10), D(20), D(30)),  # closed
        ("A", "COGS", 2026, 2, D(1), D(2), D(3)),  # open
        ("A", "COGS", 2026, None, D(100), D(0), D(7)),  # never closed
        ("A", "COGS", 2025, 1, D(500), D(500), D(500)),
    ]
    money = "decimal(18,2)"
    schema = f"subsidiary_code string, pnl_line string, fiscal_year int, fiscal_month int, actual_php {money}, budget_php {money}, forecast_php {money}"
    locks = B.locks(spark, [(2026, 1, "CLOSED", DAY, "x"), (2026, 2, "OPEN", None, None), (2025, 2, "CLOSED", DAY, "x")])
    row = O.full_year_outlook(spark.createDataFrame(rows, schema), locks, 2026).collect()
    assert [tuple(r) for r in row] == [("A", "COGS", D(10), D(10), D(20), D(22), D(-2), D("-9.09"))]


def test_scenarios_of_actuals_equal_the_profit_and_loss(spark, odd):
    measures = ["revenue", "gross_profit", "ebitda", "net_income"]
    key = ["fiscal_year", "fiscal_month", "subsidiary_code"]
    scenarios = jobs.scenario_comparison(spark, odd)
    actual = {tuple(r) for r in scenarios.where("scenario_type = 'Actual'").select(*key, *measures).collect()}
    shown = jobs.rpt_pnl_summary(spark, odd).select(*key, *measures).collect()
    assert actual and actual <= {tuple(r) for r in shown}
    assert all(not any(r[3:]) for r in shown if tuple(r) not in actual)  # periods that only plans have


def test_allocated_cost_adds_up(spark, tiny):
    rows = jobs.shared_service_allocation(spark, tiny).collect()
    months = defaultdict(list)
    for r in rows:
        months[r.fiscal_year, r.fiscal_month].append(r)
    assert months
    for shares in months.values():
        pool, base = sum(r.booked_php for r in shares), sum(max(r.revenue_php, 0) for r in shares)
        assert sum(r.allocated_php for r in shares) == pool and sum(r.to_charge_php for r in shares) == 0
        first = min(shares, key=lambda r: (-r.revenue_php, r.subsidiary_code))
        for r in shares:
            exact = pool * max(r.revenue_php, 0) / base if base else r.booked_php
            assert abs(r.allocated_php - exact) <= (D("0.01") * len(shares) if r is first else D("0.005"))


def test_cash_runs_on_from_week_to_week(spark):
    as_of = date(2027, 1, 1)
    bank = [("x", as_of - timedelta(1), "A", D(100), LOADED), ("x", as_of - timedelta(1), "A", D(100), LOADED), ("y", as_of, "A", D(7), LOADED)]
    bank = spark.createDataFrame(bank, "bank_ref string, txn_date date, subsidiary string, net_amount decimal(18,2), _loaded_at timestamp_ntz")
    invoices = [
        ("1", "AR", None, "A", D(10), "OPEN"),
        ("2", "AP", as_of - timedelta(40), "A", D(3), None),
        ("3", "AP", as_of + timedelta(7), "A", D(5), "OVERDUE"),
        ("4", None, as_of + timedelta(90), "A", D(4), "OPEN"),  # the last day
        ("5", "AR", as_of + timedelta(91), None, D(9), "OPEN"),  # too late, but its company has rows
        ("6", "AR", as_of, "A", D(50), "PAID"),
    ]
    schema = "invoice_id string, doc_type string, due_date date, subsidiary string, amount_php decimal(18,2), status string"
    invoices = spark.createDataFrame(invoices, schema).withColumn("_loaded_at", F.lit(LOADED).cast("timestamp_ntz"))
    weeks = O.liquidity_forecast(bank, invoices, as_of).orderBy("week").collect()
    own = [r for r in weeks if r.subsidiary == "A"]
    assert len(weeks) == 26 and len(own) == 13
    assert tuple(own[0])[1:] == (1, as_of, D(100), D(10), D(3), D(107))
    assert tuple(own[1])[1:] == (2, as_of + timedelta(7), D(107), D(0), D(5), D(102))
    assert tuple(own[12])[3:] == (D(102), D(4), D(0), D(106))
    assert {r.closing_php for r in weeks if r.subsidiary is None} == {D(0)}


@pytest.mark.parametrize("table", ["tiny", "odd"])
def test_the_baseline_beats_repeating_last_year(spark, table, request):
    root = request.getfixturevalue(table)
    rows = jobs.baseline_pnl_forecast(spark, root).collect()
    year_before = jobs.RunParameters(baseline_start=date(2025, 7, 1))
    before = {(r.subsidiary, r.account_type, r.fiscal_month): float(r.actual_php) for r in jobs.baseline_pnl_forecast(spark, root, year_before).collect()}
    assert rows and len(rows) % 6 == 0 and all(r.forecast_php is not None for r in rows)
    error = sum(abs(float(r.actual_php) - r.forecast_php) for r in rows)
    naive = sum(abs(float(r.actual_php) - before.get((r.subsidiary, r.account_type, r.fiscal_month), 0)) for r in rows)
    assert error <= naive


def test_later_amounts_never_reach_the_forecast(spark):
    line = lambda n, day, amount: (f"j{n}", day, "4001", "CC-A", "S", D(0), D(amount), "PHP", LOADED)
    past = [line(m, date(2025 + m // 12, m % 12 + 1, 5), 100 + 10 * m) for m in range(18)]
    found = []
    for later in (1, 10**6):
        ledger = B.gl_lines(spark, [*past, line(99, date(2026, 8, 1), later)])
        rows = O.baseline_pnl_forecast(ledger, B.accounts(spark), date(2025, 1, 1), date(2026, 7, 1))
        found.append([r.forecast_php for r in rows.orderBy("fiscal_month").collect()])
    assert found[0] == found[1] == pytest.approx([280, 290, 300, 310, 320, 330])


def test_the_mart_report_has_all_rules_and_can_fail_the_run(spark, tiny):
    rows = jobs.mart_quality_report(spark, tiny).collect()
    assert len(rows) == 88 == len({(r.rule_type, r.table_name, r.column_name) for r in rows})
    repeated = jobs.fct_gl_actuals(spark, tiny).where("journal_id is not null").groupBy("journal_id").count().where("count > 1").count()
    assert {r.column_name: r.failures for r in rows if r.table_name == "fct_gl_actuals"} == {"journal_id": repeated}
    with pytest.raises(DataQualityError):
        jobs.mart_quality_report(spark, tiny, fail_on_violation=True)
