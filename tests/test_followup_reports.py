"""Reports built on other reports, worked out again row by row on tables with NULLs and repeated rows."""

from calendar import monthrange
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest

from finplan.operators import quality as Q
from finplan.plans import jobs
from tests.compare import rows_of_spark


def cents(x):
    return x.quantize(D("0.01"), ROUND_HALF_UP)


def plain(rows):
    return Counter(tuple(v.normalize() if isinstance(v, D) else v for v in r) for r in rows)


def greatest(rows):
    """The row that is greatest in its columns, compared in order, with NULL lowest and text by bytes."""
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    return max(rows, key=lambda r: [order(v) for v in r])


def test_balance_sheet(spark, odd):
    chart = {a.gl_account_code: a for a in spark.read.parquet(f"{odd}/accounts.parquet").collect()}
    months = defaultdict(lambda: defaultdict(D))
    for r in jobs.trial_balance(spark, odd).collect():
        own, account = months[r.subsidiary, r.fiscal_year, r.fiscal_month], chart.get(r.gl_account)
        kind = account.account_type if account else "unmapped"
        own[kind] += r.closing_php
        own["balance"] += r.debit_php - r.credit_php
        if account and account.financial_statement == "IS":
            own["profit"] += r.credit_php - r.debit_php
    expected, profit, balance = [], defaultdict(D), defaultdict(D)
    for (s, y, m), own in sorted(months.items(), key=lambda x: x[0][1:]):
        profit[s] += own["profit"]
        balance[s] += own["balance"]
        expected.append((s, y, m, own["Asset"], -own["Liability"], -own["Equity"], profit[s], own["unmapped"], balance[s]))
    got = jobs.balance_sheet(spark, odd)
    assert rows_of_spark(got) == plain(expected)


def test_ledger_change_history(spark, odd):
    gl = spark.read.parquet(f"{odd}/gl_lines.parquet")
    names = [c for c in gl.columns if c not in ("journal_id", "_source", "_loaded_at")]
    closed = {
        (r.fiscal_year, r.fiscal_month): datetime.combine(r.closed_date, datetime.min.time())
        for r in spark.read.parquet(f"{odd}/period_locks.parquet").collect()
        if r.period_status == "CLOSED" and r.closed_date
    }
    lines = defaultdict(lambda: defaultdict(list))
    for r in gl.collect():
        if r.journal_id is not None:
            lines[r.journal_id][r["_loaded_at"]].append(tuple(r[c] for c in names))
    expected = []
    at = {c: i for i, c in enumerate(names)}
    net = lambda v: None if None in (v[at["debit_amount"]], v[at["credit_amount"]]) else v[at["debit_amount"]] - v[at["credit_amount"]]
    for journal, loads in lines.items():
        versions = [(t, greatest(rows)) for t, rows in sorted(loads.items())]
        for (_, old), (t, new) in zip(versions, versions[1:], strict=False):
            changed = [c for c, x, y in zip(names, old, new, strict=True) if x != y]
            if changed:
                days = [v[at["posting_date"]] for v in (old, new)]
                late = any(d and (d.year, d.month) in closed and t > closed[d.year, d.month] for d in days)
                expected.append((journal, t, ",".join(changed), *days, net(old), net(new), late))
    assert expected and rows_of_spark(jobs.ledger_change_history(spark, odd)) == plain(expected)


def test_variance_drilldown(spark, odd):
    division = {c.cost_center_code: c.division for c in spark.read.parquet(f"{odd}/cost_centers.parquet").collect()}
    sums = defaultdict(lambda: [D(0), D(0)])
    levels = ["group", "subsidiary", "division", "department", "cost_center"]
    for r in jobs.rpt_variance_analysis(spark, odd).collect():
        units = (r.subsidiary_code, division.get(r.cost_center_code), r.department, r.cost_center_code)
        for depth, level in enumerate(levels):
            own = sums[(r.fiscal_year, r.fiscal_month, r.account_type), level, units[:depth]]
            own[0] += r.actual_php
            own[1] += r.budget_php
    siblings = defaultdict(list)
    for (period, level, units), (actual, budget) in sums.items():
        siblings[period, level, units[:-1]].append(abs(actual - budget))
    expected = []
    for (period, level, units), (actual, budget) in sums.items():
        difference = actual - budget
        rank = 1 + sum(x > abs(difference) for x in siblings[period, level, units[:-1]])
        share = cents(difference * 100 / abs(budget)) if budget else None
        expected.append((*period, level, *units, *[None] * (4 - len(units)), actual, budget, difference, share, rank))
    assert rows_of_spark(jobs.variance_drilldown(spark, odd)) == plain(expected)


def test_working_capital_by_month(spark, odd):
    invoices = defaultdict(list)
    staged = jobs.stg_ap_ar(spark, odd)
    rest = [c for c in staged.columns if c not in ("invoice_id", "_loaded_at")]
    for r in staged.collect():
        invoices[r.invoice_id].append((r["_loaded_at"], *(r[c] for c in rest)))
    latest = [dict(zip(["_loaded_at", *rest], greatest(rows), strict=True)) for rows in invoices.values()]
    profit = {(r.subsidiary_code, r.fiscal_year, r.fiscal_month): r for r in jobs.rpt_pnl_summary(spark, odd).collect() if r.subsidiary_code}
    expected = []
    for subsidiary in {i["subsidiary"] for i in latest}:
        for year, month in ((y, m) for y in (2025, 2026) for m in range(1, 13)):
            days = monthrange(year, month)[1]
            end, owed = date(year, month, days), {True: D(0), False: D(0)}
            for i in latest:
                known = i["invoice_date"] and (i["paid_date"] or i["status"] != "PAID")
                if i["subsidiary"] == subsidiary and known and i["invoice_date"] <= end < (i["paid_date"] or end + timedelta(1)):
                    owed[i["doc_type"] == "AP"] += i["amount_php"] or 0
            pnl = profit.get((subsidiary, year, month))
            per = lambda amount, flow: cents(amount * days / flow) if flow else None
            expected.append((subsidiary, year, month, owed[False], owed[True], per(owed[False], pnl and pnl.revenue), per(owed[True], pnl and pnl.cogs)))
    assert rows_of_spark(jobs.working_capital_by_month(spark, odd)) == plain(expected)


def test_source_rules_cover_every_declared_column(spark, odd):
    found = jobs.source_quality_report(spark, odd).collect()
    assert len(found) == len({tuple(r)[:3] for r in found}) == 170
    count = {tuple(r)[:3]: r.failures for r in found}
    gl = spark.read.parquet(f"{odd}/gl_lines.parquet")
    assert count["not_null", "gl_lines", "subsidiary"] == gl.where("subsidiary is null").count() > 0
    assert count["not_null", "stg_gl_actuals", "net_amount"] == jobs.stg_gl_actuals(spark, odd).where("net_amount is null").count()
    with pytest.raises(Q.DataQualityError):
        jobs.source_quality_report(spark, odd, fail_on_violation=True)
