"""Approximate aggregates stay within their stated error of the exact answer."""

from collections import defaultdict

from finplan.plans import jobs


def _key(row):
    return (row["subsidiary"], row["doc_type"])


def test_distinct_counterparties_within_five_percent(spark, odd):
    est = {_key(r): r for r in jobs.approx_distinct_counterparties(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/invoices.parquet").collect()
    exact_rows = defaultdict(int)
    exact_values = defaultdict(set)
    for r in raw:
        exact_rows[_key(r)] += 1
        if r["counterparty"] is not None:
            exact_values[_key(r)].add(r["counterparty"])
    assert set(est) == set(exact_rows)
    for k, r in est.items():
        assert r["invoice_rows"] == exact_rows[k]
        exact = len(exact_values[k])
        assert abs(r["distinct_counterparties_est"] - exact) <= 0.05 * exact, (k, exact, r)


def test_days_outstanding_quantiles_rank_error(spark, odd):
    got = {_key(r): r for r in jobs.approx_days_outstanding_quantiles(spark, odd).collect()}
    values = defaultdict(list)
    for r in jobs.stg_ap_ar(spark, odd).collect():
        if r["days_outstanding"] is not None:
            values[_key(r)].append(r["days_outstanding"])
    assert set(got) == set(values)
    for k, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[k]
        assert row["n"] == n
        slack = max(1, 0.01 * n)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert lo - slack <= target <= hi + slack, (k, name, v, lo, hi, target)
