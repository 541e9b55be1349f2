"""Bank balances against a brute-force running sum; CSV parsing edge cases."""

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal as D


from finplan.operators import treasury as B
from finplan.sources import csv_feeds as CSV

BANK = "bank_ref string, bank_account string, txn_date date, net_amount decimal(18,2), _loaded_at timestamp_ntz"
L = datetime(2025, 1, 2)


def test_running_balance_matches_brute_force(spark):
    data = [
        ("R2", "A", date(2025, 1, 1), D("10.00"), L),
        ("R1", "A", date(2025, 1, 1), D("5.00"), L),
        ("R1", "A", date(2025, 1, 1), D("5.00"), L),
        ("R3", "A", date(2025, 1, 3), None, L),
        ("R0", "A", date(2025, 1, 4), D("-1.50"), L),
        ("R9", None, date(2025, 1, 1), D("2.00"), L),
        ("R8", None, date(2025, 1, 2), D("3.00"), L),
        ("R1", "B", date(2025, 1, 1), D("7.00"), L),
        ("AB2", "C", date(2025, 1, 1), D("1.00"), L),
        ("AB1", "C", date(2025, 1, 1), D("2.00"), L),
        ("AC0", "C", date(2025, 1, 1), D("4.00"), L),
        ("A", "C", date(2025, 1, 1), D("8.00"), L),
        ("AB1", "C", date(2025, 1, 1), D("16.00"), L),
        ("B", "C", date(2024, 12, 31), D("32.00"), L),
        *((f"BNK-2025-{i:04d}", "D", date(2025, 1, 1), D(i), L) for i in range(0, 3000, 150)),
    ]
    got = sorted((r["bank_ref"], r["bank_account"], r["txn_date"], r["running_balance_php"])
                 for r in B.bank_running_balance(spark.createDataFrame(data, BANK)).collect())
    want = []
    for ref, acct, d, _, _ in data:
        total = sum((n or D(0)) for r2, a2, d2, n, _ in data if a2 == acct and (d2, r2) <= (d, ref))
        want.append((ref, acct, d, total))
    assert got == sorted(want)


def test_daily_position_counts_each_reference_once(spark):
    schema = "bank_ref string, bank_account string, txn_date date, debit_amount decimal(18,2), credit_amount decimal(18,2), net_amount decimal(18,2), _loaded_at timestamp_ntz"
    data = [
        ("R1", "A", date(2025, 1, 1), D("0.00"), D("5.00"), D("5.00"), datetime(2025, 1, 2)),
        ("R1", "A", date(2025, 1, 1), D("0.00"), D("5.00"), D("5.00"), datetime(2025, 1, 3)),
        ("R2", "A", date(2025, 1, 2), D("2.00"), D("0.00"), D("-2.00"), datetime(2025, 1, 3)),
    ]
    rows = B.daily_cash_position(spark.createDataFrame(data, schema)).orderBy("txn_date").collect()
    assert [(r["txn_count"], r["net_change_php"], r["closing_position_php"]) for r in rows] == [
        (1, D("5.00"), D("5.00")), (1, D("-2.00"), D("3.00"))]


def test_daily_position_breaks_ties_by_all_columns(spark):
    schema = "bank_ref string, txn_date date, bank_account string, description string, debit_amount decimal(18,2), credit_amount decimal(18,2), net_amount decimal(18,2), _loaded_at timestamp_ntz"
    row = lambda text, net: ("R1", date(2025, 1, 1), "A", text, D("0.00"), D(net), D(net), datetime(2025, 1, 2))
    rows = B.daily_cash_position(spark.createDataFrame([row("b", "5.00"), row("a", "9.00"), row(None, "11.00")], schema)).collect()
    assert [(r["txn_count"], r["net_change_php"]) for r in rows] == [(1, D("5.00"))]


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


HEADER = "intercompany_id,posting_date,fiscal_year,fiscal_month,from_subsidiary,to_subsidiary,ic_type,amount_php,description\n"


def test_read_feed_csv_maps_the_four_null_forms(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "ic.csv", HEADER + 'IC-1,NULL,null,,"",A ,MGMT_FEE,1.50," Café, ""quoted"" "\n')
    row = CSV.read_feed_csv(spark, folder, "ic_postings").first()
    assert row["posting_date"] is None and row["fiscal_year"] is None and row["fiscal_month"] is None
    assert row["from_subsidiary"] is None and row["to_subsidiary"] == "A "
    assert row["amount_php"] == D("1.50") and row["description"] == ' Café, "quoted" '


def test_split_bad_rows_numbers_lines_per_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.csv", HEADER + "IC-1,2025-01-01,2025,1,A,B,X,1.00,d\nIC-2,2025-13-40,2025,1,A,B,X,1.00,d\n")
    _write(folder, "b.csv", HEADER + "IC-3,2025-01-01,2025,1,A,B,X,1.00\nIC-4,2025-01-01,2025,1,A,B,X,\"12,5x\",d\n"
           "IC-5,2025-01-01,2025,1,A,B,X,1.00,\n")
    good, rejects = CSV.split_bad_rows(spark, folder, "ic_postings")
    got = sorted((r["_file"].rsplit("/", 1)[1], r["line_number"], r["reason"]) for r in rejects.collect())
    assert got == [("a.csv", 2, "bad_value"), ("b.csv", 1, "field_count"), ("b.csv", 2, "bad_value")]
    assert sorted(r["intercompany_id"] for r in good.collect()) == ["IC-1", "IC-5"]


def test_stamp_load_replaces_stamps(spark):
    df = spark.createDataFrame([("x", "OLD", datetime(2020, 1, 1))], "a string, _source string, _loaded_at timestamp_ntz")
    out = CSV.stamp_load(df, "EXCEL_UPLOAD", datetime(2027, 1, 5, 6))
    assert tuple(out.first()) == ("x", "EXCEL_UPLOAD", datetime(2027, 1, 5, 6))
    assert out.schema["_loaded_at"].dataType.simpleString() == "timestamp_ntz"
