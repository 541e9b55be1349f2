"""Bronze loads from CSV files (rows made up for the test)."""

import os
import tempfile
from datetime import datetime

from finplan.plans import bronze as BZ
from finplan.sources import csv_feeds as CSV

HEADER = "intercompany_id,posting_date,fiscal_year,fiscal_month,from_subsidiary,to_subsidiary,ic_type,amount_php,description\n"


def test_load_appends_reports_rejects_and_resets_on_request(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds = os.path.join(base, "feeds")
    os.makedirs(feeds)
    with open(os.path.join(feeds, "ic_postings.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "IC-1,2025-01-01,2025,1,A,B,MGMT_FEE,1.00,d\nIC-2,2025-13-01,2025,1,A,B,MGMT_FEE,1.00,d\n")
    first = {r["feed"]: r for r in BZ.load_bronze(spark, feeds, base + "/bronze", datetime(2027, 1, 5)).collect()}
    assert (first["ic_postings"]["rows_loaded"], first["ic_postings"]["rows_rejected"]) == (1, 1)
    assert first["gl_lines"]["rows_loaded"] == 0
    BZ.load_bronze(spark, feeds, base + "/bronze", datetime(2027, 1, 6))
    table = BZ.read_bronze(spark, base + "/bronze", "ic_postings")
    assert table.count() == 2
    assert {r["_loaded_at"] for r in table.collect()} == {datetime(2027, 1, 5), datetime(2027, 1, 6)}
    assert {r["_source"] for r in table.collect()} == {"ERP"}
    rejects = spark.read.parquet(base + "/bronze/_rejects/ic_postings").collect()
    assert [(r["line_number"], r["reason"]) for r in rejects] == [(2, "bad_value"), (2, "bad_value")]
    BZ.load_bronze(spark, feeds, base + "/bronze", datetime(2027, 1, 7), reset=True)
    assert BZ.read_bronze(spark, base + "/bronze", "ic_postings").count() == 1


def test_reject_numbers_do_not_depend_on_how_files_are_cut(spark, tmp_path):
    schema = CSV.feed_schema("ic_postings")
    bad = {n for n in range(1, 3000) if n % 7 == 0}
    lines = [f"IC-{n},{'2025-13-40' if n in bad else '2025-01-01'},2025,1,A,B,X,1.00,{'long ' * (n % 9)}" for n in range(1, 3000)]
    (tmp_path / "f.csv").write_text(HEADER + "\n".join(lines) + "\n", encoding="utf-8")
    rejects = CSV.numbered_rejects(spark, str(tmp_path), schema)
    for size in ("1m", "9k", "20k"):  # the number of cores changes how files are cut, too
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            again = rejects.select("line_number", "raw_line")
            assert {(r[0], r[1]) for r in again.collect()} == {(n, lines[n - 1]) for n in bad}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rejects_are_numbered_through_the_files_of_a_feed(spark, tmp_path):
    line = lambda n: f"IC-{n},{'2025-13-40' if n % 3 == 0 else '2025-01-01'},2025,1,A,B,X,1.00,d"
    for name, numbers in (("a", range(1, 5)), ("b", []), ("c", range(5, 11))):
        (tmp_path / f"{name}.csv").write_text(HEADER + "".join(line(n) + "\n" for n in numbers), encoding="utf-8")
    rejects = CSV.numbered_rejects(spark, str(tmp_path), CSV.feed_schema("ic_postings"))
    found = CSV.number_through_parts(rejects, str(tmp_path)).collect()
    assert sorted((r.line_number, r.raw_line) for r in found) == [(n, line(n)) for n in (3, 6, 9)]
