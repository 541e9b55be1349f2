"""Streaming ingestion restarts without loss or duplicates (files made up for the test)."""

import os
import shutil
import tempfile
from datetime import date, datetime
from decimal import Decimal as D

from finplan.operators.dimensions import build_dimensions
from finplan.plans import jobs
from finplan.streaming.facts import feed_stream, stream_late_posting_alerts
from finplan.streaming.ingest import ingest_new_files
from tests import builders as B

HEADER = "intercompany_id,posting_date,fiscal_year,fiscal_month,from_subsidiary,to_subsidiary,ic_type,amount_php,description\n"


def _drop(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))
    return path


def _run(spark, inbox, out):
    ingest_new_files(spark, inbox, "ic_postings", out + "/bronze", out + "/rejects", out + "/checkpoint", max_files_per_trigger=1).awaitTermination()
    return spark.read.parquet(out + "/bronze")


def test_ingest_is_exactly_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = base + "/inbox"
    os.makedirs(inbox)
    _drop(inbox, "b1.csv", ["IC-1,2025-01-01,2025,1,A,B,X,1.00,d", "IC-1,2025-01-01,2025,1,A,B,X,1.00,d"], 1_700_000_000)
    _drop(inbox, "b2.csv", ["IC-2,2025-01-02,2025,1,A,B,X,2.00,d"], 1_700_000_010)
    first = _run(spark, inbox, base)
    assert sorted(r["intercompany_id"] for r in first.collect()) == ["IC-1", "IC-1", "IC-2"]
    _drop(inbox, "b3.csv", ["IC-3,2025-01-03,2025,1,A,B,X,3.00,d"], 1_700_000_020)
    second = _run(spark, inbox, base)
    rows = second.collect()
    assert sorted(r["intercompany_id"] for r in rows) == ["IC-1", "IC-1", "IC-2", "IC-3"]
    stamp = {r["intercompany_id"]: r["_loaded_at"] for r in rows}
    assert stamp["IC-1"] <= stamp["IC-2"] <= stamp["IC-3"]
    assert {r["_source"] for r in rows} == {"ERP"}
    assert _run(spark, inbox, base).count() == 4
    shutil.copyfile(os.path.join(inbox, "b3.csv"), os.path.join(inbox, "b3-renamed.csv"))
    assert _run(spark, inbox, base).count() == 5


def test_late_alert_stream_reports_only_lines_after_close(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ledger = B.gl_lines(spark, [
        ("J1", date(2025, 1, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("1.00"), "PHP", datetime(2025, 2, 8, 0, 0, 0)),
        ("J2", date(2025, 1, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("1.00"), "PHP", datetime(2025, 2, 8, 0, 0, 1)),
        ("J3", date(2025, 2, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("1.00"), "PHP", datetime(2025, 9, 1)),
        ("J4", date(2024, 1, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("1.00"), "PHP", datetime(2025, 9, 1)),
    ])
    ledger.write.parquet(base + "/gl")
    B.no_adjustments(spark).write.parquet(base + "/adj")
    dims = build_dimensions(spark, B.accounts(spark), B.cost_centers(spark), B.locks(spark))
    for _ in range(2):
        stream_late_posting_alerts(spark, base + "/gl", base + "/adj", dims, B.locks(spark), base + "/alerts", base + "/cp").awaitTermination()
    got = [(r["journal_id"], r["closed_date"]) for r in spark.read.parquet(base + "/alerts").collect()]
    assert got == [("J2", date(2025, 2, 8))]


def test_a_feed_stream_reads_a_table_of_one_file_or_of_many(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = lambda journal: (journal, date(2025, 1, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("1.00"), "PHP", datetime(2025, 2, 1))
    B.gl_lines(spark, [row("J1"), row("J2"), row("J3")]).repartition(3).write.parquet(base + "/many.parquet")
    B.gl_lines(spark, [row("J4")]).coalesce(1).write.parquet(base + "/part")
    part = next(f for f in os.listdir(base + "/part") if f.endswith(".parquet"))
    shutil.copyfile(f"{base}/part/{part}", base + "/one.parquet")
    for name, journals in (("many", ["J1", "J2", "J3"]), ("one", ["J4"])):
        stream = feed_stream(spark, "gl_lines", f"{base}/{name}.parquet").select("journal_id")
        writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{base}/{name}-checkpoint")
        writer.trigger(availableNow=True).start(f"{base}/{name}-out").awaitTermination()
        found = spark.read.schema("journal_id string").parquet(f"{base}/{name}-out").collect()
        assert sorted(r["journal_id"] for r in found) == journals


def test_late_alerts_come_from_tables_of_many_files(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = datetime(2025, 9, 1)
    lines = [(f"J{i}", date(2025, 1, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("1.00"), "PHP", late) for i in range(4)]
    B.gl_lines(spark, lines).repartition(2).write.parquet(base + "/gl_lines.parquet")
    B.no_adjustments(spark).write.parquet(base + "/gl_adjustments.parquet")
    dims = build_dimensions(spark, B.accounts(spark), B.cost_centers(spark), B.locks(spark))
    feeds = (base + "/gl_lines.parquet", base + "/gl_adjustments.parquet")
    stream_late_posting_alerts(spark, *feeds, dims, B.locks(spark), base + "/alerts", base + "/cp").awaitTermination()
    assert sorted(r["journal_id"] for r in spark.read.parquet(base + "/alerts").collect()) == ["J0", "J1", "J2", "J3"]


def test_late_alerts_are_an_empty_table_until_a_feed_file_arrives(spark, tmp_path):
    for name, rows in (("accounts", B.accounts(spark)), ("cost_centers", B.cost_centers(spark)), ("period_locks", B.locks(spark))):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    feeds = [tmp_path / "gl_lines.parquet", tmp_path / "gl_adjustments.parquet"]
    for feed in feeds:
        feed.mkdir()
    params = jobs.RunParameters(target=f"{tmp_path}/kept")
    assert jobs.stream_late_posting_alerts(spark, str(tmp_path), params).count() == 0
    late = ("J1", date(2025, 1, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("1.00"), "PHP", datetime(2025, 9, 1))
    B.gl_lines(spark, [late]).write.mode("append").parquet(str(feeds[0]))
    assert [r["journal_id"] for r in jobs.stream_late_posting_alerts(spark, str(tmp_path), params).collect()] == ["J1"]


def test_fact_upsert_stream_merges_batches_and_survives_restarts(spark):
    from finplan.plans.periods import PeriodTable
    from finplan.streaming.facts import stream_fact_upsert

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = B.gl_lines(spark, [
        ("J1", date(2025, 1, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("1.00"), "PHP", datetime(2025, 2, 1)),
        ("J2", date(2025, 1, 11), "5001", "CC-A", "SUB_A", D("2.00"), D("0.00"), "PHP", datetime(2025, 2, 1)),
    ])
    first.write.mode("append").parquet(base + "/gl")
    B.no_adjustments(spark).write.mode("append").parquet(base + "/adj")
    dims = build_dimensions(spark, B.accounts(spark), B.cost_centers(spark), B.locks(spark))

    def run():
        stream_fact_upsert(spark, base + "/gl", base + "/adj", dims, B.fx_rates(spark), base + "/fact", base + "/cp",
                           max_files_per_trigger=1).awaitTermination()
        return {r["journal_id"]: r for r in PeriodTable(spark, base + "/fact/table", "journal_id").read().collect()}

    assert set(run()) == {"J1", "J2"}
    moved = B.gl_lines(spark, [
        ("J1", date(2025, 2, 10), "4001", "CC-A", "SUB_A", D("0.00"), D("5.00"), "PHP", datetime(2025, 3, 1))])
    moved.write.mode("append").parquet(base + "/gl")
    rows = run()
    assert set(rows) == {"J1", "J2"}
    assert (rows["J1"]["fiscal_month"], rows["J1"]["net_amount_php"]) == (2, D("5.00"))
    assert run() == rows


def test_unreadable_lines_are_reported_once_and_left_out(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = base + "/inbox"
    os.makedirs(inbox)
    lines = ["IC-1,2025-01-01,2025,1,A,B,X,1.00,d", "IC-2,2025-01-01,2025,1,A,B,X,1.00", "IC-3,2025-01,2025,1,A,B,X,1.00,d",
             'IC-4,2025-01-01,2025,1,A,B,X,"12,5x",d', "IC-5,,NULL,null,A,B,X,1.00,d", "IC-6,2025-01-01,2025,1,A,B,X,1.00,d,more",
             '"  two, blanks  ",  x']
    _drop(inbox, "b1.csv", lines, 1_700_000_000)
    assert sorted(r["intercompany_id"] for r in _run(spark, inbox, base).collect()) == ["IC-1", "IC-5"]
    _run(spark, inbox, base)
    rejects = spark.read.parquet(base + "/rejects").collect()
    assert sorted((r["raw_line"], r["reason"]) for r in rejects) == sorted([
        (lines[1], "field_count"), (lines[2], "bad_value"), (lines[3], "bad_value"), (lines[5], "field_count"), (lines[6], "field_count")])
    assert {r["file"].rsplit("/", 1)[1] for r in rejects} == {"b1.csv"}


def test_a_load_whose_conflict_arrives_late_is_withdrawn(spark):
    from finplan.plans.periods import PeriodTable
    from finplan.streaming.facts import stream_fact_upsert

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    B.no_adjustments(spark).write.parquet(base + "/adj")
    dims = build_dimensions(spark, B.accounts(spark), B.cost_centers(spark), B.locks(spark))

    def arrive(journal, day, amount, loaded):
        row = (journal, day, "4001", "CC-A", "SUB_A", D("0.00"), D(amount), "PHP", loaded)
        B.gl_lines(spark, [row]).coalesce(1).write.mode("append").parquet(base + "/gl")
        stream_fact_upsert(spark, base + "/gl", base + "/adj", dims, B.fx_rates(spark), base + "/fact", base + "/cp").awaitTermination()
        fact = PeriodTable(spark, base + "/fact/table", "journal_id").read().collect()
        return sorted((r["journal_id"], r["fiscal_month"], r["net_amount_php"]) for r in fact)

    first, second = datetime(2025, 2, 1), datetime(2025, 3, 1)
    assert arrive("J1", date(2025, 1, 10), "1.00", first) == [("J1", 1, D("1.00"))]
    assert arrive("J1", date(2025, 2, 10), "5.00", second) == [("J1", 2, D("5.00"))]
    assert arrive("J2", date(2025, 2, 11), "7.00", second) == [("J1", 2, D("5.00")), ("J2", 2, D("7.00"))]
    # The second load now has two rows for J1: all of it goes, and J1 is again what the first load said.
    assert arrive("J1", date(2025, 2, 10), "6.00", second) == [("J1", 1, D("1.00"))]
    assert arrive("J3", date(2025, 2, 10), "2.00", second) == [("J1", 1, D("1.00"))]
