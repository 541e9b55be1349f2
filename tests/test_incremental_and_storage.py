"""Keyed merges, schema sync and versioned tables."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import types as T

from finplan.operators import incremental as I
from finplan.plans.incremental import merge_into_periods, run_until_current
from finplan.plans.periods import PeriodTable
from finplan.plans.storage import VersionedTable

SCHEMA = "k string, v int, _loaded_at timestamp_ntz"
T1, T2, T3 = datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1)


def test_incremental_rows_uses_strict_mark(spark):
    src = spark.createDataFrame([("a", 1, T1), ("b", 2, T2), ("c", 3, T3)], SCHEMA)
    assert [r["k"] for r in I.incremental_rows(src, T2).collect()] == ["c"]
    assert I.incremental_rows(src, None).count() == 3
    assert I.high_water_mark(src.filter("k = 'zz'")) is None


def test_upsert_replaces_inserts_and_never_deletes(spark):
    target = spark.createDataFrame([("a", 1, T1), ("b", 2, T1)], SCHEMA)
    batch = spark.createDataFrame([("b", 20, T2), ("c", 30, T2)], SCHEMA)
    got = sorted(tuple(r)[:2] for r in I.upsert_by_key(target, batch, "k").collect())
    assert got == [("a", 1), ("b", 20), ("c", 30)]
    again = I.upsert_by_key(I.upsert_by_key(target, batch, "k"), batch, "k")
    assert sorted(tuple(r)[:2] for r in again.collect()) == got


@pytest.mark.parametrize("bad", [[("a", 1, T2), ("a", 2, T2)], [(None, 1, T2)]])
def test_upsert_batch_keys_are_checked(spark, bad):
    with pytest.raises(I.BatchKeyError):
        I.check_batch_keys(spark.createDataFrame(bad, SCHEMA), "k")


def test_merge_latest_is_order_free_and_replay_safe(spark):
    b1 = spark.createDataFrame([("a", 1, T1), ("a", 1, T1), ("b", 2, T1)], SCHEMA)
    b2 = spark.createDataFrame([("a", 5, T2), (None, 9, T2)], SCHEMA)
    forward = I.merge_latest(I.merge_latest(None, b1, "k"), b2, "k")
    backward = I.merge_latest(I.merge_latest(None, b2, "k"), b1, "k")
    replay = I.merge_latest(forward, b2, "k")
    want = [("a", 5), ("b", 2)]
    for df in (forward, backward, replay):
        assert sorted(tuple(r)[:2] for r in df.collect()) == want


def test_conflicting_batches_only_flag_differing_rows(spark):
    rows = spark.createDataFrame([("a", 1, T1), ("a", 1, T1), ("b", 1, T2), ("b", 2, T2), (None, 1, T3), (None, 2, T3)], SCHEMA)
    assert [r[0] for r in I.conflicting_batches(rows, "k").collect()] == [T2]


def test_sync_columns_adds_drops_and_retypes(spark):
    target = spark.createDataFrame([("a", 1, "x")], "k string, v int, gone string")
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("k", T.StringType()), T.StructField("new", T.DateType())])
    out = I.sync_columns(target, schema)
    assert out.schema == schema
    assert tuple(out.first()) == (1, "a", None)


def test_versioned_table_commits_whole_versions(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = VersionedTable(spark, path)
    assert table.read() is None
    table.commit(spark.createDataFrame([("a", 1, T1)], SCHEMA), mark=T1)
    df2 = spark.createDataFrame([("a", 1, T1), ("b", 2, T2)], SCHEMA)
    table.commit(df2, mark=T2)
    df2.write.parquet(path + "/data-orphan-of-a-crashed-run")
    assert table.read().count() == 2
    assert table.head()["mark"] == T2 and table.head()["version"] == 2


FACT = "k string, fiscal_year int, fiscal_month int, v int, _loaded_at timestamp_ntz"


def period_files(path):
    """The data files of each period."""
    return {p.name.removeprefix("_period="): {f.name for f in p.glob("*.parquet")} for p in (path / "rows").glob("_period=*")}


def test_period_merge_rewrites_only_touched_periods(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path), "k")
    first = [("a", 2025, 1, 1, T1), ("b", 2025, 2, 2, T1), ("c", 2025, 3, 3, T1), ("n", None, None, 4, T1)]
    merge_into_periods(table, spark.createDataFrame(first, FACT), T1)
    before = period_files(tmp_path)
    change = spark.createDataFrame([("a", 2025, 2, 10, T2), ("d", 2025, 4, 5, T2)], FACT)
    want = [("a", 2025, 2, 10), ("b", 2025, 2, 2), ("c", 2025, 3, 3), ("d", 2025, 4, 5), ("n", None, None, 4)]
    for _ in range(2):
        merge_into_periods(table, change, T2)
        after = period_files(tmp_path)
        assert after["2025-03"] == before["2025-03"] and after["none"] == before["none"] and after["2025-02"] != before["2025-02"]
        assert sorted(tuple(r)[:4] for r in table.read().collect()) == want  # January has lost its only row
        assert table.mark() == T2


def test_a_run_that_was_cut_off_is_finished(spark, tmp_path, monkeypatch):
    table = PeriodTable(spark, str(tmp_path), "k")
    merge_into_periods(table, spark.createDataFrame([("a", 2025, 1, 1, T1)], FACT), T1)
    with monkeypatch.context() as crash:
        crash.setattr(PeriodTable, "_apply", lambda self, record: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_into_periods(table, spark.createDataFrame([("a", 2025, 2, 9, T2)], FACT), T2)
    assert [tuple(r)[:4] for r in PeriodTable(spark, str(tmp_path), "k").read().collect()] == [("a", 2025, 2, 9)]
    assert table.mark() == T2


def test_a_merge_takes_over_new_columns(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path), "k")
    merge_into_periods(table, spark.createDataFrame([("a", 2025, 1, 1, T1), ("b", 2025, 2, 2, T1)], FACT))
    added = spark.createDataFrame([("b", 2025, 2, 3, "new", T2)], FACT.replace("v int", "v int, note string"))
    untouched = period_files(tmp_path)["2025-01"]
    rows = merge_into_periods(table, added)
    assert rows.columns == added.columns and period_files(tmp_path)["2025-01"] == untouched
    assert sorted(tuple(r)[:5] for r in rows.collect()) == [("a", 2025, 1, 1, None), ("b", 2025, 2, 3, "new")]
    retyped = spark.createDataFrame([("c", 2025, 3, "x", T2)], "k string, fiscal_year long, fiscal_month long, note string, _loaded_at timestamp_ntz")
    rows = merge_into_periods(table, retyped)
    assert rows.schema == retyped.schema
    assert sorted(tuple(r)[:4] for r in rows.collect()) == [("a", 2025, 1, None), ("b", 2025, 2, "new"), ("c", 2025, 3, "x")]


def test_a_long_backlog_takes_few_runs(spark, tmp_path):
    loads = [(f"k{n % 5}", 2025, 1, n, datetime(2025, 1, n)) for n in range(1, 16)]
    staged = spark.createDataFrame(loads, "k string, fiscal_year int, fiscal_month int, v int, _loaded_at timestamp_ntz")
    table = PeriodTable(spark, str(tmp_path / "table"), "k")
    fact = run_until_current(table, staged, "k", lambda rows: rows, str(tmp_path / "rejects"), max_batches=1)
    assert sorted((r["k"], r["v"]) for r in fact.collect()) == [("k0", 15), ("k1", 11), ("k2", 12), ("k3", 13), ("k4", 14)]
    assert table.last_run()["run"] == 4  # of 1, 2, 4 and 8 loads


def test_each_run_reads_its_loads_once(spark, tmp_path):
    rows = [
        ("a", 2025, 1, 1, T1), ("b", 2025, 1, 2, T1), ("b", 2025, 1, 2, T1), (None, 2025, 1, 3, T1), ("z", 2025, 1, 4, None),
        ("a", 2025, 2, 5, T2), ("c", 2025, 2, 6, T2), ("c", 2025, 2, 7, T2), ("b", 2025, 3, 8, T3),
    ]
    spark.createDataFrame(rows, FACT).write.parquet(f"{tmp_path}/staged")
    plans = []

    def build(batch):
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString())
        return batch

    table = PeriodTable(spark, f"{tmp_path}/table", "k")
    fact = run_until_current(table, spark.read.parquet(f"{tmp_path}/staged"), "k", build, f"{tmp_path}/rejects", max_batches=1)
    assert sorted((r["k"], r["fiscal_month"], r["v"]) for r in fact.collect()) == [("a", 1, 1), ("b", 3, 8)]  # a load with two rows for c is left out
    assert table.mark() == T3 and len(plans) == 2
    assert all("InMemoryRelation" in plan for plan in plans)
    assert [r["v"] for r in spark.read.parquet(f"{tmp_path}/rejects/unkeyed").collect()] == [3]
    assert run_until_current(table, spark.read.parquet(f"{tmp_path}/staged"), "k", build, f"{tmp_path}/rejects", max_batches=1).count() == 2
    assert len(plans) == 2  # nothing was pending
