"""What the monthly close reads, and how it finds its files and counts what it writes."""

from collections import Counter

from pyspark.sql import functions as F

from finplan.plans import core
from finplan.plans.star import Star
from finplan.plans.storage import VersionedTable, exists


def test_tables_are_counted_as_they_are_written(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2025), (1, 2025), (None, None)], "id int, year int")
    for name, df, parts in (("plain", rows, None), ("parts", rows, ["year"]), ("empty", rows.limit(0), None)):
        count = core.write_counted(spark, df, f"{tmp_path}/{name}", parts)
        assert count == VersionedTable(spark, f"{tmp_path}/{name}").read().count() == df.count(), name


def test_reports_start_from_stored_lines(spark, odd, tmp_path):
    star = Star(spark, odd)
    expected = {name: getattr(star, name).collect() for name in ("rpt_variance_analysis", "rpt_forecast_accuracy")}
    assert all(expected.values())
    again = Star(spark, odd)
    again.stored_lines = VersionedTable(spark, f"{tmp_path}/lines").commit(star.report_lines)
    for name, rows in expected.items():
        report = getattr(again, name)
        assert Counter(report.collect()) == Counter(rows), name
        assert not [f for f in report.inputFiles() if "gl_lines" in f], name
    one = again.variance("RF2").agg(F.sum("forecast_php")).first()
    assert one == Star(spark, odd).variance("RF2").agg(F.sum("forecast_php")).first()


def test_stored_facts_keep_periods_and_rows(spark, odd, tmp_path):
    star = Star(spark, odd)
    core.build_core_tables(star, str(tmp_path), ("fct_gl_actuals",))
    fact = core.stored_fact(star, str(tmp_path), "fct_gl_actuals")
    columns = star.fct_gl_actuals.columns
    assert {f.name: f.dataType for f in fact.schema} == {f.name: f.dataType for f in star.fct_gl_actuals.schema}
    assert Counter(fact.select(columns).collect()) == Counter(star.fct_gl_actuals.collect())


def test_a_path_exists_if_it_has_files(spark, tmp_path):
    (tmp_path / "nothing" / "deeper").mkdir(parents=True)
    (tmp_path / "feed.csv").mkdir()
    (tmp_path / "feed.csv" / "part-0.csv").touch()
    (tmp_path / "one.csv").write_text("a,b\n")
    spark.sparkContext.setJobGroup("looking for files", "")
    try:
        found = [exists(spark, f"{tmp_path}/{name}") for name in ("missing", "nothing", "feed.csv", "one.csv")]
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("looking for files")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == [False, False, True, True]
