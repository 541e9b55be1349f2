"""Data-quality rules on rows made up for the test."""

import pytest

from finplan.operators import quality as Q
from finplan.plans import jobs


def test_each_kind_of_rule_counts_its_failures(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 13), ("A", None), (None, 0), (None, 12), ("b ", 5)], "code string, month int")
    rules = [Q.unique("t", "code"), *Q.not_null("t", "code", "month"), Q.accepted("t", "code", "a", "b"), Q.between("t", "month", 1, 12)]
    found = {(r.rule_type, r.column_name): r.failures for r in Q.evaluate(rules, {"t": rows}).collect()}
    assert found == {
        ("unique", "code"): 1, ("not_null", "code"): 2, ("not_null", "month"): 1, ("accepted_values", "code"): 2, ("range", "month"): 2}
    empty = {r.failures for r in Q.evaluate(rules, {"t": rows.limit(0)}).collect()}
    assert empty == {0}


def test_a_failing_rule_raises_after_the_report_is_written(spark, tmp_path):
    report = spark.createDataFrame([("unique", "t", "code", 1)], "rule_type string, table_name string, column_name string, failures long")
    with pytest.raises(Q.DataQualityError):
        jobs.publish_quality_report(report, str(tmp_path / "r"), fail_on_violation=True)
    assert spark.read.parquet(str(tmp_path / "r")).count() == 1


def test_reports_carry_known_flags(spark, tiny):
    found = {(r.table_name, r.column_name, r.rule_type): r.failures for r in jobs.report_checks(spark, tiny).collect()}
    assert len(found) == len(Q.REPORT_RULES)
    assert all(n == 0 for (_, _, kind), n in found.items() if kind == "accepted_values")
