"""The command-line entry runs a job and writes its result."""

import tempfile

from finplan.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, tiny):
    assert "rpt_variance_analysis" in job_names() and "star" not in job_names()
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/latest"
    main(["latest_closed_period", tiny, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1


def test_cli_signals_failing_checks(spark, tiny):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/checks"
    assert main(["check_unique", tiny, "--out", out]) == 1
    assert spark.read.parquet(out).count() == 5
