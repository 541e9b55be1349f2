"""The dashboard job on a copy of the tables whose lock table has no closed period."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from finplan.plans import jobs


def test_dashboard_is_empty_without_a_closed_period(spark, tiny):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in Path(tiny).glob("*.parquet"):
        if p.name != "period_locks.parquet":
            (Path(root) / p.name).symlink_to(p)
    locks = spark.read.parquet(f"{tiny}/period_locks.parquet").withColumn("period_status", F.lit("OPEN"))
    locks.write.parquet(f"{root}/period_locks.parquet")
    result = jobs.rpt_executive_dashboard(spark, root)
    assert result.count() == 0
    assert "budget_status" in result.columns
    assert jobs.executive_dashboard_for_period(spark, root).count() == 1
