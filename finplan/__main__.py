"""Run one job from the command line.

    spark-submit --py-files finplan.zip finplan/__main__.py rpt_variance_analysis s3://finance/bronze --out s3://finance/reports/variance
    python -m finplan rpt_pnl_summary /data/finance --show 20

The job reads the tables under ROOT; with ``--out`` its result is written as
Parquet (replacing that folder), otherwise its first rows are printed.  Check
jobs (those in ``CHECK_JOBS``) exit with status 1
when any rule has failures, after the result is written, so a scheduler stops
the downstream steps.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from finplan.plans import jobs
from finplan.session import apply_recommended


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
        and name not in ("star", "dashboard")
    )


CHECK_JOBS = (
    "quality_report", "mart_quality_report", "source_quality_report", "star_schema_checks", "report_checks",
    "check_not_null", "check_unique", "check_accepted_values", "check_between",
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="finplan", description="Run one finplan job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet for every feed and lookup")
    parser.add_argument("--out", help="write the result here as Parquet (replacing the folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--target", help="folder in which a writing job keeps its tables from run to run")
    args = parser.parse_args(argv)
    spark = apply_recommended(SparkSession.builder.appName(f"finplan-{args.job}").getOrCreate())
    job = getattr(jobs, args.job)
    if args.target and "params" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables")
    result = job(spark, args.root, jobs.RunParameters(target=args.target)) if args.target else job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        result = spark.read.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job in CHECK_JOBS and result.filter("failures > 0").limit(1).count():
        print(f"{args.job}: some rules failed", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
