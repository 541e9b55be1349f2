"""Whole-pipeline jobs: rebuild the core tables, publish views, run the monthly close."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.operators import close as C
from finplan.operators import quality as Q
from finplan.operators import reports as R
from finplan.plans import bronze as BZ
from finplan.plans import control
from finplan.plans import views as V
from finplan.plans.star import Star
from finplan.plans.storage import VersionedTable, exists
from finplan.sources.schemas import FEEDS

COUNT_REPORT = "table_name string, rows bigint"
CLOSE_REPORT = (
    "missing_feeds int, bronze_rows bigint, ledger_rows bigint, late_postings bigint, "
    "fiscal_year int, fiscal_month int, total_revenue decimal(18,2), net_income decimal(18,2)"
)
DIMENSIONS = ("dim_date", "dim_account", "dim_cost_center", "dim_subsidiary", "dim_scenario", "dim_employee")
FACTS = ("fct_gl_actuals", "fct_budget", "fct_forecast", "fct_cash_flow", "fct_ap_ar", "fct_intercompany")
STAGING = (
    "stg_gl_actuals",
    "stg_budget",
    "stg_forecast",
    "stg_bank_statements",
    "stg_manual_adjustments",
    "stg_employee_roster",
    "stg_ap_ar",
    "stg_intercompany",
)
#: Facts whose rows depend on one staged row and the lookups, so that new rows can be added to them. Ageing changes fct_ap_ar daily.
GROWING_FACTS = ("fct_gl_actuals", "fct_budget", "fct_forecast", "fct_cash_flow", "fct_intercompany")
REPORTS = (
    "rpt_variance_analysis",
    "rpt_pnl_summary",
    "rpt_cost_center_variance",
    "rpt_cash_flow_statement",
    "rpt_forecast_accuracy",
    "rpt_subsidiary_consolidation",
    "rpt_executive_dashboard",
)
# Facts are laid out by fiscal period so period reports read only their months.
PARTITIONS = {
    "fct_gl_actuals": ["fiscal_year", "fiscal_month"],
    "fct_budget": ["fiscal_year"],
    "fct_forecast": ["fiscal_year"],
}


def core_frame(star: Star, name: str) -> DataFrame:
    dims = star.dims
    if name == "dim_date":
        return dims.date
    if name == "dim_account":
        return dims.account
    if name == "dim_cost_center":
        return dims.cost_center
    if name == "dim_subsidiary":
        return dims.subsidiary
    return getattr(star, name)


def write_counted(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Commit ``df`` as the new version of the table at ``path``; return its row count, taken while it is written."""
    written = Observation()
    VersionedTable(spark, path, partition_by).commit(df, written=written)
    return written.get["rows"]


def stored_fact(star: Star, core_root: str, name: str) -> DataFrame:
    """A fact as ``build_core_tables`` stored it last."""
    table = VersionedTable(star.spark, f"{core_root}/{name}")
    return star.spark.read.schema(core_frame(star, name).schema).parquet(f"{table.path}/{table.head()['folder']}")


def build_core_tables(star: Star, core_root: str, names: tuple[str, ...] = DIMENSIONS + FACTS) -> DataFrame:
    """Rebuild dimensions and facts, all by default, whole under ``core_root``.

    Returns one row per table with its row count.
    """
    counts = []
    for name in names:
        path = f"{core_root}/{name}"
        counts.append((name, write_counted(star.spark, core_frame(star, name), path, PARTITIONS.get(name))))
    return star.spark.createDataFrame(counts, COUNT_REPORT)


def lookup_state(star: Star) -> str:
    """A name for the settings and the lookup rows that facts take their keys, rates and signs from."""
    found = [star.settings]
    for name in ("accounts", "cost_centers", "fx_rates"):
        row = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")  # a sum of longs could overflow
        found += star.tables.table(name).agg(F.sum(row), F.count("*")).first()
    return hashlib.sha256(repr(found).encode()).hexdigest()[:16]


def add_to_facts(star: Star, arrived: Star, core_root: str, month: str) -> dict[str, DataFrame]:
    """Add the rows that came in with one month's close to the facts; returns the facts.

    ``arrived`` has only the new feed rows, ``star`` all. Each close writes a folder of its own, which it replaces when it is repeated.
    If the lookups or settings have changed, keys and amounts of old rows have, too, and the facts are built anew.
    """
    state = lookup_state(star)
    kept = VersionedTable(star.spark, f"{core_root}/built_anew")
    last = kept.head() and kept.read().first()
    since = last["month"] if last and last["state"] == state else month
    facts = {}
    for name in GROWING_FACTS:
        rows = core_frame(star if since == month else arrived, name)
        folder = f"{core_root}/{name}/{since}-{state}"
        # Period reports skip the row groups of other months.
        in_order = rows.sortWithinPartitions(*(c for c in ("fiscal_year", "fiscal_month") if c in rows.columns))
        in_order.write.mode("overwrite").parquet(f"{folder}/{month}")
        facts[name] = star.spark.read.schema(rows.schema).option("recursiveFileLookup", True).parquet(folder)
    if since == month:
        kept.commit(star.spark.createDataFrame([(month, state)], "month string, state string"))
    return facts


def count_all(frames: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """Row counts of several DataFrames, computed in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_column), "rows") for n, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_report_views(star: Star) -> DataFrame:
    """Register the staging views and reports as SQL views under their own names.

    They follow the stored tables: rows that are loaded later show in the next query, and the dashboard moves on
    when a month is closed. Returns each view's row count.
    """
    spark, tables, settings = star.spark, star.tables, star.settings
    as_of = f"DATE '{star.as_of}'" if star.as_of else "current_date()"
    spark.sql(V.PERCENT)
    views = V.staging_views(tables, settings, as_of) | V.shared_views(tables, settings) | V.report_views(tables, settings)
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return count_all({name: spark.table(name) for name in STAGING + REPORTS}, "view_name")


def run_monthly_close(
    spark: SparkSession,
    feed_dir: str,
    seed_dir: str,
    locks_path: str,
    out_root: str,
    loaded_at: datetime,
    as_of: date | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """One job from CSV files to reports: load, stage, build, report, check.

    Feeds are appended to bronze and lookups replaced; the core tables are
    rebuilt, and reports and checks read the stored facts; ledger, budget and
    forecast are summed once for the variance and forecast accuracy reports;
    the variance report is written once and the reports that derive
    from it read the stored copy; the quality report is written last, and
    failing rules do not stop the run.  Returns one row per table or view
    produced, with its row count.
    """
    bronze_root, lookup_root = f"{out_root}/bronze", f"{out_root}/lookups"
    loads = BZ.load_bronze(spark, feed_dir, bronze_root, loaded_at).collect()
    BZ.load_seeds(spark, seed_dir, lookup_root)
    paths = {feed: f"{bronze_root}/{feed}" for feed in FEEDS}
    paths.update({name: f"{lookup_root}/{name}" for name in ("accounts", "cost_centers", "fx_rates")})
    paths["period_locks"] = locks_path
    star = Star(spark, out_root, settings, as_of, paths)

    counts: list[tuple[str, int]] = [(r["feed"], r["rows_loaded"]) for r in loads]
    for name in STAGING:
        getattr(star, name).createOrReplaceTempView(name)
    staging = count_all({name: spark.table(name) for name in STAGING}).collect()
    counts += [(r["table_name"], r["rows"]) for r in staging]
    counts += [(r["table_name"], r["rows"]) for r in build_core_tables(star, f"{out_root}/core").collect()]
    ledger, cash, intercompany = (
        stored_fact(star, f"{out_root}/core", name) for name in ("fct_gl_actuals", "fct_cash_flow", "fct_intercompany")
    )

    reports = f"{out_root}/reports"
    star.stored_lines = VersionedTable(spark, f"{reports}/report_lines").commit(star.report_lines)

    def stored(name: str) -> DataFrame:
        return VersionedTable(spark, f"{reports}/{name}").read()

    def report(name: str, df: DataFrame) -> None:
        counts.append((name, write_counted(spark, df, f"{reports}/{name}")))

    report("rpt_variance_analysis", star.rpt_variance_analysis)
    variance = stored("rpt_variance_analysis")
    report("rpt_pnl_summary", R.rpt_pnl_summary(variance))
    report("rpt_cost_center_variance", R.rpt_cost_center_variance(variance))
    report("rpt_cash_flow_statement", R.rpt_cash_flow_statement(cash, star.dims))
    report("rpt_forecast_accuracy", star.rpt_forecast_accuracy)
    report("rpt_subsidiary_consolidation", R.rpt_subsidiary_consolidation(stored("rpt_pnl_summary"), intercompany))
    latest = C.latest_closed_period(star.tables.period_locks)
    report("rpt_executive_dashboard", R.rpt_executive_dashboard(variance, cash, latest, settings))
    for name in REPORTS:
        stored(name).createOrReplaceTempView(name)

    rules = Q.evaluate(Q.ALL_RULES, lambda n: ledger if n == "fct_gl_actuals" else star.tables.table(n))
    quality = Q.quality_report(rules, C.late_postings(ledger, star.tables.period_locks))
    counts.append(("quality_report", write_counted(spark, quality, f"{out_root}/quality_report")))
    return spark.createDataFrame(counts, COUNT_REPORT)


def continue_monthly_close(
    spark: SparkSession,
    feed_dir: str,
    lookups: dict[str, str],
    out_root: str,
    closing: tuple[int, int],
    closed_on: date,
    closed_by: str,
    as_of: date | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Load what arrived since the last close, bring the core tables up to date and close a month.

    Bronze, core and lock tables under ``out_root`` stay between runs, and only new rows are added to most facts. Months are
    closed in order; the last close can be repeated. ``feed_dir`` has one CSV file for each feed with
    new rows, whose last field is their load time; missing feeds are skipped with a warning. ``lookups`` has the paths of the
    lookup tables and of the lock table to start from. Returns one row: feeds without a file, rows in
    all bronze tables and in the ledger fact, late postings, and the dashboard's figures for the latest closed month.
    """
    month = "{:04d}-{:02d}".format(*closing)
    missing = sum(not exists(spark, f"{feed_dir}/{feed}.csv") for feed in FEEDS)
    loaded_at = datetime.combine(closed_on, datetime.min.time())
    BZ.load_bronze(spark, feed_dir, f"{out_root}/bronze/{month}", loaded_at, reset=True, own_load_time=True)
    locks = control.lock_table(spark, f"{out_root}/period_locks", spark.read.parquet(lookups["period_locks"]))
    control.close_locked_period(locks, *closing, closed_on, closed_by)
    lookups = {**lookups, "period_locks": f"{locks.path}/{locks.head()['folder']}"}
    star, arrived = (
        Star(spark, out_root, settings, as_of, {**lookups, **{feed: f"{out_root}/bronze/{months}/{feed}" for feed in FEEDS}})
        for months in ("*", month)
    )
    build_core_tables(star, f"{out_root}/core", tuple(n for n in DIMENSIONS + FACTS if n not in GROWING_FACTS))
    ledger = add_to_facts(star, arrived, f"{out_root}/core", month)["fct_gl_actuals"]
    bronze = count_all({feed: star.tables.table(feed) for feed in FEEDS}).agg(F.sum("rows")).first()[0]
    late = C.late_postings(ledger, star.tables.period_locks).agg(F.coalesce(F.sum("late_postings"), F.lit(0))).first()[0]
    latest = C.latest_closed_period(star.tables.period_locks).first()
    shown = star.executive_dashboard((latest["fiscal_year"], latest["fiscal_month"])).first()
    figures = [shown[name] if shown else None for name in ("fiscal_year", "fiscal_month", "total_revenue", "net_income")]
    return spark.createDataFrame([(missing, bronze, ledger.count(), late, *figures)], CLOSE_REPORT)
