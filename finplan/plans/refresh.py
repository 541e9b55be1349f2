"""Period results kept current by redoing only the periods whose ledger lines changed."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finplan.config import DEFAULT, Settings
from finplan.functions.money import MONEY
from finplan.functions.timestamps import ntz
from finplan.operators import facts as X
from finplan.operators.dimensions import Dimensions
from finplan.operators.lookups import left_lookup
from finplan.plans.periods import PeriodTable, fiscal_period

KEY = "journal_id"
#: Day of the month on which a run takes what was loaded before it.
RUN_DAY = 10
PERIOD = ("fiscal_year", "fiscal_month")
#: Account types that reduce net income.
COSTS = ("COGS", "OpEx", "Finance Cost", "Tax")


def run_date(loaded: Column) -> Column:
    """The first run after a load time."""
    return F.date_add(F.add_months(F.trunc(F.date_sub(loaded, RUN_DAY - 1), "month"), 1), RUN_DAY - 1)


def stored_lines(staged: DataFrame, dims: Dimensions, fx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Staged ledger lines, with what was sent in one column, their period, peso amount and type of account."""
    sent = F.struct(*(c for c in staged.columns if c not in (KEY, "_loaded_at"))).alias("sent")
    lines = X.with_reporting_amount(staged.withColumn("sent", sent), dims, fx, settings=settings).drop("account_type")
    lines = left_lookup(lines, dims.account, [("gl_account", "gl_account_code")], ["account_type"], "_t_")
    return lines.select(KEY, "_loaded_at", "sent", *PERIOD, "account_type", "net_amount_php")


def changed_lines(lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The ``lines`` that differ from what their id had before their ``run_date``, with the period and amount of that as ``old``.

    Of several lines that an id has for one run, the latest counts. Lines that a later run changes again are ``replaced``.
    """
    if stored is not None:
        known = stored.join(lines.select(KEY), KEY, "left_semi")
        lines = lines.unionByName(known.withColumn("run_date", F.lit(None).cast("date")))
    by_id = Window.partitionBy(KEY).orderBy("_loaded_at", "sent")
    latest = lines.withColumn("next", F.lead("run_date").over(by_id)).where("not next <=> run_date").drop("next")
    versions = latest.withColumn("before", F.lag("sent").over(by_id)).where("before is null or not sent <=> before").drop("before")
    old = F.lag(F.struct(*PERIOD, "account_type", "net_amount_php")).over(by_id)
    return versions.withColumns({"old": old, "replaced": F.lead(KEY).over(by_id).isNotNull()}).where("run_date is not null")


def count_changes(changed: DataFrame) -> DataFrame:
    """Lines that each period gained, lost and kept with other values in each run, and by how much its profit changed."""
    names = ("added", "removed", "changed")
    now, old = F.struct(*PERIOD, "account_type", "net_amount_php"), F.col("old")
    moved = old.isNull() | ~F.struct(*PERIOD).eqNullSafe(F.struct(*(old[c] for c in PERIOD)))
    entry = lambda line, sign, *flags: F.struct(
        *(line[c].alias(c) for c in (*PERIOD, "account_type")), (sign * line["net_amount_php"]).cast(MONEY).alias("net_amount_php"),
        *(f.cast("long").alias(n) for n, f in zip(names, flags)),
    )
    no = F.lit(False)
    gained, lost = entry(now, 1, moved, no, ~moved), entry(old, -1, no, moved, no)
    sides = F.when(old.isNull(), F.array(gained)).otherwise(F.array(gained, lost))
    totals = (F.sum(n).alias(f"lines_{n}") for n in names)
    return changed.select("run_date", F.inline(sides)).groupBy("run_date", *PERIOD).agg(*totals, *profit_sums())


def profit_sums() -> list[Column]:
    """Revenue and net income as sums over ledger lines."""
    amount = F.col("net_amount_php")
    of = lambda *types: F.sum(F.when(F.col("account_type").isin(*types), amount).otherwise(0))
    return [of("Revenue").cast(MONEY).alias("revenue"), (of("Revenue") - of(*COSTS)).cast(MONEY).alias("net_income")]


def profit(lines: DataFrame) -> DataFrame:
    """Revenue and net income of each period."""
    return lines.groupBy(*PERIOD).agg(*profit_sums())


def profit_after_runs(counts: DataFrame, before: DataFrame | None) -> DataFrame:
    """``counts`` with each period's profit after the run instead of its change; ``before`` has the profit before all of them."""
    if before is not None:
        counts = counts.unionByName(before, allowMissingColumns=True)
    so_far = Window.partitionBy(*PERIOD).orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(MONEY) for c in ("revenue", "net_income")}
    return counts.withColumns(sums).where("run_date is not null")


def refresh_periods(ledger: PeriodTable, results: str, lines: DataFrame, run: date) -> None:
    """Take the ``lines`` (see ``stored_lines``) loaded before ``run`` that no earlier run took, and redo the periods they change.

    ``ledger`` keeps the latest line of each journal id, and the folder ``results`` one row for each run and period that
    changed. If different lines of an id have the same load time, the one greatest in what was sent counts. Lines sent again
    with the same values change nothing, and keep the load time that they have. Lines without an id are left out.

    Monthly runs that were missed are made up for together: each has its own results, and its changed lines in a folder of
    its own beside the ledger's rows, but the periods of the ledger are written once.

    The ledger is written last, so a run that was cut off can be repeated; one that was finished finds nothing to do.
    """
    mark, end = ledger.mark(), datetime.combine(run, time())
    if mark is not None and mark >= end:
        return
    new = lines.where(F.col("_loaded_at") < ntz(end))
    if mark is not None:
        new = new.where(F.col("_loaded_at") >= ntz(mark))
    stored = ledger.read()
    changed = changed_lines(new.withColumn("run_date", F.least(run_date(F.col("_loaded_at")), F.lit(run))), stored)
    replace_runs(changed.hint("rebalance", "run_date"), f"{ledger.path}/changes")
    changed = ledger.spark.read.schema(changed.schema).parquet(f"{ledger.path}/changes").where(F.col("run_date") <= F.lit(run))
    if mark is not None:
        changed = changed.where(F.col("run_date") > F.lit(mark.date()))
    counts = count_changes(changed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        periods = [r[0] for r in counts.select(fiscal_period()).distinct().collect()]
        rows = changed.where("not replaced").select(lines.columns)
        before = None
        if periods and stored is not None:
            touched = ledger.read(periods)
            before = profit(touched)
            rows = touched.join(changed.select(KEY), KEY, "left_anti").unionByName(rows)
        if periods:
            replace_runs(profit_after_runs(counts, before).coalesce(1), results)
        ledger.replace(rows, periods, end)
    finally:
        counts.unpersist()


def replace_runs(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a folder for each run, in place of what a cut-off attempt left there."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(folder)
