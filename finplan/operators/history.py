"""What changed on ledger lines that were sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.functions.money import MONEY
from finplan.operators.lookups import bounded


def ledger_change_history(gl: DataFrame, locks: DataFrame) -> DataFrame:
    """One row for each version of a ledger line that differs from the one before it.

    A line has one version for each load it was in; if a load has several, the one greatest in its columns counts.
    Most lines never change, so their ids are ruled out by the hashes of their rows before whole rows are moved.
    """
    values = [c for c in gl.columns if c not in ("journal_id", "_source", "_loaded_at")]
    # The hash skips NULLs, so it also takes which columns are NULL.
    digest = F.xxhash64(*(x for c in values for x in (F.col(c), F.col(c).isNull())))
    keyed = gl.where("journal_id is not null")
    several = keyed.groupBy("journal_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low <> high")
    candidates = keyed.join(several.select("journal_id"), "journal_id", "left_semi")
    versions = candidates.groupBy("journal_id", "_loaded_at").agg(F.max(F.struct(*values)).alias("new"))
    in_order = Window.partitionBy("journal_id").orderBy("_loaded_at")
    versions = versions.withColumn("old", F.lag("new").over(in_order)).where("old is not null")
    differing = F.filter(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)), lambda c: c.isNotNull())
    changes = versions.withColumn("changed", differing).where(F.size("changed") > 0)
    for side in ("old", "new"):
        closed = locks.where("period_status = 'CLOSED'").groupBy(
            F.make_date("fiscal_year", "fiscal_month", F.lit(1)).alias(f"{side}_month")
        ).agg(F.min("closed_date").alias(f"{side}_closed"))
        changes = changes.join(bounded(closed), F.trunc(f"{side}.posting_date", "month") == F.col(f"{side}_month"), "left")
    late = lambda side: F.coalesce(F.col("_loaded_at") > F.col(f"{side}_closed").cast("timestamp_ntz"), F.lit(False))
    net = lambda side: (F.col(f"{side}.debit_amount") - F.col(f"{side}.credit_amount")).cast(MONEY).alias(f"{side}_net_amount")
    day = lambda side: F.col(f"{side}.posting_date").alias(f"{side}_posting_date")
    return changes.select(
        "journal_id", F.col("_loaded_at").alias("changed_at"), F.array_join("changed", ",").alias("changed_columns"),
        day("old"), day("new"), net("old"), net("new"), (late("old") | late("new")).alias("after_close"),
    )
