"""Matching of two records of the same event: bank lines with cash postings, and charges with receipts between companies."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finplan.functions.money import MONEY
from finplan.operators.incremental import latest_by_key

#: Days that a bank line and a posting without a common reference can lie apart.
DAYS_APART = 5
SERVED = f"bank_account string, net_amount {MONEY}, day date, is_line boolean, served long, earlier long"


def normal_code(code: Column) -> Column:
    """A reference without surrounding blanks and differences of case."""
    return F.upper(F.trim(code))


def bank_reconciliation(bank: DataFrame, postings: DataFrame, days_apart: int = DAYS_APART) -> DataFrame:
    """Each bank line and each cash posting once, paired where they record the same movement.

    A pair agrees in account and amount, and in its reference (REFERENCE) or else by dates at most
    ``days_apart`` days apart (AMOUNT). Lines choose in order of date and ``bank_ref``, each the earliest posting
    left. What stays alone is BANK_ONLY or BOOK_ONLY. Within one reference the n-th line therefore meets the
    n-th posting, which is a join on a number.
    """
    sides = [
        (latest_by_key(bank, "bank_ref"), "bank_ref", "txn_date", "reference"),
        (latest_by_key(postings, "journal_id"), "journal_id", "posting_date", "payment_ref"),
    ]
    both = None
    for n, (rows, key, day, reference) in enumerate(sides):
        unmatchable = F.col("bank_account").isNull() | F.col("net_amount").isNull() | F.col(reference).isNull()
        side = rows.select(
            F.lit(n).alias("side"),
            "bank_account",
            "net_amount",
            normal_code(F.col(reference)).alias("reference"),
            # Rows that no reference can match get a group of their own, so they never pile up in one task.
            F.when(unmatchable, F.concat(F.lit(f"{n}:"), F.col(key))).alias("alone"),
            F.col(day).alias("day"),
            F.col(key).alias("id"),
        )
        both = side if both is None else both.unionByName(side)
    group = ["bank_account", "net_amount", "reference", "alone"]
    turn = F.row_number().over(Window.partitionBy(*group, "side").orderBy(F.asc_nulls_last("day"), "id"))
    record = F.struct("id", "day")
    met = (
        both.withColumn("turn", turn)
        .groupBy(*group, "turn")
        .agg(F.max(F.when(F.col("side") == 0, record)).alias("line"), F.max(F.when(F.col("side") == 1, record)).alias("posting"))
    )
    paired = F.col("line").isNotNull() & F.col("posting").isNotNull()
    left = met.where(~paired).select(
        "bank_account", "net_amount", F.coalesce("line", "posting").alias("record"), F.col("line").isNotNull().alias("is_line")
    )
    return _shown(met.where(paired), "REFERENCE").unionByName(_shown(_met_by_amount(left, days_apart), "AMOUNT"))


def _shown(met: DataFrame, match_type: str) -> DataFrame:
    """Pairs of ``line`` and ``posting``, or one of them alone, in the columns of the reconciliation."""
    kind = F.when(F.col("posting").isNull(), "BANK_ONLY").when(F.col("line").isNull(), "BOOK_ONLY").otherwise(match_type)
    return met.select(
        F.col("line.id").alias("bank_ref"),
        F.col("posting.id").alias("journal_id"),
        kind.alias("match_type"),
        "bank_account",
        "net_amount",
        F.col("line.day").alias("txn_date"),
        F.col("posting.day").alias("posting_date"),
    )


def _met_by_amount(left: DataFrame, days_apart: int) -> DataFrame:
    """Bank lines and postings of one account and amount, paired by date.

    All wait equally long, and whoever waits longest is served first. So how many lines and postings of a day
    find a partner follows from the numbers of both on each day, the first of a day find one, and the n-th
    line with a partner has the n-th such posting. Only these daily numbers are walked through in order;
    the rows themselves meet in a join on n, however many share one account and amount.
    """
    group = ["bank_account", "net_amount"]
    rows = left.withColumn("day", F.col("record.day"))
    daily = (
        rows.dropna(subset=[*group, "day"])
        .groupBy(*group, "day")
        .agg(F.count_if("is_line").alias("lines"), F.count_if(~F.col("is_line")).alias("postings"))
    )
    served = daily.repartition(*group).sortWithinPartitions(*group, "day").mapInArrow(_serve_days(days_apart), SERVED)
    place = F.row_number().over(Window.partitionBy(*group, "day", "is_line").orderBy("record.id"))
    numbered = rows.join(served, [*group, "day", "is_line"], "left").withColumn("place", place)
    numbered = numbered.withColumn("n", F.when(F.col("place") <= F.col("served"), F.col("earlier") + F.col("place")))
    alone = F.when(F.col("n").isNull(), F.struct("is_line", "record.id")).alias("alone")
    return numbered.groupBy(*group, "n", alone).agg(
        F.max(F.when(F.col("is_line"), F.col("record"))).alias("line"),
        F.max(F.when(~F.col("is_line"), F.col("record"))).alias("posting"),
    )


def _serve_days(days_apart: int):
    """For the lines and the postings of each day, how many find a partner, and how many pairs come before theirs.

    Days arrive in order for each account and amount. Of lines and postings only one kind waits at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(SERVED))

    def serve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[dict] = deque()
        group, pairs = None, 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                lines, postings = row.pop("lines"), row.pop("postings")
                if (row["bank_account"], row["net_amount"]) != group:
                    done += waiting
                    waiting.clear()
                    group, pairs = (row["bank_account"], row["net_amount"]), 0
                while waiting and (row["day"] - waiting[0]["day"]).days > days_apart:
                    done.append(waiting.popleft())
                for is_line, free in ((False, postings), (True, lines)):
                    own = {**row, "is_line": is_line, "free": free, "served": 0, "earlier": pairs}
                    while own["free"] and waiting and waiting[0]["is_line"] != is_line:
                        first = waiting[0]
                        both = min(own["free"], first["free"])
                        for side in (own, first):
                            side["earlier"] = side["earlier"] if side["served"] else pairs
                            side["served"] += both
                            side["free"] -= both
                        pairs += both
                        if not first["free"]:
                            done.append(waiting.popleft())
                    (waiting if own["free"] else done).append(own)
            yield pa.RecordBatch.from_pylist([d for d in done if d["served"]], schema)
        yield pa.RecordBatch.from_pylist([d for d in waiting if d["served"]], schema)

    return serve


def intercompany_reconciliation(charges: DataFrame, receipts: DataFrame) -> DataFrame:
    """What companies charged each other against what the receivers booked, per pair of companies and month.

    ``charges`` is staged intercompany postings, ``receipts`` the receivers' bookings; those without an id or between
    fewer than two companies are left out. ``unreceived_php`` are charges that no receipt quotes in any month,
    ``unsent_php`` receipts that quote no charge. The open difference adds up over the months; postings
    without a date are a group of their own outside that sum.
    """
    known = receipts.where("receipt_id is not null and from_subsidiary <> to_subsidiary")
    quoted = normal_code(F.col("intercompany_id")).alias("quoted")
    sides = [latest_by_key(charges, "intercompany_id"), latest_by_key(known, "receipt_id")]
    rows = None
    for n, side in enumerate(sides):
        other = sides[1 - n].select(normal_code(F.col("intercompany_id")).alias("other")).where("other is not null").distinct()
        part = side.select(
            "from_subsidiary",
            "to_subsidiary",
            F.year("posting_date").alias("fiscal_year"),
            F.month("posting_date").alias("fiscal_month"),
            F.coalesce("amount_php", F.lit(0)).alias("amount"),
            quoted,
            F.lit(n).alias("side"),
        ).join(other, F.col("quoted") == F.col("other"), "left")
        rows = part if rows is None else rows.unionByName(part)

    def total(side: int, chosen: Column | None = None) -> Column:
        mine = F.col("side") == side
        return F.sum(F.when(mine if chosen is None else mine & chosen, F.col("amount")).otherwise(0)).cast(MONEY)

    alone = F.col("other").isNull()
    sums = rows.groupBy("from_subsidiary", "to_subsidiary", "fiscal_year", "fiscal_month").agg(
        total(0).alias("charged_php"),
        total(1).alias("received_php"),
        total(0, alone).alias("unreceived_php"),
        total(1, alone).alias("unsent_php"),
    )
    sums = sums.withColumn("difference_php", (F.col("charged_php") - F.col("received_php")).cast(MONEY))
    dated = F.col("fiscal_year").isNotNull()
    so_far = Window.partitionBy("from_subsidiary", "to_subsidiary").orderBy("fiscal_year", "fiscal_month")
    carried = F.sum(F.when(dated, F.col("difference_php"))).over(so_far)
    return sums.withColumn("open_difference_php", F.when(dated, carried).cast(MONEY))
