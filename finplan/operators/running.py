"""Running totals over tables of any size, in range partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.plans.storage import saved


def running_total(rows: DataFrame, value: str, order: list[str], keys: list[str] | None = None, name: str = "total") -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``keys`` up to this one, as column ``name``.

    Rows that are equal in ``order`` all have the total after the last of them. NULL is a key like any other and
    comes first in an order; a NULL value adds nothing.

    The rows are sorted into range partitions, so a key that most of them have is spread over many tasks. Each range has
    its own running totals, and the totals of the ranges before it are added. The ranges are drawn from a
    sample, and would differ if they were drawn again, so the sorted rows are kept in the shared folder.
    """
    keys = keys or []
    ranged = saved(rows.repartitionByRange(*keys, *order).withColumn("__range", F.spark_partition_id()))
    within = Window.partitionBy("__range", *keys).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each range and key: as many as there are ranges and keys together.
    sums = ranged.groupBy("__range", *keys).agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    renamed = [F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]
    offsets = sums.select(F.col("__range").alias("__from"), *renamed, F.sum("__sum").over(before).alias("__before"))
    same = F.col("__range") == F.col("__from")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"__key_{i}"))
    summed = ranged.withColumn("__here", F.sum(value).over(within)).join(offsets, same)
    total = F.coalesce("__here", F.lit(0)) + F.coalesce("__before", F.lit(0))
    return summed.select(*rows.columns, total.alias(name))
