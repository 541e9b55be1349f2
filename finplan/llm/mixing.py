"""Mix the sources of a corpus to target weights, by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs of a source are taken first. What is left of the budget is
filled by Efraimidis-Spirakis sampling: each document draws an exponential key, divided by its quality weight, and
the smallest keys are taken until their words reach the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finplan.llm.scratch import saved
from finplan.operators.running import running_total

#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST_EPOCHS = 3
#: Targets of up to so many sources are sent to all tasks.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size), one row for each source, with the words to take from it as ``target``.

    The targets share the sum of all sizes by weight. A source gets ``most`` times its size at most, and
    what it leaves over is shared among the others by weight, until none is above its limit.
    """
    # NULL comes last.
    ordered = sizes.select("source", "source_size", F.col("source").isNull().alias("unnamed"), F.lit(1).alias("one"))
    placed = running_total(ordered, "one", ["unnamed", "source"], name="place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    placed = saved(placed.select("source", "source_size", weight.alias("weight")))
    limit = most * F.col("source_size")
    share, last = 0.0, None
    while share != last:
        limited = limit < F.lit(share) * F.col("weight")
        total, held, free = placed.agg(
            F.sum("source_size"), F.sum(F.when(limited, limit).otherwise(0)), F.sum(F.when(limited, 0).otherwise(F.col("weight")))
        ).first()
        share, last = ((total - held) / free if free else share), share
    return placed.select("source", "source_size", F.least(limit.cast("double"), F.lit(share) * F.col("weight")).alias("target"))


def sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """An exponential draw that depends on the id alone, divided by ``quality``: smaller keys are taken first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.when(quality > 0, quality).otherwise(1.0)


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: DataFrame | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``: how many of its words the mix takes.

    ``size`` counts the words of a text (NULL: 0). ``taken`` is a multiple of it, but for the last document
    that a source's budget reaches, which gives only the words that are still missing. So every source meets its target to a word.
    ``quality`` has positive sampling weights (doc_id, weight); documents without one weigh 1, and of several the greatest counts. The
    same documents always give the same mix. Rows with the same id draw the same key.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")
    # Texts are counted before anything is joined, so that none is shuffled.
    rows = saved(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"), words.alias("size")))
    weight = F.lit(1.0)
    if quality is not None:
        rated = quality.groupBy(F.col("doc_id").alias("__rated")).agg(F.max("weight").alias("__weight"))
        rows, weight = rows.join(rated, F.col("doc_id") == F.col("__rated"), "left"), F.col("__weight")
    rows = rows.select("doc_id", "source", "size", sampling_key(F.col("doc_id"), weight, seed).alias("key"))
    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    targets = targets.withColumnRenamed("source", "__source")
    if targets.count() <= BROADCAST_SOURCES:  # one source can have most documents
        targets = F.broadcast(targets)
    summed = running_total(rows, "size", ["key", "doc_id"], ["source"], "through")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("through") - F.col("size"))))
    return summed.join(targets, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken")
    )
