"""How filters of a corpus interact: what each removes alone, after others, and in every order.

Documents are dealt out in ranges of their ids. In each range, every part of the corpus (a language, say)
has a sorted list for each filter with the places of the documents that fail it. How many
documents a set of filters removes is the size of the union of their lists, and sizes of ranges add up. All
figures of a report follow from these sizes, so no order of filters is ever run over the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from finplan.llm.scratch import saved


def text_failures(text: Column) -> dict[str, Column]:
    """For each rule of thumb about a text, whether ``text`` (NULL: empty) fails it."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "short": F.size(words) < 200,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "shouting": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "symbols": text.rlike(r"[#$%&*|]"),
    }


def first_of_copies(rows: DataFrame, doc_id: str, digest: str, name: str) -> DataFrame:
    """``rows`` with ``name``: whether a smaller ``doc_id`` has the same ``digest``.

    The join is on id and digest together, so many copies of one text are no hot key. Rows without an id are no copies.
    """
    first = rows.groupBy(F.col(digest).alias("__digest")).agg(F.min(doc_id).alias("__first")).where("__first is not null")
    joined = rows.join(first, (F.col(digest) == F.col("__digest")) & (F.col(doc_id) == F.col("__first")), "left")
    return joined.select(*rows.columns, (F.col(doc_id).isNotNull() & F.col("__first").isNull()).alias(name))


def posting_lists(rows: DataFrame, doc_id: str, part: str, filters: list[str], marks: list[str]) -> DataFrame:
    """(part, ids, fails, marked): for each range of ids and part its documents, and who fails or is marked.

    ``filters`` and ``marks`` are boolean columns (NULL: false). ``ids`` are the documents of the part in the range, in order;
    ``fails`` and ``marked`` have for each filter and mark the sorted places in ``ids``. Every row is a document, repeated and NULL ids too.
    """
    flags = [*filters, *marks]
    source = rows.select(
        F.col(doc_id).alias("id"), F.col(part).alias("part"), *(F.coalesce(F.col(c), F.lit(False)).alias(f"f{i}") for i, c in enumerate(flags))
    )

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("id"), batch.column("part").dictionary_encode()
            codes = parts.indices.fill_null(len(parts.dictionary)).to_numpy()
            failed = [batch.column(f"f{i}").to_numpy(zero_copy_only=False) for i in range(len(flags))]
            found = []
            for code in np.unique(codes):
                own = np.flatnonzero(codes == code)
                lists = [np.flatnonzero(f[own]) for f in failed]
                name = parts.dictionary[code].as_py() if code < len(parts.dictionary) else None
                found.append((name, ids.take(pa.array(own)), lists[: len(filters)], lists[len(filters) :]))
            columns = list(zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow_types, strict=True)], ["part", "ids", "fails", "marked"])

    places = pa.list_(pa.list_(pa.int32()))
    id_type = source.schema["id"].dataType
    arrow_types = [pa.string(), pa.list_(to_arrow_type(id_type)), places, places]
    schema = f"part string, ids array<{id_type.simpleString()}>, fails array<array<int>>, marked array<array<int>>"
    return source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(collect, schema)


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Two sorted lists merged, each value once.

    The values of the shorter list are sought in the longer one, each from where the last was found, so
    long runs without a match are leapt over.
    """
    short, long = sorted((a, b), key=len)
    at = np.searchsorted(long, short)
    new = np.append(long, -1)[at] != short
    return np.insert(long, at[new], short[new])


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The values that are in both sorted lists."""
    short, long = sorted((a, b), key=len)
    return short[np.append(long, -1)[np.searchsorted(long, short)] == short]


def union_sizes(lists: DataFrame, filters: int, marks: int) -> DataFrame:
    """(part, removed_by, documents, n, n0, n1, ...): how many documents each set of filters removes from a part.

    ``removed_by`` is the set as a number with one bit for each filter. ``n0`` counts the removed documents that have the
    first mark, and so on; ``documents`` are all of the part.
    """
    sizes = ["n", *(f"n{i}" for i in range(marks))]

    def merge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                counts = []
                for chosen in (None, *row.marked):
                    failing = [f if chosen is None else common(f, chosen) for f in row.fails]
                    unions = [np.zeros(0, np.int32)]
                    for members in range(1, 1 << filters):
                        last = members.bit_length() - 1
                        unions.append(union(unions[members ^ (1 << last)], failing[last]))
                    counts.append([len(u) for u in unions])
                found += [(row.part, members, row.documents, *n) for members, n in enumerate(zip(*counts, strict=True))]
            yield pd.DataFrame(found, columns=["part", "removed_by", "documents", *sizes])

    schema = "part string, removed_by int, documents long, " + ", ".join(f"{s} long" for s in sizes)
    counted = lists.select("part", F.size("ids").alias("documents"), "fails", "marked").mapInPandas(merge, schema)
    return counted.groupBy("part", "removed_by").agg(*(F.sum(c).alias(c) for c in ("documents", *sizes)))


def audit_orders(sizes: DataFrame, names: str, marks: list[str]) -> DataFrame:
    """What each filter does at each place of every order, from the sizes of ``union_sizes``.

    ``names`` has one letter for each filter. Rows are (part, filter_order, step, kept, removed, redundant, unique_fails,
    ``<mark>_lost`` for each mark, shapley); the step's filter is the letter at its place. ``redundant`` fail the filter but were removed before it,
    ``unique_fails`` fail no other filter, and ``shapley`` is what the filter removes in all orders together.
    """
    every = (1 << len(names)) - 1
    steps = [
        ("".join(order), i + 1, sum(1 << names.index(f) for f in order[:i]), 1 << names.index(order[i]))
        for order in permutations(names)
        for i in range(len(names))
    ]
    steps = sizes.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    columns = ["documents", "n", *(f"n{i}" for i in range(len(marks)))]
    found = sizes.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("removed_by", F.struct(*columns)))).alias("sizes"))
    found = found.select("part", "sizes", F.explode(F.map_keys("sizes")).alias("before")).join(F.broadcast(steps), "before")
    size = lambda members, column="n": F.col("sizes")[members][column]
    before, own = F.col("before"), F.col("own")
    after = before.bitwiseOR(own)
    removed = size(after) - size(before)
    everywhere = Window.partitionBy("part", "own")
    return found.withColumn("removed", removed).select(
        "part",
        "filter_order",
        "step",
        (size(after, "documents") - size(after)).alias("kept"),
        "removed",
        (size(own) - removed).alias("redundant"),
        (size(F.lit(every)) - size(F.lit(every).bitwiseXOR(own))).alias("unique_fails"),
        *((size(after, f"n{i}") - size(before, f"n{i}")).alias(f"{mark}_lost") for i, mark in enumerate(marks)),
        F.sum("removed").over(everywhere).alias("shapley"),
    )


def audit(docs: DataFrame, marks: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """How the rules of thumb about texts, and the removal of copies, interact in each part of ``docs``.

    ``marks`` has boolean columns for ids of documents, which are counted where they are removed; an id
    that is there more than once has a mark if one of its rows does. The filters are A: short, B: repetitive, C: shouting,
    D: symbols, E: copy of a text with a smaller id, in any part. NULL texts are empty, and the NULL part is the empty one.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    failures = text_failures(whole)
    own_part = F.coalesce(F.col(f"`{part}`").cast("string"), F.lit(""))
    rows = saved(
        docs.select(F.col(f"`{doc_id}`").alias("id"), own_part.alias("part"), F.unhex(F.sha2(whole, 256)).alias("digest"), *(c.alias(n) for n, c in failures.items()))
    )
    names = [c for c in marks.columns if c != doc_id]
    marked = marks.groupBy(F.col(f"`{doc_id}`").alias("__id")).agg(*(F.max(f"`{n}`").alias(f"__mark_{n}") for n in names))
    rows = first_of_copies(rows, "id", "digest", "copy").join(marked, F.col("id") == F.col("__id"), "left").drop("digest", "__id")
    filters = [*failures, "copy"]
    # Range partitioning samples its input first.
    lists = posting_lists(saved(rows), "id", "part", filters, [f"__mark_{n}" for n in names])
    return audit_orders(union_sizes(lists, len(filters), len(names)), "ABCDE", names)
