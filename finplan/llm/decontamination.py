"""Benchmark passages in training documents, found by one Aho-Corasick automaton.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with
A-Z in lower case. Each word of the benchmark gets a symbol of its own, and every window of
consecutive words of an item is a pattern of the automaton. A document is scanned once
as a sequence of symbols; what is found is mapped back to its words and its original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.llm.arrow_text import add_columns

WINDOW_WORDS = 13
#: Characters of benchmark text for one automaton; a larger benchmark takes several passes.
AUTOMATON_CHARS = 1 << 20
#: Share of a document's words in benchmark windows from which it counts as contaminated: one in so many.
CONTAMINATED_ONE_IN = 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: What each byte of UTF-8 is in a word, or a space.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
HITS = "array<struct<item:string,first:int,last:int,start:int,end:int>>"
UNKNOWN = "\0"


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.translate(NORMAL).split()


def windows(words: list, size: int = WINDOW_WORDS) -> list:
    """All runs of ``size`` consecutive words; fewer words, but not none, are one window."""
    return [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []


@cache
def automaton(items: tuple[tuple[str | None, str], ...], size: int) -> tuple[dict, ahocorasick.Automaton]:
    """The symbol of each benchmark word, and the automaton of all windows with the items that hold each."""
    symbols: dict[bytes, str] = {}
    holders = defaultdict(set)
    for item, text in items:
        own = [symbols.setdefault(word, chr(len(symbols) + 1)) for word in words_of(text.encode())]
        for window in windows(own, size):
            holders["".join(window)].add(item)
    found = ahocorasick.Automaton()
    for window, held in holders.items():
        found.add_word(window, (len(window), sorted(held, key=str)))
    if holders:
        found.make_automaton()
    return symbols, found


def benchmark_parts(benchmark: DataFrame, item_id: str, text: str, size: int) -> list[tuple]:
    """The different items, in parts of about ``size`` characters.

    A benchmark is small beside the corpus and passes through the driver.
    """
    columns = [F.col(f"`{item_id}`").cast("string").alias("i"), F.col(f"`{text}`").alias("t")]
    parts: list[list] = [[]]
    room = size
    for item, words in benchmark.select(columns).where("t is not null").distinct().orderBy("t", "i").toLocalIterator():
        if room < len(words) and parts[-1]:
            parts.append([])
            room = size
        parts[-1].append((item, words))
        room -= len(words)
    return list(map(tuple, parts))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``, the benchmark passages in each text.

    A hit is a run of words covered by overlapping windows of one item: ``item``, its
    ``first`` and ``last`` word (from 0), and where it lies in the text in characters,
    ``start`` and exclusive ``end``. NULL and empty texts have no words. Items without words
    match nothing; equal items under different ids are all named; an item with a NULL id
    yields hits with a NULL ``item``. ``keep`` names the columns of ``docs`` to carry along.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "hits")]
    parts = benchmark_parts(benchmark, item_id, item_text, AUTOMATON_CHARS)
    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text}`").alias("__scanned"))
    for k, part in enumerate(parts):
        carried = [*source.columns] if k < len(parts) - 1 else [c for c in source.columns if c != "__scanned"]
        source = add_columns(source, "__scanned", f"n_words long, __hits_{k} {HITS}", _scan(part, size), carried)
    found = F.concat(*(F.col(f"__hits_{k}") for k in range(len(parts))))
    return source.select(*(F.col(f"`{c}`") for c in keep), "n_words", found.alias("hits"))


def _scan(part: tuple, size: int):
    def compute(texts: pa.Array) -> list:
        symbols, patterns = automaton(part, size)
        counts, hits = [], []
        for text in texts.cast(pa.large_binary()):
            text = text.as_buffer().to_pybytes()
            words = words_of(text)
            counts.append(len(words))
            scanned = "".join(map(symbols.get, words, repeat(UNKNOWN))) if symbols else ""
            found = list(patterns.iter(scanned)) if scanned.strip(UNKNOWN) else []
            hits.append(_runs(found, text.decode()) if found else [])
        return [counts, hits]

    return compute


def _runs(found: list, text: str) -> list[dict]:
    """Overlapping or adjoining windows of one item as one hit, with its place in the text."""
    runs: dict = defaultdict(list)
    for last, (length, items) in found:
        for item in items:
            if runs[item] and last - length < runs[item][-1][1] + 1:
                runs[item][-1][0] = min(runs[item][-1][0], last - length + 1)
                runs[item][-1][1] = last
            else:
                runs[item].append([last - length + 1, last])
    places = [m.span() for m in WORD.finditer(text)]
    return [
        {"item": item, "first": first, "last": last, "start": places[first][0], "end": places[last][1]}
        for item, own in runs.items()
        for first, last in own
    ]


def contamination(found: DataFrame) -> DataFrame:
    """What the hits of ``find_benchmark_passages`` come to for each document.

    Adds ``n_hit`` (words in any hit), ``n_items`` and ``items`` (the different ids, sorted as
    strings; a NULL id is not counted) and ``contaminated``: whether hits cover one in 20
    words or more.
    """
    runs = F.array_sort(F.transform("hits", lambda h: F.struct(h["first"].alias("first"), h["last"].alias("last"))))
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        runs,
        start,
        lambda done, run: F.struct(
            F.greatest(done["last"], run["last"]).alias("last"),
            (done["n"] + F.greatest(F.lit(0), run["last"] - F.greatest(done["last"], run["first"] - 1))).alias("n"),
        ),
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item"]), lambda i: i.isNotNull())))
    return found.withColumns({"n_hit": covered["n"], "items": items}).withColumns(
        {
            "n_items": F.size("items").cast("long"),
            "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words")),
        }
    )
