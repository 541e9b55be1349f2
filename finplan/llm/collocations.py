"""Phrases whose words stand together more often than chance, for each language.

Phrases are grown word by word, and only where a good one can come out. All words and pairs are counted first. A phrase is
no more frequent than the pairs in it, so these counts bound its score: a phrase of three words that starts with the pair xy
and ends with yz scores at most f(xy) / f(x) and at most f(yz) / f(z). The frontier is opened from the best bound down, for each
language to a score of its own, and phrases within it are counted in the texts. A language is settled once enough
phrases that stay score at least that much; the others are opened further.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finplan.llm.arrow_text import slices, utf8
from finplan.llm.scratch import saved

#: A score of one; scores are whole numbers.
ONE = 1_000_000
#: The frontier is first opened to the score of this many times the wanted number of pairs.
SPARE = 4
#: For languages that this doesn't settle, so many times as many pairs are taken in each time.
GROWTH = 8
#: Floors of up to so many languages are sent to all tasks.
BROADCAST_LANGUAGES = 10_000
#: Bytes of text that are counted at once.
SLICE = 1 << 20
#: What is known of a pair, as one bit each: it is frequent, phrases can start with it, can end with it, and it is in the frontier itself.
FREQUENT, STARTS, ENDS, WANTED = 1, 2, 4, 8
#: The frontier is a table of so many places with four bits each, whatever the number of pairs. Pairs that share one only make more phrases be counted.
PLACES = 1 << 25
#: For each byte: 0 in a word, 1 between words, 2 between pieces of text that no phrase crosses.
KIND_OF_BYTE = np.zeros(256, np.uint8)
KIND_OF_BYTE[[0x20, 0x09]] = 1
KIND_OF_BYTE[list(b".,;:!?\n\x0b\x0c\r")] = 2


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of ``texts``, for each the text that it is in, and whether the next word continues its piece."""
    data, offsets = utf8(texts)
    kind = KIND_OF_BYTE[data]
    inside = kind == 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    starts = np.flatnonzero(inside & (first | ~np.concatenate(([False], inside[:-1]))[: len(data)]))
    piece = np.cumsum(first | (kind == 2), dtype=np.int32)[starts]
    lower = np.where((data >= ord("A")) & (data <= ord("Z")), data | 0x20, data)[inside]
    ends = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(lower))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(lower.tobytes()))
    text = np.searchsorted(offsets, starts, side="right") - 1
    return words.dictionary_encode(), text, np.append(piece[1:] == piece[:-1], False)[: len(starts)]


def places_of(language: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place in the frontier of a pair of words, all given by their hashes."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + (second ^ language) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int64)


def hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def open_frontier(pairs: DataFrame) -> Broadcast:
    """The bits ``known`` of all ``pairs`` (lang, a, b, known), sixteen places in each number."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = places_of(*(hashes(batch.column(c)) for c in ("lang", "a", "b")))
            bits = batch.column("known").to_numpy().astype(np.int64) << (at % 16 * 4)
            yield pa.RecordBatch.from_arrays([pa.array(at // 16), pa.array(bits)], ["row", "bits"])

    rows = pairs.select("lang", "a", "b", "known").mapInArrow(place, "row long, bits long")
    filled = rows.groupBy("row").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(PLACES // 16, np.int64)
    table[filled.column("row").to_numpy()] = filled.column("bits").to_numpy()
    return pairs.sparkSession.sparkContext.broadcast(table)


def count_phrases(docs: DataFrame, frontier: Broadcast | None = None) -> DataFrame:
    """(lang, a, b, c, n): how often each phrase is in ``docs`` (lang, text).

    Without a ``frontier`` these are all words and pairs, and the empty phrase, which stands for all
    words. With one, they are the phrases of three words that it lets through.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", SLICE):
            encoded, text, joined = words_of(texts)
            languages = batch.column("lang").dictionary_encode()
            word, vocabulary = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
            language = languages.indices.to_numpy().astype(np.int64)[text]
            if frontier is None:
                yield _phrases(languages.dictionary, vocabulary, language, [])
                yield _phrases(languages.dictionary, vocabulary, language, [word])
                at = np.flatnonzero(joined)
                yield _phrases(languages.dictionary, vocabulary, language[at], [word[at], word[at + 1]])
                continue
            at = np.flatnonzero(joined)
            h = hashes(vocabulary)[word]
            place = places_of(hashes(languages.dictionary)[language[at]], h[at], h[at + 1])
            known = np.zeros(len(word) + 1, np.int64)
            known[at] = frontier.value[place // 16] >> (place % 16 * 4) & 15
            start, end = known[:-1], known[1:]
            can_score = (start & STARTS > 0) & (end & ENDS > 0)
            can_replace = (start | end) & WANTED > 0
            at = np.flatnonzero((start & end & FREQUENT > 0) & (can_score | can_replace))
            yield _phrases(languages.dictionary, vocabulary, language[at], [word[at], word[at + 1], word[at + 2]])

    counted = docs.mapInArrow(count, "lang string, a string, b string, c string, n long")
    return counted.groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n"))


def _phrases(languages: pa.Array, vocabulary: pa.Array, language: np.ndarray, words: list[np.ndarray]) -> pa.RecordBatch:
    """Each different phrase with its count; ``words`` has the first words of all phrases, then the second ones."""
    key, parts = language, []
    for word in words:  # numbered anew for each word, so that keys stay small
        known, key = np.unique(key, return_inverse=True)
        parts.append(known)
        key = key * len(vocabulary) + word
    key, n = np.unique(key, return_counts=True)
    columns = []
    for known in reversed(parts):
        columns.append(vocabulary.take(pa.array(key % len(vocabulary))).cast(pa.string()))
        key = known[key // len(vocabulary)]
    columns = [languages.take(pa.array(key)).cast(pa.string()), *reversed(columns)]
    columns += [pa.nulls(len(n), pa.string())] * (4 - len(columns))
    return pa.RecordBatch.from_arrays([*columns, pa.array(n)], ["lang", "a", "b", "c", "n"])


def score(a: str, left: str, right: str) -> Column:
    """``ONE * a² / (left * right)``, rounded down; exact for any counts up to 10 ** 15."""
    wide = lambda c: f"cast({c} as decimal(15,0))"
    return F.expr(f"cast({ONE} as decimal(7,0)) * ({wide(a)} * {wide(a)}) div ({wide(left)} * {wide(right)})")


def score_pairs(counts: DataFrame) -> DataFrame:
    """(lang, a, b, n, left, right, score) for the pairs in ``counts``, which also has their words."""
    words = counts.where("a is not null and b is null")
    left = words.select("lang", "a", F.col("n").alias("left"))
    right = words.select("lang", F.col("a").alias("b"), F.col("n").alias("right"))
    pairs = counts.where("b is not null").select("lang", "a", "b", "n").join(left, ["lang", "a"]).join(right, ["lang", "b"])
    return pairs.select("lang", "a", "b", "n", "left", "right", score("n", "left", "right").alias("score"))


def score_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """``triples`` (lang, a, b, c, n) with the counts of the parts at their weakest cut, and its score."""
    start = pairs.select("lang", "a", "b", F.col("n").alias("ab"), F.col("left").alias("f_a"))
    end = pairs.select("lang", F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("bc"), F.col("right").alias("f_c"))
    both = triples.join(start, ["lang", "a", "b"]).join(end, ["lang", "b", "c"])
    both = both.withColumns({"first": score("n", "f_a", "bc"), "second": score("n", "ab", "f_c")})
    early = F.col("first") <= F.col("second")
    pick = lambda x, y: F.when(early, F.col(x)).otherwise(F.col(y))
    return both.select("lang", "a", "b", "c", "n", pick("f_a", "ab").alias("left"), pick("bc", "f_c").alias("right"), pick("first", "second").alias("score"))


def floors(pairs: DataFrame, rank: int) -> DataFrame:
    """(lang, floor): the score of each language's pair at ``rank``, or 0 if it has fewer."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    ranked = pairs.select("lang", "score", F.row_number().over(best).alias("r")).where(F.col("r") <= rank)
    floor = F.when(F.count("*") == rank, F.min("score")).otherwise(0)
    return small(saved(ranked.groupBy("lang").agg(floor.alias("floor"))))


def small(rows: DataFrame) -> DataFrame:
    """A table with a row for each language, sent to all tasks if it is small, since one language can have most phrases."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_LANGUAGES else rows


def collocations(
    docs: DataFrame, top: int = 2000, least: int = 10, covered: int = 50, text: str = "text", language: str = "lang", spare: int = SPARE
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words in each language.

    Phrases have at least ``least`` occurrences ``a``. Their score is that of their weakest cut, whose parts occur ``l`` and ``r``
    times. A pair goes if a phrase of three words that holds it has at least ``covered`` percent of its occurrences. Ties in score are
    in order of frequency, then of the phrase. ``n`` counts all words of the language; NULL is the language ``und``, and
    NULL texts are empty. A to Z are made lower case, other letters stay.
    """
    texts = docs.select(F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    counts = saved(count_phrases(texts).where((F.col("n") >= least) | F.col("a").isNull()))
    pairs = saved(score_pairs(counts))
    settled: list[DataFrame] = []
    pending, rank = pairs, top * spare
    while True:
        floor = floors(pending, rank)
        bounded = pending.join(floor, "lang")
        reaches = lambda n, all_of: F.col(n) * ONE >= F.col("floor") * F.col(all_of)
        bit = lambda condition, value: F.when(condition, value).otherwise(0)
        known = FREQUENT + bit(reaches("n", "left"), STARTS) + bit(reaches("n", "right"), ENDS) + bit(F.col("score") >= F.col("floor"), WANTED)
        frontier = open_frontier(bounded.withColumn("known", known))
        triples = saved(count_phrases(texts.join(floor.select("lang"), "lang", "left_semi"), frontier).where(F.col("n") >= least))
        frontier.unpersist()
        parts = [triples.select("lang", F.col(x).alias("a"), F.col(y).alias("b"), "n") for x, y in ("ab", "bc")]
        longer = parts[0].unionByName(parts[1]).groupBy("lang", "a", "b").agg(F.max("n").alias("longer"))
        kept = bounded.where("score >= floor").join(longer, ["lang", "a", "b"], "left").where(f"longer is null or 100 * longer < {covered} * n")
        both = kept.withColumn("c", F.lit(None).cast("string")).select("lang", "a", "b", "c", "n", "left", "right", "score")
        both = both.unionByName(score_triples(triples, pairs)).join(floor, "lang").where("score >= floor")
        both = saved(both.withColumn("phrase", F.concat_ws(" ", "a", "b", "c")))
        done = small(saved(floor.join(both.groupBy("lang").count(), "lang", "left").where(f"floor = 0 or count >= {top}").select("lang")))
        settled.append(both.join(done, "lang", "left_semi"))
        pending = saved(pending.join(done, "lang", "left_anti"))
        if pending.isEmpty():
            break
        rank *= GROWTH
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = reduce(DataFrame.unionByName, settled).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = small(counts.where("a is null").select("lang", F.col("n").alias("words")))
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), F.col("left").alias("l"), F.col("right").alias("r"), F.col("words").alias("n"), "score"
    )
