"""Text quality by the perplexity of an n-gram model of trusted text.

The model is interpolated modified Kneser-Ney over the ids of a large public byte-level vocabulary, so it covers
every script and grows with the trusted text. There are two models, each of one half of the trusted
documents: a trusted document is judged by the half that it is not in, any other one by both.

A text's log-probability is written as a sum of one value for each of its n-grams, and n-grams that the
trusted text lacks add nothing. So a document is scored by joining its n-grams with the table of values.
The most frequent n-grams, which would be most of that join, are looked up in place.

N-grams are shuffled and kept in compressed blocks, since single rows would take several times the space of the texts. Triples are dealt by their
last two ids to count what stands before these, then by their first two, the context, to sum up what follows it. No such group has more triples than
the vocabulary has ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from finplan.llm.arrow_text import slices
from finplan.llm.blocks import BLOCK_NAMES, BLOCKS, add_up, deal, joined, one_block, pack, shard_of, unpack
from finplan.llm.scratch import saved
from finplan.llm.tokens import encoding, vocabulary_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ORDER = 3
#: Bits of one id in an n-gram, the last id in the lowest ones. Ids count from 1 there.
BITS = 16
ID = (1 << BITS) - 1
#: The last two ids of an n-gram; longer ones are greater.
PAIR = (1 << 2 * BITS) - 1
HALVES = (0, 1)
#: Small counts, whose frequencies give the discounts.
KINDS = (1, 2, 3, 4)
#: The types of numbers in blocks; the first column is sorted.
COUNTS = (np.int64, np.int64, np.int64)
ADDED = (*COUNTS, np.float64, np.float64)
VALUES = (np.int64, np.int64, np.float32, np.float32)
SUMS = (np.int64, np.float32, np.float32)
TABLE_NAMES = ["gram", "context", "seen", *(f"{c}{h}" for c in ("p", "lower", "left") for h in HALVES)]
TABLE = ", ".join(f"{c} {'long' if i < 3 else 'double'}" for i, c in enumerate(TABLE_NAMES))
#: Counts that a task gathers before it passes them on.
GATHERED = 2_000_000
#: Bytes of text that are looked up at once.
LOOKED_UP = 4 << 20
#: N-grams that are looked up in place at most.
FREQUENT = 2_000_000
#: Trusted ids up to this many are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Thresholds of up to so many languages are sent to all tasks.
BROADCAST_LANGUAGES = 10_000
#: A language's documents pass up to this quantile of its trusted documents' perplexity.
QUANTILE = 0.99
#: Short texts vary more: the threshold of a text of n characters is higher by this over the root of n.
SLACK = 2.0


def trusted_ids(trusted: DataFrame, doc_id: str) -> DataFrame:
    """The different ids in ``trusted`` as column ``__trusted``."""
    ids = trusted.select(F.col(f"`{doc_id}`").alias("__trusted")).where("__trusted is not null").distinct()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def half_of(text: str) -> Column:
    """The half that a text belongs to; copies belong to the same one."""
    return F.pmod(F.xxhash64(text), F.lit(len(HALVES))).cast("int")


def grams(texts: pa.Array, path: str) -> tuple[list[np.ndarray], np.ndarray]:
    """For n from 1 to ``ORDER`` the n-gram that ends at each id, and the text of each id.

    A border id stands behind each text, and before it as its first context.
    """
    codec = encoding(path)
    border = np.array([codec.n_vocab], np.uint32)
    ids = [part for t in texts for part in (codec.encode_to_numpy(t.as_py(), disallowed_special=()), border)]
    sizes = np.array([len(part) + 1 for part in ids[::2]], np.int64)
    own = np.concatenate(ids).astype(np.int64) + 1
    inside = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = [own]
    for back in range(1, ORDER):
        earlier = np.concatenate((np.full(back, own[-1]), own[:-back]))[: len(own)]
        found.append(found[-1] + (np.where(inside >= back, earlier, own[-1]) << (BITS * back)))
    return found, np.repeat(np.arange(len(sizes)), sizes)


def count_grams(texts: DataFrame, path: str) -> DataFrame:
    """How often each triple is in either half of column ``text``: blocks of (gram, n0, n1), dealt by the triple's last two ids."""
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        for batch, part in slices(batches, "text", 8 << 20):
            found, text = grams(part, path)
            half = batch.column("half").to_numpy()[text]
            parts.append(add_up([found[-1], *((half == h).astype(np.int64) for h in HALVES)]))
            if sum(len(p[0]) for p in parts) > GATHERED:
                yield deal(*_by_pair(parts, shards), shards)
                parts = []
        if parts:
            yield deal(*_by_pair(parts, shards), shards)

    def merge(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([one_block(table, add_up(joined(table, COUNTS)))])

    rows = texts.select("text", half_of("text").alias("half")).mapInArrow(count, BLOCKS)
    return saved(rows.groupBy("shard").applyInArrow(merge, BLOCKS))


def _by_pair(parts: list[list[np.ndarray]], shards: int) -> tuple[np.ndarray, list[np.ndarray]]:
    columns = add_up([np.concatenate(c) for c in zip(*parts, strict=True)])
    return shard_of(columns[0] & PAIR, shards), columns


def pairs_of(gram: np.ndarray, counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """The pairs that end the triples ``gram``, the place of each triple's pair, how many ids stand before a pair in each half, and its frequency."""
    pair, at = np.unique(gram & PAIR, return_inverse=True)
    before = [np.bincount(at[n > 0], minlength=len(pair)) for n in counts]
    return pair, at, before, np.bincount(at, sum(counts), len(pair)).astype(np.int64)


def all_orders(triples: DataFrame) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """``triples``, and sums for each id of the vocabulary, by name and half.

    An id has ``n`` different ids before it and the frequency ``seen``. ``total`` sums the counts of the pairs that it begins. Of these pairs,
    ``pairs1`` to ``pairs4`` have such a count, and ``pairs`` any; ``triples1`` to ``triples4`` are the triples around it with such a count.
    """
    names = [f"{c}{h}" for h in HALVES for c in ("n", "total", "pairs", *(f"{c}{i}_" for c in ("pairs", "triples") for i in KINDS))] + ["seen"]

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                gram, *counts = unpack(data.as_py(), COUNTS)
                pair, _, before, seen = pairs_of(gram, counts)
                first, last, middle = pair >> BITS, pair & ID, gram >> BITS & ID
                size = 1 << BITS
                found = []
                for n, c in zip(counts, before, strict=True):
                    found += [np.bincount(last[c > 0], minlength=size), np.bincount(first, c, size), np.bincount(first[c > 0], minlength=size)]
                    found += [np.bincount(first[c == i], minlength=size) for i in KINDS]
                    found += [np.bincount(middle[n == i], minlength=size) for i in KINDS]
                found.append(np.bincount(last, seen, size))
                ids = np.flatnonzero(np.any(found, axis=0))
                yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(f[ids].astype(np.int64)) for f in found)], ["id", *names])

    rows = triples.mapInArrow(sums, ", ".join(f"{c} long" for c in ["id", *names]))
    table = rows.groupBy("id").agg(*(F.sum(c).alias(c) for c in names)).toArrow()  # a row for each id of the vocabulary at most
    by_id = {c: np.zeros(1 << BITS, np.int64) for c in names}
    for c in names:
        by_id[c][table.column("id").to_numpy()] = table.column(c).to_numpy()
    return triples, by_id


def discounts(kinds: list[int]) -> np.ndarray:
    """What is taken from a count of 0, 1, 2 and more, given how many n-grams were counted once to four times."""
    n1, n2, n3, n4 = (max(1, int(x)) for x in kinds)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(min(max(d, 0.05), i - 0.05) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))])


def smooth(n: np.ndarray, steps: np.ndarray, total: np.ndarray, left: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The probabilities of n-grams with counts ``n`` of their contexts' ``total``; ``left`` goes to the order below."""
    return (n - steps[np.minimum(n, 3)]) / np.maximum(total, 1) + left * lower


def share_left(taken: np.ndarray, total: np.ndarray) -> np.ndarray:
    """What contexts leave to the order below: all of it, if nothing follows them."""
    return np.where(total > 0, taken / np.maximum(total, 1), 1.0)


def probabilities(counts: tuple[DataFrame, dict[str, np.ndarray]], vocabulary_size: int) -> tuple[list[DataFrame], DataFrame, list[float]]:
    """From ``all_orders``: a table for each order, the blocks of what n-grams add to a text, and the probability of an unseen id in each half.

    The tables have for each n-gram and half its probability ``p``, that of the order below (``lower``), and what the context
    leaves to that order (``left``). ``seen`` is the frequency in both halves. They are only computed when they are read.
    """
    triples, by_id = counts
    session = triples.sparkSession
    shards = int(session.conf.get("spark.sql.shuffle.partitions"))
    even = 1 / vocabulary_size
    steps2, steps3, p1, left1, left2 = [], [], [], [], []
    for h in HALVES:
        n, total, pairs = (by_id[f"{c}{h}"] for c in ("n", "total", "pairs"))
        steps1 = discounts([np.count_nonzero(n == i) for i in KINDS])
        left1.append(float(share_left(steps1[np.minimum(n, 3)].sum(), n.sum())))
        p1.append(smooth(n, steps1, n.sum(), left1[h], even))
        of = [by_id[f"pairs{i}_{h}"] for i in KINDS]
        steps2.append(discounts([x.sum() for x in of]))
        steps3.append(discounts([by_id[f"triples{i}_{h}"].sum() for i in KINDS]))
        left2.append(share_left(steps2[h][1] * of[0] + steps2[h][2] * of[1] + steps2[h][3] * (pairs - of[0] - of[1]), total))
    totals = [by_id[f"total{h}"] for h in HALVES]

    def of_pairs(pair: np.ndarray, before: list[np.ndarray]) -> list[list[np.ndarray]]:
        """For each half p, lower and left."""
        first, last = pair >> BITS, pair & ID
        return [[smooth(before[h], steps2[h], totals[h][first], left2[h][first], p1[h][last]), p1[h][last], left2[h][first]] for h in HALVES]

    def to_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Triples with their counts and lower orders, and pairs with their frequency and what they add, dealt by the first two ids."""
        for batch in batches:
            for data in batch.column("data"):
                gram, *n = unpack(data.as_py(), COUNTS)
                pair, at, before, seen = pairs_of(gram, n)
                found = of_pairs(pair, before)
                columns = [np.concatenate(x) for x in ((pair, gram), (seen, n[0]), (np.zeros_like(seen), n[1]))]
                columns += [np.concatenate((np.log(p / lower / left), p[at])) for p, lower, left in found]
                yield deal(shard_of(np.concatenate((pair, gram >> BITS)), shards), columns, shards)

    def of_triples(gram: np.ndarray, n: list[np.ndarray], lower: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[list[np.ndarray]]]:
        """The contexts, what they leave in each half, and for each half p, lower and left of the triples."""
        context, at = np.unique(gram >> BITS, return_inverse=True)
        lefts, found = [], []
        for h in HALVES:
            total = np.bincount(at, n[h], len(context))
            lefts.append(share_left(np.bincount(at, steps3[h][np.minimum(n[h], 3)], len(context)), total))
            found.append([smooth(n[h], steps3[h], total[at], lefts[h][at], lower[h]), lower[h], lefts[h][at]])
        return context, lefts, found

    def halved(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
        columns = joined(table, ADDED)
        is_pair = columns[0] <= PAIR
        return [c[is_pair] for c in columns], [c[~is_pair] for c in columns]

    def add_contexts(table: pa.Table) -> pa.Table:
        (pair, often, _, *own), (gram, n0, n1, *lower) = halved(table)
        context, lefts, found = of_triples(gram, [n0, n1], lower)
        # A pair is the end of the text so far, and the context of the next id.
        short, at = np.unique(np.concatenate((pair, context)), return_inverse=True)
        follows = np.bincount(np.searchsorted(context, gram >> BITS), n0 + n1, len(context))
        seen = np.zeros(len(short))
        np.maximum.at(seen, at, np.concatenate((often, follows)))
        added = [np.bincount(at, np.concatenate((own[h], np.log(lefts[h]))), len(short)) for h in HALVES]
        longer = [np.log(p / low / left) for p, low, left in found]
        order = np.argsort(gram)
        level = np.floor(np.log2(np.concatenate((seen, (n0 + n1)[order]))) * 4).astype(np.int64)
        values = [np.concatenate((a, b[order])).astype(np.float32) for a, b in zip(added, longer, strict=True)]
        return pa.Table.from_batches([one_block(table, [np.concatenate((short, gram[order])), level, *values])])

    def rows_of(gram: np.ndarray, seen: np.ndarray, found: list[list[np.ndarray]]) -> pa.RecordBatch:
        halves = [pa.array(np.broadcast_to(x, len(gram)).astype(np.float64)) for x in (f[i] for i in range(3) for f in found)]
        return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(gram >> BITS), pa.array(seen.astype(np.int64)), *halves], TABLE_NAMES)

    def pair_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                gram, *n = unpack(data.as_py(), COUNTS)
                pair, _, before, seen = pairs_of(gram, n)
                yield rows_of(pair, seen, of_pairs(pair, before))

    def triple_rows(table: pa.Table) -> pa.Table:
        gram, n0, n1, *lower = halved(table)[1]
        return pa.Table.from_batches([rows_of(gram, n0 + n1, of_triples(gram, [n0, n1], lower)[2])])

    ids = np.flatnonzero(by_id["seen"])
    single = rows_of(ids, by_id["seen"][ids], [[p1[h][ids], even, left1[h]] for h in HALVES])
    by_context = triples.mapInArrow(to_contexts, BLOCKS).groupBy("shard")
    tables = [session.createDataFrame(pa.Table.from_batches([single]), TABLE), triples.mapInArrow(pair_rows, TABLE), by_context.applyInArrow(triple_rows, TABLE)]
    level = np.floor(np.log2(by_id["seen"][ids]) * 4).astype(np.int64)
    worth = [np.log(p1[h][ids] / even / left1[h] * left2[h][ids]).astype(np.float32) for h in HALVES]
    first = session.createDataFrame(pa.Table.from_batches([deal(shard_of(ids, shards), [ids, level, *worth], shards)]), BLOCKS)
    return tables, by_context.applyInArrow(add_contexts, BLOCKS).unionByName(first), [even * left for left in left1]


def learn(texts: DataFrame, path: str) -> tuple[DataFrame, list[float]]:
    """What each n-gram adds to a text's log-probability, and the probability of an unseen id, in each half of ``texts``.

    The first are blocks of (gram, level of frequency, v0, v1). As the end of the text so far, an n-gram replaces the estimate by the order below; as
    the context of the next id it adds what it leaves to that order.
    """
    _, values, unseen = probabilities(all_orders(count_grams(texts, path)), encoding(path).n_vocab + 1)
    return saved(values), unseen


def split_frequent(values: DataFrame, most: int) -> list[np.ndarray]:
    """The columns gram, v0 and v1 of the up to ``most`` most frequent n-grams, in order of gram."""

    def levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                level, n = np.unique(unpack(data.as_py(), VALUES)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(n)], ["level", "n"])

    least, total = math.inf, 0
    for r in sorted(values.mapInArrow(levels, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect(), key=lambda r: -r.level):
        total += r.n
        if total > most:
            break
        least = r.level

    def frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                columns = unpack(data.as_py(), VALUES)
                kept = [c[columns[1] >= least] for c in columns]
                if len(kept[0]):
                    yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([0], pa.int32()), pa.array([pack(kept)], pa.binary())], BLOCK_NAMES)

    gram, _, *worth = joined(values.mapInArrow(frequent, BLOCKS).toArrow(), VALUES)
    order = np.argsort(gram)
    return [gram[order], *(v[order] for v in worth)]


def log_probabilities(rows: DataFrame, values: DataFrame, unseen: list[float], path: str, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, lang, half, chars, ids, sum0, sum1) for ``rows`` (doc_id, text, lang): the log-probability in either half."""
    # No n-gram is -1, so each one has a row at or before its place.
    columns = [np.concatenate(([none], c)).astype(c.dtype) for c, none in zip(split_frequent(values, frequent), (-1, 0.0, 0.0), strict=True)]
    shared = rows.sparkSession.sparkContext.broadcast(columns)
    dealt = values.select("shards").first()
    shards = dealt.shards if dealt else 1
    base = np.log(unseen)
    source = rows.select("doc_id", "lang", half_of("text").alias("half"), F.length("text").alias("chars"), F.monotonically_increasing_id().alias("row"), "text")
    kept = ["doc_id", "lang", "half", "chars"]
    fields = [StructField(f.name, f.dataType) for f in source.select(*kept).schema]
    summed = StructType(fields).add("ids", "long").add("sum0", "double").add("sum1", "double")
    # Rows are documents, or blocks of numbers about the documents of one slice.
    schema = StructType([*summed.fields]).add("slice", "long").add("place", "long").add("shard", "integer").add("data", "binary")

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *worth = shared.value
        for batch, texts in slices(batches, "text", LOOKED_UP):
            found, text = grams(texts, path)
            ids = np.bincount(text, minlength=len(texts))
            sums = [ids * b for b in base]
            rest = []
            for n, own in enumerate(found, 1):
                if n > 1 and n < ORDER:  # the contexts of first ids
                    border = sum(int(found[0][-1]) << BITS * k for k in range(n))
                    own, at = np.append(own, np.full(len(texts), border)), np.append(text, np.arange(len(texts)))
                else:
                    at = text
                different, place = np.unique(own, return_inverse=True)
                index = np.searchsorted(known, different, side="right") - 1
                hit = known[index] == different
                for total, v in zip(sums, worth, strict=True):
                    total += np.bincount(at, np.where(hit, v[index], 0.0)[place], len(texts))
                missed = np.flatnonzero(~hit[place])
                pairs, count = np.unique(place[missed] * len(texts) + at[missed], return_counts=True)
                rest.append((different[pairs // len(texts)], pairs % len(texts), count))
            number = batch.column("row").to_numpy()
            gram, document, count = (np.concatenate(x) for x in zip(*rest, strict=True))
            blocks = deal(shard_of(np.where(gram > PAIR, gram >> BITS, gram), shards), [gram, document, count], shards)
            own = [*(batch.column(c) for c in kept), pa.array(ids), *map(pa.array, sums), pa.array(np.full(len(texts), number[0])), pa.array(np.arange(len(texts)))]
            own += [pa.array((number % shards).astype(np.int32)), pa.nulls(len(texts), pa.binary())]
            yield pa.RecordBatch.from_arrays(own, schema.names)
            yield _blocks_of_slice(own, np.full(len(blocks), number[0]), blocks.column("shard"), blocks.column("data"), schema.names)

    def look_up_rest(documents: pa.Table, table: pa.Table) -> pa.Table:
        gram, _, *worth = joined(table, VALUES)
        order = np.argsort(gram)
        known, worth = np.append(-1, gram[order]), [np.append(0.0, v[order]) for v in worth]
        is_block = documents.column("data").is_valid()
        blocks, sums = documents.filter(is_block), []
        for data in blocks.column("data"):
            own, document, count = unpack(data.as_py(), COUNTS)
            index = np.searchsorted(known, own, side="right") - 1
            hit = known[index] == own
            different, at = np.unique(document[hit], return_inverse=True)
            sums.append(pack([different, *(np.bincount(at, (v[index] * count)[hit], len(different)).astype(np.float32) for v in worth)]) if len(different) else None)
        blocks = blocks.set_column(blocks.column_names.index("data"), "data", pa.array(sums, pa.binary()))
        return pa.concat_tables([documents.filter(pc.invert(is_block)), blocks.filter(blocks.column("data").is_valid())])

    def add_rest(table: pa.Table) -> pa.Table:
        is_block = table.column("data").is_valid()
        own = table.filter(pc.invert(is_block)).sort_by("place")
        sums = [own.column(f"sum{h}").to_numpy().copy() for h in HALVES]
        for data in table.filter(is_block).column("data"):
            document, *more = unpack(data.as_py(), SUMS)
            for total, v in zip(sums, more, strict=True):
                total[document] += v
        return pa.table([*(own.column(c) for c in [*kept, "ids"]), *map(pa.array, sums)], summed.names)

    parts = source.mapInArrow(look_up, schema).groupBy("shard").cogroup(values.groupBy("shard")).applyInArrow(look_up_rest, schema)
    return parts.groupBy("slice").applyInArrow(add_rest, summed)


def _blocks_of_slice(own: list[pa.Array], number: np.ndarray, shard: pa.Array, data: pa.Array, names: list[str]) -> pa.RecordBatch:
    """Rows like ``own`` that have only the number of their slice, a shard and data."""
    return pa.RecordBatch.from_arrays([*(pa.nulls(len(number), c.type) for c in own[:-4]), pa.array(number), pa.nulls(len(number), own[-3].type), shard, data], names)


def rate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    quantile: float = QUANTILE,
    vocabulary: str | None = None,
) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, keep) for every row of ``docs``.

    ``trusted`` has the ids of trusted documents. A document is kept if its perplexity is at most its language's
    threshold and the slack for its length; a language without trusted documents, NULL included, has that of all trusted ones. Empty and NULL
    texts have no perplexity and are not kept. Without trusted text nothing is known, and all other texts are kept.
    """
    path = vocabulary_path(vocabulary, VOCABULARY)
    rows = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in ((doc_id, "doc_id"), (text, "text"), (language, "lang"))))
    ids = trusted_ids(trusted, doc_id)
    is_trusted = F.col("doc_id") == F.col("__trusted")
    values, unseen = learn(rows.join(ids, is_trusted, "left_semi").where("text <> ''"), path)
    summed = log_probabilities(rows, values, unseen, path).join(ids, is_trusted, "left")
    other = F.when(F.col("half") == 0, F.col("sum1")).otherwise(F.col("sum0"))
    total = F.when(F.col("__trusted").isNotNull(), other).otherwise((F.col("sum0") + F.col("sum1")) / 2)
    perplexity = F.when(F.col("chars") > 0, F.exp(-total / F.col("ids")))
    scored = saved(summed.select("doc_id", "lang", "chars", perplexity.alias("perplexity"), F.col("__trusted").isNotNull().alias("sure")))
    sure = scored.where("sure and perplexity is not null")
    worst = F.percentile_approx("perplexity", quantile, 10000)
    by_language = saved(sure.where("lang is not null").groupBy(F.col("lang").alias("l")).agg(worst.alias("own")))
    if by_language.count() <= BROADCAST_LANGUAGES:  # one language can have most rows
        by_language = F.broadcast(by_language)
    overall = sure.agg(worst.alias("t")).first().t
    threshold = F.coalesce("own", F.lit(overall).cast("double"))
    most = F.coalesce(threshold, F.lit(float("inf"))) * (1 + SLACK / F.sqrt("chars"))
    keep = F.col("perplexity").isNotNull() & (F.col("perplexity") <= most)
    joined = scored.join(by_language, F.col("lang") == F.col("l"), "left")
    return joined.select("doc_id", "lang", "perplexity", threshold.alias("threshold"), keep.alias("keep"))
