"""Nearest neighbours, web archives and graph components on small rows made up for the tests."""

import hashlib
import math
import random

import zstandard
from pyspark.sql import functions as F

from finplan.llm import nearest, warc
from finplan.llm.components import connected_components
from finplan.plans.storage import run_folder


def test_factor_one_is_exact(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(900)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]  # copies of a query
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [1.0, None] * 4), (2003, [math.nan] * 8), (2004, [math.inf] * 8), (None, rows[1][1]), (2005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("own"))
    queries = vectors.where("vec_id % 50 = 0 or vec_id = 2005")
    found = nearest.nearest(vectors, queries, relaxed=1.0, shard_vectors=300).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r.rank):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    asked = [(i, v) for i, v in rows if i % 50 == 0]
    assert set(by_query) == {i for i, _ in asked}
    for i, v in asked:
        best = sorted((-round(cosine(v, w), 12), j) for j, w in rows if j != i)[:5]
        assert [j for j, _ in by_query[i]] == [j for _, j in best]
        assert all(abs(s + b) < 1e-9 for (_, s), (b, _) in zip(by_query[i], best, strict=True))
    assert nearest.nearest(vectors.limit(0), queries.limit(0)).count() == 0


def test_ties_go_to_smaller_ids(spark):
    rng = random.Random(7)
    base = [rng.gauss(0, 1) for _ in range(6)]
    rows = [(i, [x * 2.0 ** (i % 37 - 18) for x in base]) for i in range(60, 460)]  # scaled copies are equally near
    rows += [(i, [rng.gauss(0, 1) for _ in base]) for i in range(60)]
    random.Random(8).shuffle(rows)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where("vec_id in (60, 400)"), shard_vectors=150).collect()
    ids = lambda q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
    assert ids(60) == [61, 62, 63, 64, 65] and ids(400) == [60, 61, 62, 63, 64]


def test_the_default_factor_finds_nine_of_ten(spark):
    rng = random.Random(9)
    centers = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.6) for x in centers[i % 12]]) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    pairs = lambda relaxed: {(r.query_id, r.vec_id) for r in nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), relaxed=relaxed).collect()}
    exact = pairs(1.0)
    assert len(exact) == 300 and len(exact & pairs(nearest.RELAXED)) >= 270


def test_archives_round_trip(spark):
    big = "<p>é" * 400
    rows = [(1, "http://a.example/ x", big), (5, None, big), (3, "http://b.example", big), (4, "u", None), (6, "u", ""), (7, "u", "short"), (8, "u", "short")]
    rows += [(None, "u", "no id"), *((i, "u", "ab" * i) for i in range(100, 400))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    index = warc.write_archives(warc.with_references(pages), run_folder(spark, "test"), "2020-01-01T00:00:00Z")
    found = {r.record_id: r for r in warc.read_archives(index).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        row, data = found[None if i is None else str(i)], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "5") if i in (1, 3) else ("response", None))
    payloads = {r.record_id: r.payload for r in warc.fetch(index.where("record_id in ('5', '200', '4')")).collect()}
    assert payloads == {"5": big.encode(), "200": b"ab" * 200, "4": b""}
    bundle = index.first().bundle.removeprefix("file:")
    with open(bundle, "rb") as file:  # any Zstandard reader gets the plain archive
        text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\n")
    empty = warc.write_archives(warc.with_references(pages.limit(0)), run_folder(spark, "test"), "2020-01-01T00:00:00Z")
    assert warc.read_archives(empty).count() == 0


def test_a_very_long_url_is_read_back(spark):
    rows = [(1, "data:text/html," + "x" * 200_000, "<p>one"), (2, "u", "<p>two")]
    index = warc.write_archives(warc.with_references(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)), run_folder(spark, "test"), "2020-01-01T00:00:00Z")
    assert {r.record_id: r.url for r in warc.read_archives(index).collect()} == {"1": rows[0][1], "2": "u"}
    assert {r.record_id: r.payload for r in warc.fetch(index).collect()} == {"1": b"<p>one", "2": b"<p>two"}


def test_components(spark):
    rng = random.Random(7)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((rng.randrange(60), rng.randrange(60)) for _ in range(25)), (7, 7), (3, 2), (2, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert found == group
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
