"""Filter audits, source mixes and collocations against plain versions; all rows are made up."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from finplan.llm import collocations, filter_audit, mixing

NAMES = "part kept removed n size source weight key target digest id copy fails marked lang_pred phrase a b c total score rank floor known".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def audit_by_hand(docs, marks):
    """Each order applied document by document. ``docs``: (id, text, lang); ``marks``: id to (good, toxic)."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang in docs:
        t, w = text or "", words(text)
        fails = {
            "A": len(w) < 200,
            "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": i is not None and first[t] < i,
        }
        parts[lang or ""].append(({f for f in fails if fails[f]}, *marks.get(i, (False, False))))
    rows = {}
    for part, own in parts.items():
        removed_in_all = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = sum(f in d[0] for d in own)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(d[0] == {f} for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone)
                ]
                removed_in_all[f] += len(gone)
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    return {(*k, *v) for k, v in rows.items()}


def phrases_by_hand(docs, top, least=10, covered=50):
    """``docs``: (text, lang)."""
    counts = defaultdict(Counter)
    for text, lang in docs:
        own = counts["und" if lang is None else lang]
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                own.update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    found = []
    for lang, f in counts.items():
        longest = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                for inner in (p[:2], p[1:]):
                    longest[inner] = max(longest[inner], a)
        rows = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (longest[p] and 100 * longest[p] >= covered * a):
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                s, k = min(cuts)
                rows.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (s, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -s))
    return set(found)


def targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    """``sizes``: words of each source; NULL is None."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        above = {s for s in sizes if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    """Texts over few words with copies, odd characters and NULLs, and columns whose names the operators use."""
    draw = random.Random(5)
    vocabulary = ["the", "of", "Rivers", "old", "stone", "BRIDGE", "é", "漢字", "x$", "a\x0bb", "end.", "so,", "new\nline", "\t", "Éa"]
    rows = []
    for i in range(160):
        spread = 3 + i % (len(vocabulary) - 2)
        text = " ".join(draw.choice(vocabulary[:spread]) for _ in range(draw.choice((0, 3, 40, 190, 230, 260))))
        rows.append((i * 7 % 160 * 10**9, text, draw.choice(("aa", "aa", "bb", None, "")), draw.choice(("s1", "s1", "s1", "s2", "é", "z", None))))
    rows += [(10**12 + i, rows[i % 3][1], "aa", "s1") for i in range(20)]  # copies
    rows += [(10**13, None, "bb", "s9"), (10**13 + 1, None, None, "s9"), (10**13 + 2, "one " * 20000, "bb", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)
    return docs.select("*", *(F.lit(f"own {n}").alias(n) for n in NAMES if n != "source"))


def test_audit_equals_applying_each_order(spark, docs):
    marks = {r.doc_id: (r.doc_id % 3 == 0, r.doc_id % 7 == 1) for r in docs.select("doc_id").collect() if r.doc_id % 2}
    marks |= {0: (True, False)}
    table = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(0, None, None), (-5, True, True)], "doc_id long, good boolean, toxic boolean")
    got = filter_audit.audit(docs, table)
    assert got.columns == "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    expected = audit_by_hand([(r.doc_id, r.text, r.lang) for r in docs.collect()], marks)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_audit_counts_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, "b", "x"), (1, "b", "x"), (None, "b", "x"), (2, "b", "x"), (2, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    assert {tuple(r) for r in filter_audit.audit(docs, marks).collect()} == audit_by_hand(rows, {})
    assert filter_audit.audit(docs.limit(0), marks).count() == 0


def test_sorted_lists_merge_and_meet():
    import numpy as np

    draw = random.Random(3)
    for _ in range(200):
        a, b = (np.array(sorted(draw.sample(range(40), draw.randrange(12))), np.int32) for _ in "ab")
        assert filter_audit.union(a, b).tolist() == sorted({*a.tolist(), *b.tolist()})
        assert filter_audit.common(a, b).tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_mix_meets_its_targets(spark, docs):
    got = mixing.mix(docs).collect()
    size = {r.doc_id: len(words(r.text)) for r in docs.collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    assert len(got) == len(size) and all(r.size == size[r.doc_id] and 0 <= r.taken <= 3 * r.size for r in got)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    targets = targets_by_hand({s: sizes[s] for s in set(source.values())})
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
    assert all(abs(taken[s] - t) <= 0.5 + 1e-6 for s, t in targets.items())
    assert any(t == 3 * sizes[s] for s, t in targets.items() if sizes[s]), "one source should be at its limit"
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix(docs.repartition(3)).collect()))


def test_mix_takes_whole_epochs_first(spark):
    rows = [(i, "w " * 10, "big") for i in range(4000)] + [(-i, "w " * 10, "tiny") for i in range(1, 5)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3)).collect()
    assert [r.taken for r in got if r.doc_id < 0] == [30] * 4
    assert all(r.taken % 10 == 0 or r.taken < 10 for r in got)


def test_mix_prefers_good_documents(spark):
    rows = [(i, "w", "ab"[i % 4 > 0]) for i in range(8000)]
    weights = spark.createDataFrame([(i, 4.0 if i % 8 > 3 else None) for i in range(8000)] + [(4, 1.0)], "doc_id long, weight double")
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), quality=weights, weights=(3, 1))
    chosen = [r.doc_id % 8 > 3 for r in got.collect() if r.taken and r.doc_id % 4]
    # A third of source b is wanted; good documents are four times as likely to come first.
    assert len(chosen) == 2000 and 0.7 < sum(chosen) / len(chosen) < 0.85


def test_mix_of_nothing(spark, docs):
    assert mixing.mix(docs.limit(0)).count() == 0
    empty = docs.select("doc_id", F.lit(None).cast("string").alias("text"), "source")
    assert {(r.size, r.source_size, r.target, r.taken) for r in mixing.mix(empty).collect()} == {(0, 0, 0.0, 0)}


@pytest.mark.parametrize("top,spare", [(2000, 4), (25, 1), (3, 2)])
def test_phrases_equal_a_full_count(docs, top, spare):
    got = collocations.collocations(docs, top=top, spare=spare)
    assert got.columns == "lang rank phrase a l r n score".split()
    expected = phrases_by_hand([(r.text, r.lang) for r in docs.collect()], top)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert any(p.count(" ") == 2 for _, _, p, *_ in expected)


def test_phrases_of_nothing(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where("text is null")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_999, 1_000_000_000_003, 999_999_999_999
    got = spark.createDataFrame([(a, left, right)], "n long, x long, y long").select(collocations.score("n", "x", "y")).first()[0]
    assert got == 1_000_000 * a * a // (left * right)
