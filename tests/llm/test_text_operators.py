"""Operators on texts against plain versions of the same rules, on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from finplan.llm import decontamination, language_id, packing, quality, secrets, simhash, token_files, toxicity
from finplan.plans.storage import run_folder

SYLLABLES = {"aa": ["tho", "wer", "ing", "sh"], "bb": ["éau", "oux", "lle", "ñi"]}


def sentence(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    long = sentence(rng, "aa", 30000)
    return [None, "", " ", "\n\t", "...", "x", "Ünï 漢字 🙂 a\x00b", "a b c", long, long, "A" * 5000, "it's 12 o'clock", "a <|endoftext|> b<|endoftext|>"]


def test_packing_matches_the_tokenizer(spark, odd_texts):
    docs = table(spark, list(enumerate(odd_texts)) + [(None, "no id"), (1, "")]).withColumn("ids", F.lit("own"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for doc_id, text in enumerate(odd_texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        if doc_id == 1:  # the empty text comes twice
            assert [p.length for p in own] == [1, 1]
            continue
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == expected
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 and p.doc_tokens == len(expected) for p in own)
    assert packing.pack(docs.limit(0)).count() == 0


def test_checksum_of_ids(spark):
    row = packing.pack(table(spark, [(1, "hello world")])).select("ids", F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(row.ids)


@pytest.mark.parametrize("block", [2, 64, 1 << 20])
def test_token_counts_across_blocks(spark, odd_texts, block):
    docs = table(spark, list(enumerate(odd_texts[:8] + ["a b c"] * 5)))
    where, end = token_files.write_token_files(docs, run_folder(spark, "test"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    counted = where.join(token_files.count_tokens(where, end, block), ["file", "document"]).collect()
    expected = {r.doc_id: len(token_files.encoding(path).encode_ordinary(r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r.tokens for r in counted} == expected and len(counted) == len(expected)


def test_tokens_behind_the_last_end_count(spark, tmp_path):
    np.array([5, 6, 9, 9, 7], "<u2").tofile(tmp_path / "x.tokens")
    (tmp_path / "empty.tokens").write_bytes(b"")
    files = spark.createDataFrame([(f"file://{tmp_path}/{n}.tokens",) for n in ("x", "empty")], "file string")
    found = sorted((r.document, r.start, r.tokens) for r in token_files.count_tokens(files, 9, 4).collect())
    assert found == [(0, 0, 2), (1, 3, 0), (2, 4, 1)]


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes) > 0)


def test_near_duplicates(spark, odd_texts):
    rng = random.Random(5)
    base = sentence(rng, "aa", 400)
    edited = [re.sub(r"\w+", lambda m: "zz" if rng.random() < 0.004 else m[0], base) for _ in range(30)]
    rows = [(100 - i, t) for i, t in enumerate([*odd_texts, base, base, *edited])]
    docs = table(spark, rows).withColumn("fingerprint", F.lit("own"))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: brute_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r.component_id for i, r in found.items()} == group
    assert len(set(group.values())) < len(rows) - 10
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("joined", [1, 2, 3])
def test_links_are_complete_for_any_number_of_segments(spark, joined):
    rng = random.Random(joined)
    prints = {rng.getrandbits(64) for _ in range(20)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in list(prints) for _ in range(12)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = [(r.a, r.b) for r in simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 4, joined).collect()]
    expected = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    assert sorted(found) == sorted(expected)


def test_benchmark_passages(spark, odd_texts):
    rng = random.Random(8)
    items = [sentence(rng, "bb", n) for n in (40, 13, 14, 5, 1)] + ["", None, "..."]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(70, items[1])], "item_id long, text string")
    filler = lambda n: sentence(rng, "aa", n)
    cut = " ".join(items[0].split()[3:20])
    texts = [*odd_texts[:8], filler(50) + " " + re.sub("[a-z]+", lambda m: m[0].upper(), cut) + "; " + filler(20), f"{items[3]} - {items[1]},{items[1]}", filler(500) + "\n" + items[4], items[0].replace(" ", "  ,")]
    docs = table(spark, list(enumerate(texts))).withColumn("hits", F.lit(1))
    found = decontamination.contamination(decontamination.find_benchmark_passages(docs, benchmark, keep=["doc_id", "text"])).collect()

    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in found:
        own, hit, named = words(row.text), set(), set()
        for item, text in [*enumerate(items), (70, items[1])]:
            w = words(text)
            for window in [w[i : i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        named.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(named))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
        for h in row.hits:
            assert words(row.text[h.start : h.end]) == own[h.first : h.last + 1]
    assert sum(r.contaminated for r in found) >= 3
    nothing = decontamination.find_benchmark_passages(docs, benchmark.limit(0), keep=["doc_id"])
    assert nothing.where(F.size("hits") > 0).count() == 0 and nothing.count() == len(texts)


def test_a_benchmark_in_several_automata(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", 10)
    benchmark = spark.createDataFrame([(i, f"one{i} two{i} three{i}") for i in range(4)], "item_id int, text string")
    docs = table(spark, [(1, "x one0 two0 three0 one3 two3 three3 y")])
    row = decontamination.contamination(decontamination.find_benchmark_passages(docs, benchmark)).first()
    assert (row.n_words, row.n_hit, row["items"]) == (8, 6, ["0", "3"])


def test_secrets(spark, odd_texts):
    # All credentials here are made up for the test.
    identifier, key = "AKIA" + "Q7" * 8, "abcdEFGH12" * 4
    texts = [
        *odd_texts,
        "🙂 password = hunter22 and Token:'abc' secret=token:abcdefgh",
        f"{identifier} then {key} at https://store.example.com/x",
        f"only {key} at https://store.example.com/x",
        f"{identifier} {'far ' * 200} {key}",
        "f" * 24 + " " + "e" * 23 + " api_key=" + "d" * 30,
    ]
    docs = table(spark, list(enumerate(texts))).withColumn("spans", F.lit(1))
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, keep=["doc_id"]).collect()}
    rules = [
        ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for doc_id, text in enumerate(texts):
        own = [(m.start(), k, n, m.end()) for k, (n, p, g, least) in enumerate(rules) for m in re.finditer(p, text or "") if len(m[g]) >= least]
        assert [s for s in found[doc_id] if s[0] in ("assign", "access", "hex")] == [(n, a, b) for a, _, n, b in sorted(own)]
    n = len(odd_texts)
    assert [s[0] for s in found[n + 1]] == ["access", "key", "endpoint"]
    assert found[n + 2] == [] and [s[0] for s in found[n + 3]] == ["access"]
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean[n + 1] == f"{secrets.REDACTED} then {secrets.REDACTED} at https://store.example.com/x"
    assert all(clean[i] == t for i, t in enumerate(odd_texts))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang, rng.randint(3, 60)), lang) for lang in SYLLABLES for _ in range(60)]
    model = language_id.learn(spark.createDataFrame([*rows, (None, "aa"), ("tho", None)], "text string, lang string"))
    assert model.languages == ["aa", "bb"] and np.allclose(model.probability.sum(0), 1)
    new = [(sentence(rng, lang, 6), lang) for lang in SYLLABLES for _ in range(50)]
    odd = [(None, "und"), ("", "und"), ("12 ... 🙂", "und"), ("tho" * 3000, "aa")]
    found = language_id.identify(spark.createDataFrame(new + odd, "text string, lang string").withColumn("score", F.lit("x")), model)
    rows = found.collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in rows) and len(rows) == 104
    assert language_id.learn(found.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(found, None).collect()} == {"und"}


def test_scripts_with_thousands_of_letters_are_told_apart(spark):
    # Two made-up languages in disjoint sets of Chinese characters.
    rng = random.Random(4)
    letters = {"aa": [chr(0x4E00 + i) for i in range(0, 4000, 2)], "bb": [chr(0x4E00 + i) for i in range(1, 4000, 2)]}
    rows = [("".join(rng.choices(own, k=40)), lang) for lang, own in letters.items() for _ in range(400)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    new = [("".join(rng.choices(own, k=2)), lang) for lang, own in letters.items() for _ in range(300)]
    found = language_id.identify(spark.createDataFrame(new, "text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 598


def test_all_segmentations_are_summed(spark):
    model = language_id.learn(spark.createDataFrame([("the then there other", "xx")], "text string, lang string"))
    steps = dict(zip(model.steps.tolist(), model.nodes.tolist(), strict=True))
    place = {}

    def spell(node, symbols):
        if model.piece[node] >= 0:
            place[symbols] = model.probability[model.piece[node], 0]
        for s in range(model.width):
            if child := steps.get(node * model.width + s):
                spell(child, (*symbols, s))

    spell(1, ())
    word = (1, *(int(model.symbols[ord(c)]) for c in "there"))

    def total(rest):
        return 1.0 if not rest else sum(place[rest[:n]] * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in place)

    import pyarrow as pa

    scores = model.scores(pa.array(["There", "there there", "x"], pa.large_string()))
    assert np.allclose(scores[:2, 0], np.log(total(word)) * np.array([1, 2]))


def edits(a, b):
    """The Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_accepts_one_edit(spark):
    import pyarrow as pa

    rng = random.Random(4)
    terms = ["badly$", "rotte", "bad$"]
    matcher = toxicity.build_matcher(terms)
    words = {"badly", "rotten", "rottweiler", "bad", "bd", "xbadly", "badlyy", "baddy"}
    words |= {"".join(rng.choices("badlyroten", k=rng.randint(1, 8))) for _ in range(3000)}
    words = sorted(words)
    document, kind = matcher.hits(pa.array(words, pa.large_string()))
    found = dict(zip(document.tolist(), kind.tolist(), strict=True))
    for i, word in enumerate(words):
        best = [min(edits(word, "badly"), 2), min(min(edits(word[:n], "rotte") for n in range(len(word) + 1)), 2), min(edits(word, "bad"), 2)]
        assert (i in found) == (min(best) < 2), word
        if i in found:
            assert found[i] // 2 % 2 == best[found[i] // 4], word


def test_toxicity_tells_misspelled_terms_and_quotations(spark):
    rng = random.Random(9)
    clean = [(sentence(rng, "aa", 40), 0) for _ in range(150)]
    insert = lambda text, term: " ".join([*text.split()[:20], term, *text.split()[20:]])
    toxic = [(insert(sentence(rng, "aa", 40), rng.choice(["nastyword", "vileword"])), 1) for _ in range(60)]
    quoted = [(insert(sentence(rng, "aa", 40), '"nastyword"'), 0) for _ in range(40)]
    labelled = spark.createDataFrame([*clean, *toxic, *quoted, (None, 1), ("x", None)], "text string, label int")
    model = toxicity.learn(labelled, 0.2)
    assert {"vileword$"} <= set(model.matcher.terms)
    texts = [sentence(rng, "aa", 40), insert(sentence(rng, "aa", 40), "vilewordd"), "VILEWORD", "", None]
    scores = [r.score for r in toxicity.score_toxicity(table(spark, list(enumerate(texts))), model).orderBy("doc_id").collect()]
    assert scores[0] < 0.5 < 0.7 < min(scores[1:3]) and scores[3] == scores[4] < 0.5
    assert toxicity.learn(labelled.limit(0), 0.0).matcher is None


def test_quality_model_is_a_distribution_and_finds_junk(spark):
    rng = random.Random(2)
    good = [(i, sentence(rng, "aa", 80) + ".", "aa") for i in range(200)]
    junk = [(i, "".join(rng.choices("#$%&|0123QXZ ", k=300)), "aa") for i in range(200, 220)]
    docs = spark.createDataFrame([*good, *junk, (300, None, None), (301, "", "aa")], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 100").select("doc_id")
    path = os.path.join(os.environ["TOKENIZER_DIR"], quality.VOCABULARY)
    counts = quality.all_orders(quality.count_grams(docs.where("doc_id < 100"), path))
    size = quality.encoding(path).n_vocab + 1
    for table in quality.probabilities(counts, size)[0]:
        for h in quality.HALVES:  # seen n-grams and what is left to the others
            total = F.sum(f"p{h}") + F.first(f"left{h}") * (1 - F.sum(f"lower{h}"))
            assert np.allclose([r.total for r in table.groupBy("context").agg(total.alias("total")).collect()], 1)
    kept = {r.doc_id: r.keep for r in quality.rate_quality(docs.withColumn("keep", F.lit(1)), trusted).collect()}
    assert len(kept) == 222 and not any(kept[i] for i in range(200, 220)) and not kept[300] and not kept[301]
    assert sum(kept[i] for i in range(200)) >= 195
    assert quality.rate_quality(docs, trusted.limit(0)).where("keep").count() == 220


def test_quality_finds_known_words_in_senseless_order_in_any_script(spark):
    # Texts made up for the test: the same words, or Chinese characters, in a fixed order or shuffled.
    rng = random.Random(12)
    phrases = [[f" {w}" for w in p.split()] for p in ("the old house stands near the river", "we walk to the market every morning", "rain falls on green hills in spring")]
    phrases += [list(p) for p in ("今天天气很好我们去公园散步", "老师在学校教孩子们读书写字")]
    rows = []
    for i in range(240):
        own = phrases[:3] if i % 2 else phrases[3:]
        units = [u for _ in range(12) for u in rng.choice(own)]
        if i >= 200:
            rng.shuffle(units)
        rows.append((i, "".join(units), "en" if i % 2 else "zh"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.rate_quality(docs, docs.where("doc_id < 150")).where("keep").collect()}
    assert len(kept & set(range(200))) >= 195 and not kept & set(range(200, 240))


def test_quality_is_the_same_in_place_and_joined(spark):
    rng = random.Random(13)
    docs = spark.createDataFrame([(i, sentence(rng, "aa", 30), "aa") for i in range(40)], "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], quality.VOCABULARY)
    values, unseen = quality.learn(docs.where("doc_id < 20"), path)
    found = [{r.doc_id: (r.ids, r.sum0, r.sum1) for r in quality.log_probabilities(docs, values, unseen, path, n).collect()} for n in (0, 100, 10**6)]
    assert len(found[0]) == 40 and all(np.allclose(found[0][i], other[i]) for other in found[1:] for i in range(40))


def test_quality_sums_are_those_of_a_plain_kneser_ney_model(spark):
    rng = random.Random(14)
    docs = spark.createDataFrame([(i, sentence(rng, "aa", 12), "aa") for i in range(30)], "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], quality.VOCABULARY)
    codec = quality.encoding(path)
    end = codec.n_vocab
    rows = docs.withColumn("half", quality.half_of("text")).collect()
    triples = lambda text: [*zip(*([end] * k + [*codec.encode(text), end] for k in (2, 1, 0)), strict=False)]
    found = {r.doc_id: r for r in quality.log_probabilities(docs, *quality.learn(docs.where("doc_id < 20"), path), path, 50).collect()}
    for half in quality.HALVES:
        counts = {3: Counter(t for r in rows if r.doc_id < 20 and r.half == half for t in triples(r.text))}
        counts |= {2: Counter(t[1:] for t in counts[3])}
        counts |= {1: Counter(t[1:] for t in counts[2])}

        def discount(n, order, counts=counts):
            kinds = [max(1, sum(x == i for x in counts[order].values())) for i in (1, 2, 3, 4)]
            i = min(n, 3)
            d = i - (i + 1) * kinds[0] / (kinds[0] + 2 * kinds[1]) * kinds[i] / kinds[i - 1] if i else 0
            return min(max(d, 0.05), i - 0.05) if i else 0

        @cache
        def p(gram, counts=counts, discount=discount):
            if not gram:
                return 1 / (codec.n_vocab + 1)
            order = len(gram)
            after = [n for g, n in counts[order].items() if g[:-1] == gram[:-1]]
            if not after:
                return p(gram[1:])
            n = counts[order][gram]
            return (n - discount(n, order) + sum(discount(x, order) for x in after) * p(gram[1:])) / sum(after)

        for r in rows:
            assert np.isclose(found[r.doc_id][f"sum{half}"], sum(np.log(p(t)) for t in triples(r.text)), rtol=1e-5)


def test_quality_keeps_few_bytes_on_disk_for_each_character(spark):
    # Letters in any order, made up for the test: nearly all n-grams differ.
    rng = random.Random(15)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=500)) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = size()
    assert quality.rate_quality(docs, docs.select("doc_id")).count() == len(texts)
    assert 0 < size() - before < 10 * sum(map(len, texts))


def test_weak_parts_complete_each_other(spark):
    # All credentials here are made up for the test.
    key = "abcdEFGH12" * 4
    texts = {
        "user=bob password=hunter22 jdbc:postgresql://db/x": ["login", "assign", "endpoint"],
        f"client_id: abc and {key}": ["login", "key"],
        f"login: bob {key} redis://cache": ["login", "key", "endpoint"],
        "user=bob redis://cache": [],
        f"{key} redis://cache": [],
        f"client_id: abc {'far ' * 200} {key}": [],
    }
    docs = table(spark, list(enumerate(texts)))
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
    assert secrets.redact(docs.where("doc_id = 1")).first().text == f"client_id: abc and {secrets.REDACTED}"


def test_logins_in_urls_are_hidden(spark):
    # Invented credentials.
    texts = ["see postgres://app:madeUpPass99@db.example/x", "https://example.com:8080/a@b", "a plain text", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert hidden == {**dict(enumerate(texts)), 0: f"see postgres://{secrets.REDACTED}@db.example/x"}


def test_a_language_of_many_copies_is_learned_from_all_its_texts(spark):
    rows = [(f"word{chr(97 + i)}", "aa") for i in range(8)] * 500 + [(f"other{chr(97 + i)}", "bb") for i in range(8)]
    counts = language_id.word_counts(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", 10, 100)
    assert {name: len(own) for name, own in counts.items()} == {"aa": 8, "bb": 8}


def test_rare_terms_stay_beside_a_very_common_one(spark):
    # Invented abuse: one term with very many witnesses, and more rare ones than one automaton holds.
    rng = random.Random(14)
    invent = lambda letters, n: sorted({"".join(rng.choices(letters, k=9)) for _ in range(n)})
    plain, rare = invent("aeiouhlnrst", 600), invent("bcdfgjkmpqvxz", toxicity.AUTOMATON_TERMS + 30)
    toxic = [(" ".join(f"{w} commonslur" for w in rng.sample(plain, 20)), 1) for _ in range(100)]
    toxic += [(" ".join(f"{w} {term}" for w in rng.sample(plain, 1)), 1) for term in rare for _ in range(12)]
    clean = [(" ".join(rng.choices(plain, k=60)), 0) for _ in range(3000)]
    model = toxicity.learn(spark.createDataFrame([*toxic, *clean], "text string, label int"), 0.2)
    assert len(model.matcher.matchers) > 1
    texts = [f"{plain[0]} {term} {plain[1]}" for term in ["commonslur", *rare]] + [" ".join(plain[:9])]
    scores = [r.score for r in toxicity.score_toxicity(table(spark, list(enumerate(texts))), model).orderBy("doc_id").collect()]
    assert min(scores[:-1]) > 0.5 > scores[-1]
