"""Toxic documents by a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and stems with any
ending, that come up in toxic ones alone. Its trie is intersected with Levenshtein automata
for one edit; the result is a table, or several for a large lexicon, that reads all words of many documents
side by side. Quotation marks around a hit tell a quotation from abuse, and what each
kind of hit says about a document is weighed by the labelled documents as well.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.llm.arrow_text import add_columns, code_points

#: Labelled documents of either label from which the lexicon and the weights are learned.
SAMPLE_ROWS = 4000
#: Different words before a term, in toxic documents, that make it a candidate.
WITNESSES = 5
#: How much more frequent a term must be in toxic documents.
TIMES_AS_FREQUENT = 20
#: Terms in one automaton; a larger lexicon has several.
AUTOMATON_TERMS = 200
STEM_LENGTHS = (4, 8)
#: Characters to either side in which quotation marks count.
CONTEXT = 200
QUOTES = "\"“”„«»"
#: (toxic, clean) documents that a hit counts for beside those seen, for an exact term and a misspelled one,
#: each plain and quoted. A misspelled term passes for the term until clean documents show otherwise; a quoted
#: one says nothing until documents do.
PRIORS = [(1.0, 0.2), (1.0, 1.0), (3.0, 0.03), (1.0, 1.0)]
#: Smaller weights are noise.
LEAST_WEIGHT = 0.5
END = "$"


@dataclass
class Automaton:
    """The lexicon's trie intersected with the automata for one edit.

    ``step[state * width + symbol]`` is the next state, 0 for none; ``inside`` and ``ending`` have what
    a state accepts, on the way and at a word's end: 2 * term + (1 if misspelled), or ``none``.
    """

    terms: list[str]
    symbols: np.ndarray
    width: int
    step: np.ndarray
    inside: np.ndarray
    ending: np.ndarray

    @property
    def none(self) -> int:
        return 2 * len(self.terms)

    def words(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts, and what it is accepted as."""
        symbols = np.append(self.symbols[codes], 0)
        symbols_at = np.flatnonzero((symbols[1:] > 0) & (symbols[:-1] == 0)) + 1
        borders = offsets[:-1][symbols[offsets[:-1]] > 0]  # a text starts a word, whatever stands before it
        starts = np.union1d(symbols_at, borders)
        ends_text = np.zeros(len(symbols), bool)
        ends_text[offsets[1:]] = True
        word, at = np.arange(len(starts)), starts
        state = np.ones(len(starts), np.int32)
        best = np.full(len(starts), self.none, np.int32)
        while len(word):
            symbol = symbols[at]
            over = (symbol == 0) | (ends_text[at] & (at > starts[word]))
            done = np.flatnonzero(over)
            best[word[done]] = np.minimum(best[word[done]], self.ending[state[done]])
            state = self.step[state * self.width + symbol]
            alive = np.flatnonzero(~over & (state > 0))
            word, at, state = word[alive], at[alive] + 1, state[alive]
            best[word] = np.minimum(best[word], self.inside[state])
        return starts, best


@dataclass
class Matcher:
    """All terms, in one automaton or several."""

    matchers: list[Automaton]

    @property
    def terms(self) -> list[str]:
        return [t for m in self.matchers for t in m.terms]

    @property
    def none(self) -> int:
        return sum(m.none for m in self.matchers)

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(document, class) of every word that matches; class is 2 * accepted + (1 if quoted).

        What several automata accept counts once, as an exact term if it is one.
        """
        codes, offsets = code_points(texts)
        starts, best = self.matchers[0].words(codes, offsets)
        best = np.where(best < self.matchers[0].none, best, self.none)
        first = self.matchers[0].none
        for matcher in self.matchers[1:]:
            own = matcher.words(codes, offsets)[1]
            better = (own < matcher.none) & ((best == self.none) | (own % 2 < best % 2))
            best = np.where(better, own + first, best)
            first += matcher.none
        found = np.flatnonzero(best < self.none)
        place = starts[found]
        document = np.searchsorted(offsets, place, side="right") - 1
        return document, 2 * best[found] + self._quoted(codes, offsets, document, place)

    @staticmethod
    def _quoted(codes: np.ndarray, offsets: np.ndarray, document: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether an odd number of quotation marks stands before a place, the last and the next one near it."""
        marks = np.flatnonzero(np.isin(codes, [ord(c) for c in QUOTES])) if len(place) else place
        before = np.searchsorted(marks, place)
        first = np.searchsorted(marks, offsets[document])
        padded = np.concatenate(([-CONTEXT - 1], marks, [len(codes) + CONTEXT + 1]))
        near = (place - padded[before] <= CONTEXT) & (padded[before + 1] - place <= CONTEXT)
        return near & ((before - first) % 2 == 1) & (padded[before + 1] < offsets[document + 1])


def build_matcher(terms: list[str], size: int = AUTOMATON_TERMS) -> Matcher:
    """All ``terms`` in automata of up to ``size`` terms each."""
    return Matcher([build_automaton(terms[i : i + size]) for i in range(0, len(terms), size)])


def build_automaton(terms: list[str]) -> Automaton:
    """One deterministic automaton for all ``terms``; those that end in ``$`` are words, the rest stems."""
    letters = sorted({c for t in terms for c in t if c != END})
    symbol = {c: i for i, c in enumerate(letters, 2)}  # 1 is any other letter or digit
    children: list[dict[int, int]] = [{}]
    word: dict[int, int] = {}
    stem: dict[int, int] = {}
    for i, term in enumerate(terms):
        node = 0
        for c in term.removesuffix(END):
            if symbol[c] not in children[node]:
                children[node][symbol[c]] = len(children)
                children.append({})
            node = children[node][symbol[c]]
        (word if term.endswith(END) else stem)[node] = i

    def follow(state: frozenset, s: int) -> frozenset:
        """Where the trie can be after one more letter, with no edit or one."""
        exact, edited = set(), set()
        for node, edits in state:
            child = children[node].get(s)
            if child is not None:
                (edited if edits else exact).add(child)
            if not edits:
                edited.add(node)  # a letter too many
                edited.update(children[node].values())  # another letter
                edited.update(c[s] for x in children[node].values() if s in (c := children[x]))  # one is missing
        return frozenset([(n, 0) for n in exact] + [(n, 1) for n in edited - exact])

    def accepted(state: frozenset, final: dict[int, int], ended: bool) -> int:
        found = [2 * final[n] + e for n, e in state if n in final]
        if ended:  # the last letter is missing
            found += [2 * final[c] + 1 for n, e in state if not e for c in children[n].values() if c in final]
        return min(found, key=lambda x: (x % 2, x), default=2 * len(terms))

    states = {frozenset([(0, 0)]): 1}
    rows = [[0] * (len(letters) + 2)] * 2
    todo = list(states)
    while todo:
        state = todo.pop()
        row = [0] * (len(letters) + 2)
        for s in range(1, len(row)):
            if new := follow(state, s):
                if new not in states:
                    states[new] = len(states) + 1
                    rows.append([])
                    todo.append(new)
                row[s] = states[new]
        rows[states[state]] = row
    none = 2 * len(terms)
    symbols = np.fromiter((chr(c).isalnum() for c in range(0x110000)), np.uint16, 0x110000)
    for c, s in symbol.items():
        symbols[[ord(x) for x in (c, c.upper()) if len(x) == 1]] = s
    return Automaton(
        terms,
        symbols,
        len(letters) + 2,
        np.array(rows, np.int32).ravel(),
        np.array([none, *(accepted(s, stem, False) for s in states)], np.int32),
        np.array([none, *(accepted(s, word, True) for s in states)], np.int32),
    )


@dataclass
class ToxicityModel:
    """``weights`` of the classes of hits and the log-odds ``base`` of a document without any."""

    matcher: Matcher | None
    base: float
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def scores(self, texts: pa.Array) -> np.ndarray:
        odds = np.full(len(texts), self.base)
        if self.matcher:
            document, kind = np.unique(np.stack(self.matcher.hits(texts)), axis=1)
            odds += np.bincount(document, self.weights[kind], len(texts))
        return 1 / (1 + np.exp(-odds))


def sample_labels(labels: DataFrame, doc_id: str = "doc_id", label: str = "toxic", rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, label) of at most ``rows`` documents of each label, 1 and 0, spread by a hash of the id."""
    known = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{label}`").cast("int").alias("label"))
    parts = [known.where((F.col("label") == v) & F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for v in (0, 1)]
    return parts[0].unionByName(parts[1])


def find_terms(labelled: DataFrame) -> list[str]:
    """Words and stems that come up in toxic texts alone.

    Occurrences count once for each different word before them, so a passage that was copied
    a thousand times is one witness.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    pairs = F.arrays_zip(words.alias("w"), F.concat(F.array(F.lit("")), words).alias("before"))
    seen = labelled.select("label", F.explode(pairs).alias("p")).select("label", "p.w", "p.before").where("w is not null")
    counted = seen.groupBy("w").agg(
        *(F.count_distinct(F.when(F.col("label") == v, F.col("before"))).alias(n) for v, n in ((1, "toxic"), (0, "clean")))
    )
    short, long = STEM_LENGTHS
    cuts = F.filter(F.sequence(F.lit(short), F.lit(long)), lambda n: n < F.length("w"))
    terms = F.concat(F.transform(cuts, lambda n: F.substring("w", F.lit(1), n)), F.array(F.concat("w", F.lit(END))))
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    total = counted.agg(*sums).first()
    if not total.toxic or not total.clean:
        return []
    by_term = counted.select(F.explode(terms).alias("term"), "toxic", "clean").groupBy("term").agg(*sums)
    times = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((total.clean + 1) / (total.toxic + 1))
    found = by_term.where((F.col("toxic") >= WITNESSES) & (times >= TIMES_AS_FREQUENT) & (F.length("term") >= short))
    return _distinct_terms({r.term: r.toxic for r in found.collect()})  # the sample bounds them


def _distinct_terms(counts: dict[str, int]) -> list[str]:
    """Without stems that have one ending only, and without what a shorter stem covers."""
    longest = defaultdict(int)
    for term, n in counts.items():
        for end in range(1, len(term)):
            longest[term[:end]] = max(longest[term[:end]], n)
    closed = {t for t, n in counts.items() if t.endswith(END) or longest[t] < 0.9 * n}
    kept = [t for t in closed if not any(t[:end] in closed for end in range(1, len(t)))]
    return sorted(kept, key=lambda t: (-counts[t], t))


def learn(labelled: DataFrame, toxic_share: float) -> ToxicityModel:
    """Learn from (text, label) rows, a bounded sample, in which ``toxic_share`` of all documents is label 1.

    Rows with a NULL text or label are ignored. Without a term that tells the labels apart, every
    text gets ``toxic_share`` as its score.
    """
    labelled = labelled.select("text", F.col("label").cast("int").alias("label")).where("text is not null and label is not null")
    terms = find_terms(labelled)
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    base = math.log(share / (1 - share))
    if not terms:
        return ToxicityModel(None, base)
    matcher = build_matcher(terms)
    shared = labelled.sparkSession.sparkContext.broadcast(matcher)

    def compute(texts: pa.Array) -> list:
        found: list[set] = [set() for _ in range(len(texts))]
        for document, kind in zip(*shared.value.hits(texts), strict=True):
            found[document].add(int(kind))
        return [[[-1, *sorted(own)] for own in found]]

    kinds = add_columns(labelled.distinct(), "text", "kinds array<int>", compute, ["label"])
    seen = np.zeros((2 * matcher.none, 2))
    totals = np.ones(2)
    for r in kinds.select("label", F.explode("kinds").alias("kind")).groupBy("label", "kind").count().collect():
        if r.kind < 0:
            totals[r.label] += r["count"]
        else:
            seen[r.kind, r.label] = r["count"]
    prior = np.array(PRIORS * len(terms))
    toxic, clean = seen[:, 1] + prior[:, 0], seen[:, 0] + prior[:, 1]
    weights = np.log(toxic / clean) - math.log(totals[1] / totals[0])
    # A term from few documents can be there by chance, so it weighs less by its standard error, and so do its misspellings.
    exact, misspelled = weights[::4], weights[2::4]
    exact -= np.clip(exact, 0, np.sqrt(1 / toxic + 1 / clean)[::4])
    np.minimum(misspelled, exact, out=misspelled)
    return ToxicityModel(matcher, base, np.where(abs(weights) < LEAST_WEIGHT, 0, weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None, score: str = "score"
) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is toxic given its whole text.

    NULL and empty texts get the score of a text without a hit. ``keep`` names the columns of ``docs`` to
    carry along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text, f"`{score}` double", lambda texts: [shared.value.scores(texts)], keep)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    All labels give the share of toxic documents; terms and weights come from a sample of at most
    ``SAMPLE_ROWS`` documents of each label.
    """
    share = labels.where(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0] or 0.0
    # At most twice SAMPLE_ROWS ids.
    return learn(docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels)), "doc_id"), share)
