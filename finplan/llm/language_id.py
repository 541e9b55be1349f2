"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which a forward pass gets in one sweep. The probabilities
are learned by expectation-maximisation from the most frequent words of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.llm.arrow_text import add_columns, code_points
from finplan.llm.tokens import vocabulary_path

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNDETERMINED = "und"
#: Different labelled texts of each language from which word counts are taken, about.
SAMPLE_ROWS = 4000
#: Different words of each language, the most frequent ones, from which probabilities are learned.
SAMPLE_WORDS = 20000
ITERATIONS = 5
#: Expected count that every piece has in every language beside what is seen.
SMOOTHING = 0.05
#: Longer words are scored in parts of this length, so that their probabilities don't vanish.
WORD_LENGTH = 32
CODES = 0x110000
#: Bytes of text scored at once: the more, the more often a word is scored once for many places.
SCORED_BYTES = 4 << 20


@dataclass
class LanguageModel:
    """Piece probabilities of each language, and a trie of the pieces.

    ``symbols`` has the symbol of each character, 0 for what is no letter, 1 for the start of a word
    and 2 for letters that no labelled word has. The trie has a step from a node by a symbol if ``node * width + symbol`` is in
    ``steps``, which is sorted; the node that it leads to is at the same place of ``nodes``.
    """

    languages: list[str]
    prior: np.ndarray
    symbols: np.ndarray
    width: int
    steps: np.ndarray
    nodes: np.ndarray
    piece: np.ndarray
    probability: np.ndarray

    def matches(self, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """(from, to, piece) of all pieces in words, by distance of ``from`` from the word's start.

        Words lie in ``flat``, longest first, each followed by a 0. No two matches of
        one tuple end at the same place.
        """
        for depth in range(int(lengths[0]) if len(lengths) else 0):
            begin = starts[: np.searchsorted(-lengths, -depth)] + depth
            node, at = np.ones(len(begin), np.int64), begin
            while len(begin):
                step = node * self.width + flat[at]
                place = np.searchsorted(self.steps, step)
                alive = np.flatnonzero(self.steps[place] == step)
                begin, at, node = begin[alive], at[alive] + 1, self.nodes[place[alive]]
                ids = self.piece[node]
                whole = np.flatnonzero(ids >= 0)
                yield begin[whole], at[whole], ids[whole]

    def forward(self, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each place, the summed probability of all segmentations of the word up to there."""
        reached = np.zeros((len(flat) + 1, len(self.languages)))
        reached[starts] = 1
        for begin, end, ids in self.matches(flat, starts, lengths):
            reached[end] += reached[begin] * self.probability[ids]
        return reached

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The log-probability of each text in each language, 0 without letters."""
        codes, offsets = code_points(texts)
        symbols = self.symbols[codes]
        letter = symbols > 0
        edges = np.flatnonzero(np.diff(np.concatenate(([0], letter.view(np.int8), [0]))))
        # A text's end also ends a word.
        starts, ends = _cut(edges[::2], edges[1::2], offsets[1:-1])
        if not len(starts):
            return np.zeros((len(texts), len(self.languages)))
        lengths = ends - starts
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        hashed = symbols[letter].astype(np.uint64) * POWERS[inside]
        keys = np.add.reduceat(hashed, np.cumsum(lengths) - lengths)
        _, first, word = np.unique(keys, return_index=True, return_inverse=True)
        longest_first = np.argsort(-lengths[first], kind="stable")
        rank = np.empty(len(first), np.int64)
        rank[longest_first] = np.arange(len(first))
        flat, at, size = _lay_out(symbols, starts[first][longest_first], lengths[first][longest_first])
        logs = np.log(self.forward(flat, at, size)[at + size])
        document = np.searchsorted(offsets, starts, side="right") - 1
        ranks = rank[word]
        return np.stack(
            [np.bincount(document, logs[ranks, k], len(texts)) for k in range(len(self.languages))], axis=1
        )


#: Odd multipliers for hashing a word by the place of each of its letters.
POWERS = np.cumprod(np.full(WORD_LENGTH + 1, 0x9E3779B97F4A7C15, np.uint64))


def _cut(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words cut at the borders between texts, and every ``WORD_LENGTH`` letters."""
    inner = borders[np.searchsorted(starts, borders, side="left") > np.searchsorted(ends, borders, side="right")]
    starts, ends = np.sort(np.concatenate((starts, np.unique(inner)))), np.sort(np.concatenate((ends, np.unique(inner))))
    parts = -(-(ends - starts) // WORD_LENGTH)
    if len(parts) and parts.max() > 1:
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + step * WORD_LENGTH
        ends = np.minimum(np.repeat(ends, parts), starts + WORD_LENGTH)
    return starts, ends


def _lay_out(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple:
    """Words one after the other, each with the start symbol before and a 0 behind it."""
    sizes = lengths + 2
    at = np.cumsum(sizes) - sizes
    flat = np.zeros(sizes.sum(), np.int64)
    flat[at] = 1
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    flat[np.repeat(at + 1, lengths) + inside] = symbols[np.repeat(starts, lengths) + inside]
    return flat, at, lengths + 1


def word_counts(labelled: DataFrame, text: str, language: str, rows: int, words: int) -> dict[str, dict[str, int]]:
    """For each language, its most frequent words in about ``rows`` different texts, with their counts.

    The texts are those that hash lowest, or all if there are fewer; copies of a text count once.
    """
    known = labelled.select(F.col(f"`{text}`").alias("t"), F.col(f"`{language}`").cast("string").alias("l")).where(
        "t is not null and l is not null"
    )
    different = known.select("l", F.xxhash64("t").alias("h")).distinct()
    sizes = {r.l: r.n for r in different.groupBy("l").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, rows / n))))
    kept = known.where(F.pmod(F.xxhash64("t"), F.lit(1 << 20)) < F.element_at(share, F.col("l")) * (1 << 20)).distinct()
    split = kept.select("l", F.explode(F.regexp_extract_all(F.lower("t"), F.lit(r"\p{L}+"), F.lit(0))).alias("w"))
    counted = split.groupBy("l", "w").agg(F.count("*").alias("n"))
    order = Window.partitionBy("l").orderBy(F.desc("n"), "w")
    found: dict[str, dict[str, int]] = {name: {} for name in sorted(sizes)}
    for r in counted.withColumn("k", F.row_number().over(order)).where(F.col("k") <= words).collect():
        found[r.l][r.w] = r.n
    return {name: own for name, own in found.items() if own}


def learn(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    vocabulary: str | None = None,
    rows: int = SAMPLE_ROWS,
    words: int = SAMPLE_WORDS,
) -> LanguageModel | None:
    """Piece probabilities for each language in ``labelled``, None if no row has a language and a word.

    Word counts come from about ``rows`` different texts of each language; rows with a NULL text or language are ignored.
    """
    counts = word_counts(labelled, text, language, rows, words)
    if not counts:
        return None
    languages = list(counts)
    types = sorted({w[:WORD_LENGTH] for own in counts.values() for w in own}, key=lambda w: (-len(w), w))
    table = np.zeros((len(types), len(languages)))
    place = {w: i for i, w in enumerate(types)}
    for k, own in enumerate(counts.values()):
        for w, n in own.items():
            table[place[w[:WORD_LENGTH]], k] += n
    letters = sorted({c for own in counts.values() for w in own for c in w})
    symbol = {WORD_START: 1} | {c: i for i, c in enumerate(letters, 3)}
    model = _trie(_pieces(vocabulary_path(vocabulary, VOCABULARY), symbol), languages, table.sum(0), symbol)
    coded = model.symbols[np.frombuffer("".join(types).encode("utf-32-le"), np.uint32)]
    sizes = np.array([len(w) for w in types])
    flat, at, size = _lay_out(coded, np.cumsum(sizes) - sizes, sizes)
    found = list(model.matches(flat, at, size))
    for _ in range(ITERATIONS):
        model.probability = _expected(model, found, flat, at, size, table)
    return model


def _pieces(path: str, symbol: dict[str, int]) -> list[tuple[int, ...]]:
    """The vocabulary's pieces of known letters as symbols, and each symbol alone."""
    source = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {source.id_to_piece(i) for i in range(source.get_piece_size())}
    spelled = {tuple(symbol[c] for c in t) for t in texts if t and all(c in symbol for c in t)}
    return sorted(spelled | {(s,) for s in (1, 2, *symbol.values())})


def _trie(pieces: list[tuple[int, ...]], languages: list[str], totals: np.ndarray, symbol: dict[str, int]) -> LanguageModel:
    nodes: dict[tuple[int, ...], int] = {(): 1}
    for p in pieces:
        for end in range(1, len(p) + 1):
            nodes.setdefault(p[:end], len(nodes) + 1)
    width = max(symbol.values()) + 1
    # The last step is none: it lies behind all others, so that each search ends at a place.
    steps = sorted([(nodes[p[:-1]] * width + p[-1], node) for p, node in nodes.items() if p] + [((len(nodes) + 2) * width, 0)])
    keys, targets = np.array(steps, np.int64).T.copy()
    piece = np.full(len(nodes) + 1, -1, np.int32)
    piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))
    symbols = np.fromiter((2 if chr(c).isalpha() else 0 for c in range(CODES)), np.int32, CODES)
    for c, s in symbol.items():
        if c != WORD_START:
            symbols[[ord(x) for x in (c, c.upper()) if len(x) == 1]] = s
    even = np.full((len(pieces), len(languages)), 1 / len(pieces))
    return LanguageModel(languages, totals / totals.sum(), symbols, width, keys, targets, piece, even)


def _expected(model: LanguageModel, found: list, flat, at, size, counts: np.ndarray) -> np.ndarray:
    """Piece probabilities from how often each piece is expected in all segmentations."""
    before = np.zeros((len(flat) + 1, counts.shape[1]))
    before[at] = 1
    for begin, end, ids in found:
        before[end] += before[begin] * model.probability[ids]
    after = np.zeros_like(before)
    after[at + size] = counts / before[at + size]
    uses = np.full(model.probability.shape, SMOOTHING)
    for begin, end, ids in reversed(found):
        through = model.probability[ids] * after[end]
        np.add.at(uses, ids, before[begin] * through)
        np.add.at(after, begin, through)
    return uses / uses.sum(0)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the text.

    Texts that are NULL, empty or without a letter are ``und`` with a score of 0, as are
    all texts without a model. ``keep`` names the columns of ``docs`` to carry along.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(model)

    def compute(texts: pa.Array) -> list:
        own = shared.value
        if own is None:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        logs = own.scores(texts)
        some = logs.any(axis=1)
        logs = logs + np.log(own.prior)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        names = np.where(some, np.array(own.languages, object)[odds.argmax(axis=1)], UNDETERMINED)
        return [names, np.where(some, odds.max(axis=1) / odds.sum(axis=1), 0.0)]

    return add_columns(docs, text, "lang_pred string, score double", compute, keep, SCORED_BYTES)
