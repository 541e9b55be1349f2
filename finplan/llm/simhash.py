"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits. To find all pairs that differ in at most ``distance``
bits by equality joins, the bits are cut into so few segments that at least one
segment, or one combination of a few, differs in at most one bit. Every
such combination is indexed once for each of its bits, with that bit deleted: two
fingerprints that agree but for one bit then share a signature. Candidates are
verified by counting the differing bits within the join itself.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.llm.arrow_text import add_columns
from finplan.llm.components import connected_components
from finplan.llm.scratch import saved

BITS = 64
HASH_SEED = 42
#: Chance candidates that each fingerprint may meet before more segments are joined.
CHANCE_CANDIDATES = 64
#: A fingerprint with more than one in so many documents is frequent; there can't be more of them than this.
FREQUENT_ONE_IN = 10_000


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """Majority of the hash bits of all word shingles of a text, 0 for a text without words."""
    words = text.lower().split()  # of bytes: changes A-Z only and splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - words_per_shingle + 1)
    last = ends[-count:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), last.tolist(), strict=True)], ">u8"
    )
    ones = np.zeros(BITS, np.int64)
    for part in range(0, count, 1 << 16):
        block = hashes[part : part + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(len(block), 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", words_per_shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column fingerprint (long, the 64 bits of the SimHash).

    A text without words, an empty one and NULL have the fingerprint 0.
    """

    def compute(texts: pa.Array) -> list:
        return [[fingerprint(t.as_buffer().to_pybytes(), words_per_shingle) for t in texts.cast(pa.large_binary())]]

    return add_columns(docs, text, "fingerprint long", compute, keep)


def masks(distance: int, joined: int) -> list[list[int]]:
    """For each combination of ``joined`` segments, the bits that it covers.

    Among so many segments, some combination always has at most one of the
    ``distance`` differing bits: with single segments, all would need two each;
    with larger combinations, all segments but a few would need one each.
    """
    pieces = distance // 2 + 1 if joined == 1 else distance + joined - 1
    segments = [list(map(int, part)) for part in np.array_split(np.arange(BITS), pieces)]
    return [sum(chosen, []) for chosen in combinations(segments, joined)]


def segments_to_join(fingerprint_count: int, distance: int) -> int:
    """How many segments to join on so that chance candidates stay few for each fingerprint."""
    joined = 1
    while joined < 6:
        chance = sum(len(bits) / 2.0 ** (len(bits) - 1) for bits in masks(distance, joined))
        if chance * fingerprint_count <= CHANCE_CANDIDATES:
            break
        joined += 1
    return joined


def near_links(prints: DataFrame, distance: int = 4, joined: int = 1) -> DataFrame:
    """Every pair of different fingerprints with at most ``distance`` differing bits, once.

    ``prints`` has the distinct longs fingerprint; the result has the columns
    a < b. A pair can share many signatures; it is kept only where it meets first,
    so the join puts out as many rows as there are links.
    """
    combos = masks(distance, joined)
    variants = [(c * BITS + i, _long(set(bits) - {bit})) for c, bits in enumerate(combos) for i, bit in enumerate(bits)]
    table = F.array(*(F.struct(F.lit(v).alias("variant"), F.lit(mask).alias("mask")) for v, mask in variants))
    signed = prints.select("fingerprint", F.explode(table).alias("v")).select(
        "fingerprint", "v.variant", F.col("fingerprint").bitwiseAND(F.col("v.mask")).alias("signature")
    )
    left, right = signed.alias("l"), signed.alias("r")
    differ = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    same = (F.col("l.variant") == F.col("r.variant")) & (F.col("l.signature") == F.col("r.signature"))
    near = (F.col("l.fingerprint") < F.col("r.fingerprint")) & (F.bit_count(differ) <= distance)
    # The first combination with at most one differing bit, and there the differing bit or the first one.
    first = F.lit(False)
    for c, bits in reversed(list(enumerate(combos))):
        inside = differ.bitwiseAND(F.lit(_long(bits)))
        here = (F.shiftright("l.variant", 6) == c) & ((inside != 0) | (F.col("l.variant").bitwiseAND(F.lit(BITS - 1)) == 0))
        first = F.when(F.bit_count(inside) <= 1, here).otherwise(first)
    return left.join(right, same & near & first).select(
        F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 4, distance: int = 4
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that links reach, the document's own
    included. Equal fingerprints count as one node, so copies never make pairs. Rows
    with a NULL doc_id are kept and can link others; if no row of a component has a
    doc_id, its component_id is NULL. Repeated rows come back as often as they went in.
    """
    named = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    prints = saved(fingerprints(named, "text", words_per_shingle, ["doc_id"]))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    links = near_links(nodes.select("fingerprint"), distance, segments_to_join(nodes.count(), distance))
    # The component's name is the smallest fingerprint in it; documents need the smallest doc_id.
    linked = connected_components(links).join(nodes, F.col("node") == F.col("fingerprint"))
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("reached_id"))
    renamed = linked.select("node", "component").join(firsts, "component").select("node", "reached_id")
    groups = nodes.join(renamed, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("f"), F.coalesce("reached_id", "first_id").alias("component_id"), "n"
    )
    # Copies of one text can be a third of all rows: these rows stay where they are.
    frequent = F.col("n") * FREQUENT_ONE_IN > prints.count()
    same = F.col("fingerprint") == F.col("f")
    common = F.broadcast(groups.where(frequent))
    rest = prints.join(common, same, "left_anti").join(groups.where(~frequent), same)
    return prints.join(common, same).unionByName(rest).select("doc_id", "fingerprint", "component_id")


def _long(bits) -> int:
    """The signed 64-bit integer with these bits set."""
    value = sum(1 << int(bit) for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value
