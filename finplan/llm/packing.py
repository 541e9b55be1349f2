"""Training sequences that never cross documents, by power-of-two decomposition.

Each document is cut into pieces whose lengths are powers of two, the longest first.
A piece is a whole sequence of its own, and sequences of one length form a
bucket from which batches are drawn, so nothing is padded and no attention reaches
into another document. Cutting needs no knowledge of other documents: it is one pass
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.llm.arrow_text import slices
from finplan.llm.tokens import token_ids, vocabulary_path

END_OF_DOCUMENT = 1
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, none above ``longest``, in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    longest: int = 2048,
    vocabulary: str | None = None,
    end: int = END_OF_DOCUMENT,
) -> DataFrame:
    """The pieces of all documents, one row each.

    ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (the document's ids with its end),
    ``sequence_id``, ``offset`` in the sequence (always 0) and ``bucket``, the
    exponent of the length. ``longest`` must be a power of two. A NULL or empty text is the
    end id alone. Repeated rows and a NULL doc_id are packed like any other.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            ids = [part for t in texts for part in (token_ids(t.as_py(), path), np.array([end], np.uint32))]
            totals = [len(part) + 1 for part in ids[::2]]
            pieces = [piece_lengths(n, longest) for n in totals]
            counts = np.array([len(p) for p in pieces])
            lengths = np.array(sum(pieces, []), np.int64)
            ends = np.cumsum(lengths)
            first = np.repeat(np.cumsum(totals) - totals, counts)
            offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
            data = np.concatenate(ids).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                    pa.array(ends - lengths - first),
                    pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
                    pa.array(np.repeat(np.array(totals, np.int64), counts)),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(cut, PIECES).select(
        "*",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"),
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences to one folder for each length, from which batches are read without padding."""
    pieces.write.partitionBy("bucket").parquet(path)
