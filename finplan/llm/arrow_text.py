"""Whole columns of text as flat arrays, in slices that fit in memory.

Arrow keeps the strings of a batch in one buffer. Working on that buffer with
numpy treats thousands of documents in one call, where a loop would take one
call for each. A batch can hold very long texts, so it is cut into runs of rows
of a bounded number of bytes first; only a single text beyond the bound makes
a larger slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Bytes of text that are worked on at once.
SLICE_BYTES = 1 << 20


def text_array(column: pa.Array) -> pa.Array:
    """``column`` as a plain string array with NULL as the empty text."""
    return column.cast(pa.large_string()).fill_null("")


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Where each text starts in the buffer, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Runs of rows with about ``size`` bytes of text, each with its texts (NULL: empty)."""
    for batch in batches:
        texts = text_array(batch.column(column))
        ends = offsets_of(texts)[1:] if len(texts) else []
        start = 0
        while start < len(texts):
            base = ends[start - 1] if start else offsets_of(texts)[0]
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` one after the other, and the offset of each text in them."""
    offsets = offsets_of(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters of ``texts`` as numbers, and the offset of each text in them."""
    data, offsets = utf8(texts)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), starts[offsets]


def add_columns(
    rows: DataFrame,
    text: str,
    fields: str,
    compute: Callable[[pa.Array], list],
    keep: list[str] | None = None,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """``rows`` with new columns that ``compute`` derives from the texts of each slice.

    ``fields`` declares the new columns (``"score double, predicted int"``);
    ``compute`` gets the texts of one slice (NULL as the empty text) and returns
    one array for each of them. ``keep`` names the columns to carry along, all by
    default. A new column replaces a kept one of the same name.
    """
    new = StructType.fromDDL(fields)
    kept = [name for name in (rows.columns if keep is None else keep) if name not in new.names]
    types = {name: rows.schema[name] for name in kept}
    arrow_types = [to_arrow_type(field.dataType) for field in new]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "__text", size):
            made = [pa.array(x, t) for x, t in zip(compute(texts), arrow_types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *made], [*kept, *new.names])

    source = rows.select(*(F.col(f"`{name}`") for name in kept), F.col(f"`{text}`").alias("__text"))
    return source.mapInArrow(work, StructType([*types.values(), *new]))
