"""Flat files of token ids, and token counts of their documents without an index.

A token file is nothing but ids, two bytes each, with an end-of-document id after each
document. To count a document's tokens, blocks of the files are searched for that id side
by side. A prefix scan over the blocks of each file then carries the last end found into the
blocks behind, so documents may reach across any number of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finplan.llm.arrow_text import slices
from finplan.llm.scratch import open_folder, saved
from finplan.llm.tokens import encoding, vocabulary_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ID = np.dtype("<u2")
BLOCK_BYTES = 4 << 20
#: Bytes from which a new file begins.
FILE_BYTES = 256 << 20


def write_token_files(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None
) -> tuple[DataFrame, int]:
    """Write all texts to token files in ``folder``; returns where each document went, and the end-of-document id.

    The rows have ``file``, ``document`` (its number in the file, from 0) and ``doc_id``. A NULL or empty text is
    a document without tokens. The rows are saved at once; files that are not among them are
    left over from tasks that ran again.
    """
    path = vocabulary_path(vocabulary, VOCABULARY)
    end = encoding(path).n_vocab
    if end > np.iinfo(ID).max:
        raise ValueError("the vocabulary is too large for two bytes an id")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        name, file, count = "", None, 0
        for batch, texts in slices(batches, "text"):
            if file is None or file.tell() >= FILE_BYTES:
                if file:
                    file.close()
                name, count = f"{uuid.uuid4().hex}.tokens", 0
                file = store.open_output_stream(f"{base}/{name}", compression=None)
            for t in texts:
                ids = encoding(path).encode_to_numpy(t.as_py(), disallowed_special=())
                file.write(np.append(ids, end).astype(ID).tobytes())
            numbers = pa.array(np.arange(count, count + len(texts)))
            count += len(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"] * len(texts)), numbers, batch.column("doc_id")], ["file", "document", "doc_id"]
            )
        if file:
            file.close()

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return saved(rows.mapInArrow(write, "file string, document long, doc_id long")), end


def count_tokens(files: DataFrame, end: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, tokens) of every document in ``files``, which has the column file.

    ``document`` counts from 0 in each file and ``start`` is its first id's place there. The end id is not counted. Ids
    behind the last end are a document, too; an empty file has none.
    """
    step = block_bytes // ID.itemsize * ID.itemsize

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (f for batch in batches for f in batch.column(0).to_pylist()):
            store, path = FileSystem.from_uri(name)
            starts = np.arange(0, store.get_file_info(path).size, step)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(starts), pa.string()), pa.array(starts, pa.int64())], ["file", "at"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = FileSystem.from_uri(row["file"])
            with store.open_input_file(path) as file:
                ids = np.frombuffer(file.read_at(step, row["at"]), ID)
                last_block = row["at"] + step >= file.size()
            ends = np.flatnonzero(ids == end)
            if last_block and ids[-1] != end:
                ends = np.append(ends, len(ids))
            ends = ends + row["at"] // ID.itemsize
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["file"]]), pa.array([row["at"]]), pa.array([ends], pa.list_(pa.int64()))], ["file", "at", "ends"]
            )

    listed = files.select("file").distinct().mapInArrow(blocks, "file string, at long")
    found = listed.repartition("file", "at").mapInArrow(search, "file string, at long, ends array<bigint>")
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.withColumns(
        {
            "last": F.coalesce(F.max(F.element_at("ends", F.when(F.size("ends") > 0, -1))).over(before), F.lit(-1)),
            "done": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        }
    )
    starts = F.concat(F.array("last"), F.col("ends"))
    pairs = F.arrays_zip(F.col("ends").alias("end"), F.slice(starts, 1, F.size("ends")).alias("previous"))
    return carried.select("file", "done", F.posexplode(pairs).alias("i", "d")).select(
        "file",
        (F.col("done") + F.col("i")).alias("document"),
        (F.col("d.previous") + 1).alias("start"),
        (F.col("d.end") - F.col("d.previous") - 1).alias("tokens"),
    )
