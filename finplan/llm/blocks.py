"""Columns of numbers in compressed blocks, each of which is one row of a table.

The first column of a block is sorted and kept as differences. Bytes of equal weight lie side by side, so
that those which are mostly zero take no space.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

#: ``shard`` is one of ``shards`` parts that a table is dealt to.
BLOCKS = "shard int, shards int, data binary"
BLOCK_NAMES = ["shard", "shards", "data"]


def pack(columns: Sequence[np.ndarray]) -> bytes:
    columns = [np.diff(columns[0], prepend=0), *columns[1:]]
    raw = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(data: bytes, types: Sequence[type]) -> list[np.ndarray]:
    raw = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    sizes = [np.dtype(t).itemsize for t in types]
    n = len(raw) // sum(sizes)
    parts = np.split(raw, np.cumsum(sizes)[:-1] * n)
    first, *others = (np.ascontiguousarray(p.reshape(size, n).T).reshape(-1).view(t) for p, size, t in zip(parts, sizes, types, strict=True))
    return [np.cumsum(first), *others]


def joined(blocks: pa.Table, types: Sequence[type]) -> list[np.ndarray]:
    """The columns of all ``blocks``, one block after the other."""
    found = [unpack(data.as_py(), types) for data in blocks.column("data")]
    return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, t) for t in types]


def add_up(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The different numbers of the first column in order, with the sums of the other ones."""
    different, at = np.unique(columns[0], return_inverse=True)
    return [different, *(np.bincount(at, c, len(different)).astype(np.int64) for c in columns[1:])]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)


def deal(shard: np.ndarray, columns: Sequence[np.ndarray], shards: int) -> pa.RecordBatch:
    """A block for each shard that ``columns`` have rows of."""
    order = np.argsort(shard, kind="stable")
    different, start = np.unique(shard[order], return_index=True)
    parts = [np.split(c[order], start[1:]) for c in columns]
    data = [pack(block) for block in zip(*parts, strict=True)] if len(different) else []
    return pa.RecordBatch.from_arrays([pa.array(different, pa.int32()), pa.array([shards] * len(data), pa.int32()), pa.array(data, pa.binary())], BLOCK_NAMES)


def one_block(dealt: pa.Table, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """``columns`` as the only block of the shard that all blocks of ``dealt`` belong to."""
    return pa.RecordBatch.from_arrays([*(dealt.column(c).slice(0, 1).combine_chunks() for c in BLOCK_NAMES[:2]), pa.array([pack(columns)], pa.binary())], BLOCK_NAMES)
