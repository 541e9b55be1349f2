"""Web archives as seekable Zstandard bundles.

WARC records are grouped into frames that are compressed independently. A skippable
frame at the end of each bundle, which plain decompressors ignore, lists the sizes of all
frames; with it and an index from record identifiers to offsets within frames, one record is read
by decompressing one frame. Payloads that occur again are stored once: later records
refer to the one that has them.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finplan.llm.scratch import open_folder, saved

#: Bytes of records in one frame: the most to decompress for one record beside the record itself.
FRAME_BYTES = 1 << 18
#: Compressed bytes from which a new bundle begins.
BUNDLE_BYTES = 64 << 20
#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 1000

# Zstandard's seekable format: magic numbers, an entry for each frame, the footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame int, offset int, length int"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def with_references(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """(page_id, url, payload, digest, refers_to) of all ``pages``; payload is NULL where it is stored elsewhere.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id keeps
    it and the others refer to it. NULL payloads are empty. Rows that repeat that page keep theirs
    too; a NULL id counts as smaller than any other. Only ids and digests are shuffled by digest.
    """
    body = F.coalesce(F.col(f"`{payload}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(repeated.drop("n"), "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = revisits.where("refers_to is not null").distinct().select(F.col("page_id").alias("p"), F.col("digest").alias("d"), "refers_to")
    joined = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("p")) & (F.col("digest") == F.col("d")), "left")
    stored = F.when(F.col("refers_to").isNull(), F.col("payload"))
    return joined.select("page_id", "url", F.octet_length("payload").cast("long").alias("size"), stored.alias("payload"), "digest", "refers_to")


def record(page_id, url: str | None, size: int, payload: bytes | None, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers alone."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + (payload or b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {''.join(c if c > ' ' else f'%{ord(c):02X}' for c in url)}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _urn(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write the rows of ``with_references`` into bundles in ``folder``; returns the index of records.

    The index has ``record_id``, ``bundle``, ``frame``, and ``offset`` and ``length`` in the decompressed frame. It
    is saved at once. A task that runs again writes new bundles, and only those in the index count.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        bundle = None
        for batch in batches:
            for row in (r for i in range(0, len(batch), 64) for r in batch.slice(i, 64).to_pylist()):
                bundle = bundle or Bundle(store, f"{path}/{uuid.uuid4().hex}.warc.zst")
                bundle.add(row["page_id"], record(*row.values(), date))
                if bundle.written >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return saved(pages.mapInArrow(write, INDEX).withColumn("bundle", F.concat(F.lit(folder + "/"), "bundle")))


class Bundle:
    """A file of frames that is being written, with the index of its records."""

    def __init__(self, store: FileSystem, path: str):
        self.name, self.file = path.rpartition("/")[2], store.open_output_stream(path, compression=None)
        self.records: list[bytes] = []
        self.size = self.written = 0
        self.frames: list[tuple[int, int]] = []
        self.index: list[tuple] = []

    def add(self, page_id, data: bytes) -> None:
        if self.size and self.size + len(data) > FRAME_BYTES:
            self.flush()
        self.index.append((None if page_id is None else str(page_id), self.name, len(self.frames), self.size, len(data)))
        self.records.append(data)
        self.size += len(data)

    def flush(self) -> None:
        if self.records:
            packed = zstandard.ZstdCompressor().compress(b"".join(self.records))
            self.file.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.records, self.size = [], 0

    def close(self) -> pa.RecordBatch:
        """Write the seek table and return the index."""
        self.flush()
        table = b"".join(ENTRY.pack(*frame) for frame in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        kinds = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32())
        columns = [pa.array(c, t) for c, t in zip(zip(*self.index, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["record_id", "bundle", "frame", "offset", "length"])


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(offset, compressed size) of each frame of a bundle, read from its end."""
    size = file.size()
    count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    entries = file.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
    frames, at = [], 0
    for packed, _ in ENTRY.iter_unpack(entries):
        frames.append((at, packed))
        at += packed
    return frames


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], int, memoryview]:
    """The fields of the record at ``at``, where the next one begins, and its payload, empty for a revisit."""
    block = data.index(b"\r\n\r\n", at) + 4
    fields = _fields(data[at : block - 4])
    end = block + int(fields["Content-Length"])
    payload = data.index(b"\r\n\r\n", block, end) + 4
    fields["payload bytes"] = _fields(data[block : payload - 4])["Content-Length"]
    return fields, end + 4, memoryview(data)[payload:end]


def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a header without its first line."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_archives(index: DataFrame) -> DataFrame:
    """All records in the bundles of ``index``: identifier, URL, type, what a revisit refers to, and its full payload's
    bytes and SHA-1 in hexadecimal.

    The digest of a stored payload is computed anew and must equal the record's, or reading fails.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in (b for batch in batches for b in batch.column(0).to_pylist()):
            store, path = FileSystem.from_uri(bundle)
            with store.open_input_file(path) as file:
                for offset, size in seek_table(file):
                    rows, at, data = [], 0, zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))
                    while at < len(data):
                        fields, at, payload = parse(data, at)
                        rows.append(_described(fields, payload))
                    yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)

    return index.select("bundle").distinct().mapInArrow(read, RECORD)


RECORD_ARROW = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in RECORD.split(", ")])


def _described(fields: dict[str, str], payload: memoryview) -> dict:
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    name = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") or None if key in fields else None
    return {
        "record_id": name("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": name("WARC-Refers-To"),
        "payload_bytes": int(fields["payload bytes"]),
        "payload_digest": digest,
    }


def fetch(index: DataFrame) -> DataFrame:
    """(record_id, payload) of the records in ``index``, rows of what ``write_archives`` returned.

    Reads only the frames that hold them. A revisit has an empty payload; fetch what it refers to.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = FileSystem.from_uri(row["bundle"])
            with store.open_input_file(path) as file:
                offset, size = seek_table(file)[row["frame"]]
                data = zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))
            payload = parse(data, row["offset"])[2]
            yield pa.RecordBatch.from_arrays([pa.array([row["record_id"]], pa.string()), pa.array([bytes(payload)])], ["record_id", "payload"])

    return index.select("record_id", "bundle", "frame", "offset").mapInArrow(read, "record_id string, payload binary")
