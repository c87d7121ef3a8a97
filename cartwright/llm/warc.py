"""Web archives (WARC) in seekable Zstandard bundles.

Records are compressed in independent frames, and each file ends with a table of
its frames, so any frame can be read without those before it. The index maps a
record's id to its frame and to its place inside it. Files are read and written
by tasks, on any file system that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import shuffle_partitions
from cartwright.plans.storage import remove_own

#: Bytes of records before compression after which a frame is closed.
FRAME_BYTES = 1 << 20
#: Compressed bytes after which a task starts another file.
ARCHIVE_BYTES = 1 << 30

# Seekable Zstandard: magic numbers of the skippable frame and of the footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = ("record_id string, archive string, frame_start long, frame_bytes long, offset long, "
          "length long")
_RECORD = ("record_id string, id string, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to string, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("s3" + path[3:] if path.startswith("s3a:") else path)


class BundleWriter:
    """One archive file: records go into frames, frames into the seek table."""

    def __init__(self, path: str, frame_bytes: int = FRAME_BYTES):
        system, name = _open(path)
        system.create_dir(os.path.dirname(name), recursive=True)
        self.path, self.frame_bytes = path, frame_bytes
        self.out = system.open_output_stream(name, compression=None)
        self.packer = zstandard.ZstdCompressor()
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[tuple[str, bytes]] = []
        self.size = self.held = 0

    def add(self, record_id: str, record: bytes) -> list[tuple]:
        """Index rows of the records that this one completes a frame for."""
        self.waiting.append((record_id, record))
        self.held += len(record)
        return self.flush() if self.held >= self.frame_bytes else []

    def flush(self) -> list[tuple]:
        if not self.waiting:
            return []
        frame = self.packer.compress(b"".join(record for _, record in self.waiting))
        self.out.write(frame)
        rows, offset = [], 0
        for record_id, record in self.waiting:
            rows.append((record_id, self.path, self.size, len(frame), offset, len(record)))
            offset += len(record)
        self.frames.append((len(frame), offset))
        self.size, self.held, self.waiting = self.size + len(frame), 0, []
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table) + _FOOTER.size) + table
                       + _FOOTER.pack(len(self.frames), 0, _SEEKABLE))
        self.out.close()
        return rows


def frame_table(path: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, read from the end of the file."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        end = file.size() - _FOOTER.size
        count, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, end))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        entry = 12 if flags & 0x80 else 8  # with or without a checksum for each frame
        table = file.read_at(entry * count, end - entry * count)
    frames, start = [], 0
    for at in range(0, len(table), entry):
        size = struct.unpack_from("<I", table, at)[0]
        frames.append((start, size))
        start += size
    return frames


def make_record(record_id: str, url: str | None, payload: bytes, date: str,
                refers_to: str | None = None) -> bytes:
    """A WARC record of an HTTP response; with ``refers_to``, of a revisit that
    leaves the payload out."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else record_id,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}",
        **({"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"} if refers_to else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _row_id(record_id: str | None) -> str | None:
    """Id of the row that a record was written for; empty stands for null."""
    return unquote(record_id.rsplit(":", 1)[1]) or None if record_id else None


def parse_records(data: bytes, payloads: bool = True) -> Iterator[tuple]:
    """The records in ``data``, one after another; a payload that differs from
    its digest raises an error."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = _fields(data[at:body - 4])
        at = body + int(fields["Content-Length"])
        start = data.index(b"\r\n\r\n", body) + 4
        http, digest = _fields(data[body:start - 4]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = data[start:at] if fields["WARC-Type"] == "response" else None
        if payload is not None and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        record_id = fields["WARC-Record-ID"].strip("<>")
        yield (record_id, _row_id(record_id), fields["WARC-Target-URI"], fields["WARC-Type"],
               int(http["Content-Length"]), digest,
               _row_id(fields.get("WARC-Refers-To", "").strip("<>")), payload if payloads else None)
        at += 4


def _batches(rows: Iterator[tuple], ddl: str, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about ``limit`` bytes of payload."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += 200 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
        if size >= limit:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = 0,
                   frame_bytes: int = FRAME_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` to archives in the new ``folder``
    and return their index: ``record_id, archive, frame_start, frame_bytes,
    offset, length``.

    Of the rows with equal payloads of at least ``revisit_bytes``, that with the
    largest id becomes the response and the others revisit it; shorter payloads
    are all written out. A null payload is an empty one, and a null id the
    smallest. Of repeated rows exactly one is the response. An empty table gives
    an empty index. A task that runs again writes new files, and the index names
    only those of finished tasks.
    """
    spark, staged, run = pages.sparkSession, f"{folder}/staged", uuid.uuid4().hex
    pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")
    ).withColumns({"same": F.sha2("payload", 256), "place": F.monotonically_increasing_id()}
                  ).write.option("compression", "zstd").parquet(staged)
    rows = spark.read.parquet(staged)
    shared = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("same")
              .agg(F.max(F.struct("id", "place")).alias("kept"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("same", "kept"))

    def name(row: str):
        return F.struct(F.col(f"{row}place").alias("place"), F.col(f"{row}id").cast("string").alias("id"))

    marked = rows.join(shared, "same", "left").select(
        name("").alias("own"), "url", "payload",
        F.when(F.col("kept.place") != F.col("place"), name("kept.")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def urn(row: dict | None) -> str | None:
        return row and f"urn:x-page:{run}:{row['place']}:{quote(row['id'] or '', safe='')}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def index() -> Iterator[tuple]:
            bundle = None
            for batch in batches:
                for at in range(batch.num_rows):
                    own, url, payload, refers_to = (column[at].as_py() for column in batch.columns)
                    if bundle is None:
                        path = f"{folder}/archives/{uuid.uuid4().hex}.warc.zst"
                        bundle = BundleWriter(path, frame_bytes)
                    record = make_record(urn(own), url, payload, date, urn(refers_to))
                    yield from bundle.add(urn(own), record)
                    if bundle.size >= archive_bytes:
                        yield from bundle.close()
                        bundle = None
            if bundle:
                yield from bundle.close()
        return _batches(index(), _INDEX)

    marked.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    remove_own(spark, staged)
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives that ``index`` names: ``record_id, id, url,
    record_type, payload_bytes, payload_digest, refers_to, payload``.

    The frames come from the seek table at the end of each file and are dealt
    out over all tasks. ``refers_to`` is the id of the row whose response holds
    a revisit's payload. Without ``payloads`` that column stays null.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((path, start, size) for batch in batches for path in batch["archive"].to_pylist()
                 for start, size in frame_table(path))
        return _batches(found, "archive string, frame_start long, frame_bytes long")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((record for batch in batches for row in batch.to_pylist()
                         for record in parse_records(_frame(row), payloads)), _RECORD)

    tasks = shuffle_partitions(index.sparkSession)
    return (index.select("archive").distinct()
            .mapInArrow(frames, "archive string, frame_start long, frame_bytes long")
            .repartition(tasks, "archive", "frame_start").mapInArrow(records, _RECORD))


def _frame(row: dict) -> bytes:
    system, name = _open(row["archive"])
    with system.open_input_file(name) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(row["frame_bytes"], row["frame_start"]))


def fetch_records(wanted: DataFrame) -> DataFrame:
    """The records that the index rows ``wanted`` point at, with the columns of
    :func:`read_archives`. Only their frames are read, each of them once."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            last, data = None, b""
            for batch in batches:
                for row in batch.to_pylist():
                    if (row["archive"], row["frame_start"]) != last:
                        last, data = (row["archive"], row["frame_start"]), _frame(row)
                    yield from parse_records(data[row["offset"]:row["offset"] + row["length"]])
        return _batches(found(), _RECORD)

    place = ["archive", "frame_start"]
    return wanted.repartition(*place).sortWithinPartitions(*place, "offset").mapInArrow(fetch, _RECORD)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` in ``folder`` and list what the archives hold:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    records = read_archives(write_archives(pages, folder), payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
