"""Web archives in seekable Zstandard bundles.

Records are WARC 1.1.  About a megabyte of them makes a frame, which is
compressed on its own; a bundle is a file of frames that ends with the seek
table of the Zstandard seekable format.  The index, a Parquet table beside the
bundles, maps each record to its frame and its place in there, so one record is
read by decompressing one frame.

Pages with the same content are stored once: later ones are ``revisit`` records
that refer to the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens import tables
from placelens.session import cut_lineage, new_run_dir

LEAST_SHARED = 100           # payloads below this many bytes are never replaced by a revisit
FRAME_BYTES = 1 << 20        # of records, before compression
BUNDLE_BYTES = 256 << 20     # of frames; a bundle is closed at the first frame beyond
ARCHIVED_AT = "1970-01-01T00:00:00Z"   # for pages that come without a fetch time
FRAMES_PER_TASK = 16

SEEK_TABLE_FRAME, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = pa.schema([("bundle", pa.string()), ("frame", pa.int64()), ("page_ids", pa.list_(pa.int64())),
                   ("offsets", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])
INDEX_DDL = "bundle string, frame long, page_ids array<long>, offsets array<long>, sizes array<long>"
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64())])
RECORDS_DDL = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
               "payload_digest string, refers_to long")


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP header (with the payload's length) but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (b"" if revisit else payload)
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _page(page_id)),
              ("WARC-Date", ARCHIVED_AT), ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}")]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", _page(refers_to))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of a record as written by ``record``; the digest of a payload is computed anew."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"

    def number(uri: str) -> int | None:
        digits = uri[len("<urn:page:"):-1]
        return int(digits) if digits else None
    return {
        "page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"], "payload": None if revisit else payload,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": (fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
                           else hashlib.sha256(payload).hexdigest()),
        "refers_to": number(fields["WARC-Refers-To"]) if revisit else None}


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a folder; Hadoop's short form file:/x is understood."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(folder)


class BundleWriter:
    """Writes records into the bundles of one task; every bundle has a name of its own."""

    def __init__(self, folder: str):
        self.fs, self.root = _open(folder)
        self.fs.create_dir(self.root, recursive=True)
        self.file, self.records, self.size = None, [], 0

    def add(self, page_id: int | None, data: bytes) -> dict | None:
        """Take one record; gives the index entry of a frame when it is full."""
        self.records.append((page_id, data))
        self.size += len(data)
        return self.end_frame() if self.size >= FRAME_BYTES else None

    def end_frame(self) -> dict | None:
        if not self.records:
            return None
        if self.file is None:
            self.name, self.frames, self.written = f"{uuid.uuid4().hex}.warc.zst", [], 0
            self.file = self.fs.open_output_stream(f"{self.root}/{self.name}", compression=None)
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(data for _, data in self.records))
        self.file.write(packed)
        self.frames.append((len(packed), self.size))
        sizes = [len(data) for _, data in self.records]
        entry = {"bundle": self.name, "frame": len(self.frames) - 1, "page_ids": [i for i, _ in self.records],
                 "offsets": _starts(sizes), "sizes": sizes}
        self.written += len(packed)
        self.records, self.size = [], 0
        if self.written >= BUNDLE_BYTES:
            self.close()
        return entry

    def close(self) -> None:
        if self.file is not None:
            table = b"".join(struct.pack("<II", *f) for f in self.frames)
            footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
            self.file.write(struct.pack("<II", SEEK_TABLE_FRAME, len(table) + len(footer)) + table + footer)
            self.file.close()
            self.file = None


def _starts(sizes: list[int]) -> list[int]:
    at, out = 0, []
    for size in sizes:
        out.append(at)
        at += size
    return out


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        fs, root = _open(folder)
        self.file = fs.open_input_file(f"{root}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames = list(struct.iter_unpack("<II", table))
        self.starts = _starts([packed for packed, _ in self.frames])

    def frame(self, number: int) -> bytes:
        packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[number]), size)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into bundles and their index below ``folder``.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with
    the smallest page_id is a response and the others revisit it; rows that
    repeat this id are responses too.  Null html is an empty payload, a null
    url leaves the field out, and null ids sort last.  Other columns are
    ignored.  ``folder`` must be new and shared by all executors.

    A task that runs again writes bundles with new names, and the index lists
    only those of the attempt that succeeded.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    first = cut_lineage(rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
                        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "payload", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(f"{folder}/bundles")
        for batch in batches:
            entries = []
            for page_id, url, payload, kept in zip(*(c for c in batch.columns)):
                page_id, kept = page_id.as_py(), kept.as_py()
                revisit = kept is not None and kept != page_id
                data = record(page_id, url.as_py(), payload.as_py(), kept if revisit else None, revisit)
                entries.append(writer.add(page_id, data))
            yield pa.RecordBatch.from_pylist([e for e in entries if e], schema=INDEX)
        last = writer.end_frame()
        writer.close()
        yield pa.RecordBatch.from_pylist([last] if last else [], schema=INDEX)
    rows.mapInArrow(write, INDEX_DDL).write.parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str, page_ids: list[int] | None = None) -> DataFrame:
    """The records below ``folder``, all or those of some pages (only their frames are read).

    Columns: page_id, url, record_type, payload (null for a revisit),
    payload_bytes, payload_digest (SHA-256) and refers_to.
    """
    index = spark.read.parquet(f"{folder}/index")
    wanted = None if page_ids is None else set(page_ids)
    if page_ids is not None:
        index = index.where(F.arrays_overlap("page_ids", F.array(*map(F.lit, page_ids)).cast("array<long>")))
    frames = index.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            for entry in batch.to_pylist():
                if entry["bundle"] != name:
                    name = entry["bundle"]
                    reader = BundleReader(f"{folder}/bundles", name)
                data = reader.frame(entry["frame"])
                places = zip(entry["page_ids"], entry["offsets"], entry["sizes"])
                yield pa.RecordBatch.from_pylist([parse(data[at:at + size]) for page_id, at, size in places
                                                  if wanted is None or page_id in wanted], schema=RECORDS)
    return (index.repartition(max(1, -(-frames // FRAMES_PER_TASK)), "bundle", "frame")
            .sortWithinPartitions("bundle", "frame").mapInArrow(read, RECORDS_DDL))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of a folder's pages table, and read back what each record says."""
    archive = new_run_dir(spark, "warc")
    write_archive(tables.load(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
