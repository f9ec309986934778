"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file whose records are grouped into independent Zstandard
frames of about a megabyte.  A seek table in a skippable frame at its end gives
each frame's sizes, so any Zstandard tool reads the whole bundle and a reader can
also fetch one record: the index maps a record to its frame and its place there.

Each task writes bundles of its own pages.  Pages with equal payloads are stored
once: the smallest id is the response, the others are revisits that refer to it.
An attempt that is lost leaves a bundle which no index names.

A null payload is empty.  Rows that share the response's id are responses too.  A
page without an id is stored as a response, with an empty record name.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.sizing import broadcast_if_bounded
from caretally.sources.store import checkpoint_root

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28

# Magic numbers of the seekable format's skippable frame and of its footer.
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1

INDEX = "record string, bundle string, frame int, start long, length long"
RECORD = ("record string, record_type string, payload binary, payload_bytes long, "
          "payload_digest string, refers_to string")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def record_bytes(name: str, url: str, payload: bytes, first: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the record ``first``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{first}>"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from a record's bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    name = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    first = fields.get("WARC-Refers-To")
    return (name, fields["WARC-Type"], None if first else payload, length,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            first and first[len("<urn:page:"):-1])


class BundleWriter:
    """Writes one bundle, frame by frame."""

    def __init__(self, system: fs.FileSystem, folder: str):
        import zstandard

        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = system.open_output_stream(f"{folder}/{self.name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0
        self.written = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """The record's place: bundle, frame, start in the frame, length."""
        place = self.name, len(self.frames), self.size, len(record)
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.flush()
        return place

    def flush(self) -> None:
        if self.waiting:
            frame = self.compressor.compress(b"".join(self.waiting))
            self.out.write(frame)
            self.frames.append((len(frame), self.size))
            self.written += len(frame)
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self.flush()
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)))
        self.out.write(entries + footer)
        self.out.close()


class BundleReader:
    """Fetches single records of a bundle through its seek table."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.places, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.places.append((at, packed, full))
            at += packed
        self.held = (-1, b"")

    def record(self, frame: int, start: int, length: int) -> bytes:
        import zstandard

        if self.held[0] != frame:
            at, packed, full = self.places[frame]
            self.held = frame, zstandard.ZstdDecompressor().decompress(
                self.file.read_at(packed, at), max_output_size=full)
        return self.held[1][start:start + length]


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
          payload: str = "html", min_shared_bytes: int = 0) -> DataFrame:
    """Write an archive of ``pages`` into ``folder`` and return its index.

    Pages with equal payloads of at least ``min_shared_bytes`` bytes share one.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name = F.col(key)
    data = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    digests = pages.where(F.octet_length(data) >= min_shared_bytes).select(
        name.alias("id"), F.sha1(data).alias("digest")).where("id is not null")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    revisits = (digests.join(firsts.where("n > 1").checkpoint(), "digest").where("id != first")
                .select("id", "digest", F.col("first").cast("string").alias("first"))
                .distinct().checkpoint())
    rows = pages.select(name.alias("id"), F.col(url).alias("url"), data.alias("data"),
                        F.sha1(data).alias("digest"))
    rows = rows.join(broadcast_if_bounded(revisits), ["id", "digest"], "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")), F.coalesce("url", F.lit("")), "data",
        "first")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        system, path = open_folder(folder)
        bundle = None
        for batch in batches:
            index = []
            for name, address, data, first in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or BundleWriter(system, path)
                index.append((name, *bundle.add(record_bytes(name, address, data, first, date))))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield _batch(index, INDEX)
        if bundle:
            bundle.close()

    return rows.mapInArrow(run, INDEX).checkpoint()


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, with payloads (null for revisits)."""
    def run(batches):
        system, path = open_folder(folder)
        reader, of = None, None
        for batch in batches:
            rows = []
            for _, bundle, frame, start, length in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != of:
                    reader, of = BundleReader(system, f"{path}/{bundle}"), bundle
                rows.append(parse_record(reader.record(frame, start, length)))
                if len(rows) == 500:
                    yield _batch(rows, RECORD)
                    rows = []
            yield _batch(rows, RECORD)

    return index.mapInArrow(run, RECORD)


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(f.split() for f in fields.split(",")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))
