"""Web archives (WARC) in seekable Zstandard bundles, written and read by Spark on any shared storage.

A bundle is a sequence of independent Zstandard frames of whole records, then a
skippable frame that maps record identifiers to their frame and offset, then
the seek table of the seekable format. Any Zstandard tool decompresses it to a
plain WARC file; readers of the index fetch one record by decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.llm.columns import row_identity
from storehouse.session import new_run_folder

#: First bytes of a skippable frame for the record index and for the seek table, and last bytes of the seek table.
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP headers alone."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:x-page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP_HEAD % len(payload) + (payload if refers_to is None else b"")
    lines = [f"{name}: {value}" for name, value in head.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """The headers, full payload length and payload of each record in uncompressed WARC data."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
        start, end = head_end + 4, head_end + 4 + int(head["Content-Length"])
        http_end = data.index(b"\r\n\r\n", start) + 4
        length = int(re.search(rb"Content-Length: (\d+)", data[start:http_end])[1])
        yield head, length, data[http_end:end]
        at = end + 4


class Bundle:
    """Collects records into frames, and frames into one archive."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes, self.compressor = frame_bytes, zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: list[tuple[str, int, int, int]] = []
        self.open = bytearray()

    def add(self, record_id: str, data: bytes) -> None:
        self.places.append((record_id, len(self.frames), len(self.open), len(data)))
        self.open += data
        if len(self.open) >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compressor.compress(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.open.clear()

    def size(self) -> int:
        return sum(compressed for compressed, _ in self.sizes)

    def finish(self) -> bytes:
        self.close_frame()
        index = self.compressor.compress(json.dumps(self.places).encode())
        self.frames.append(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.sizes.append((len(self.frames[-1]), 0))
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        return b"".join([*self.frames, struct.pack("<II", TABLE_MAGIC, len(table) + len(footer)), table, footer])


def seek_table(archive: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the end of an archive."""
    count, flags, magic = struct.unpack("<IBI", archive[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    entry, at, frames = 12 if flags & 128 else 8, 0, []
    table = len(archive) - 9 - entry * count
    for i in range(count):
        size, _ = struct.unpack_from("<II", archive, table + entry * i)
        frames.append((at, size))
        at += size
    return frames


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z",
                   frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 25) -> None:
    """Write one record per page into bundles in a new ``folder``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the largest id is a response and the others are revisits that refer to it.
    A missing payload is an empty one, a missing address is left out, and a page
    without an id gets an empty one and refers to an equal page that has one.
    ``date`` is the capture time of all records.

    Equal payloads are found by their digests alone; payloads are shuffled by page.
    Repeated digests are stored in the session's shared folder before they meet
    the pages, so that adaptive execution can split the join at a page that very many hosts serve.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                          row_identity(F.col(id_col), F.col(payload_col)).alias("row"))
    digests = source.filter(F.octet_length("payload") >= min_revisit_bytes).select("row", "id", F.sha1("payload").alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("id").alias("latest"), F.count("*").alias("n")).filter("n > 1")
    digests_folder = new_run_folder(pages.sparkSession, "digests")
    latest.write.parquet(digests_folder)
    latest = pages.sparkSession.read.schema(latest.schema).parquet(digests_folder)
    revisits = (digests.join(latest, "digest").filter("latest is not null and not latest <=> id")
                .select("row", F.col("latest").cast("string").alias("refers_to")).distinct())
    records = source.join(revisits, "row", "left").select(F.col("id").cast("string").alias("id"), "url", "payload", "refers_to")

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle(frame_bytes)
        for batch in batches:
            for page_id, url, data, refers_to in zip(*batch.columns, strict=True):
                name = page_id.as_py() or ""
                bundle.add(name, record(name, url.as_py(), data.as_py(), refers_to.as_py(), date))
                if bundle.size() >= bundle_bytes:
                    yield pa.record_batch([pa.array([bundle.finish()], pa.binary())], ["archive"])
                    bundle = Bundle(frame_bytes)
        if bundle.places:
            yield pa.record_batch([pa.array([bundle.finish()], pa.binary())], ["archive"])

    # Spark's text writer puts bytes on any storage and commits only whole files. It ends each row with a
    # separator; here that is the magic number that ends a seek table.
    end = struct.pack("<I", SEEKABLE_MAGIC)
    archives = records.mapInArrow(bundled, "archive binary")
    (archives.select(F.expr(f"substring(archive, 1, octet_length(archive) - {len(end)})").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1")).text(folder))


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record, decompressed frame by frame: ``record_id``, ``record_type``, ``url``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``refers_to``, and ``payload`` (missing in revisits, or without ``payloads``).

    A payload that doesn't match its record's digest stops the read.
    """
    schema = ("record_id string, record_type string, url string, payload_bytes long, payload_digest string, "
              "refers_to string, payload binary")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                archive = content.as_py()
                for start, size in seek_table(archive):
                    if struct.unpack_from("<I", archive, start)[0] & 0xFFFFFFF0 == INDEX_MAGIC:
                        continue
                    rows = []
                    for head, length, data in parse_records(zstandard.decompress(archive[start:start + size])):
                        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                        if kind == "response" and payload_digest(data) != digest:
                            raise ValueError(f"damaged payload of {head['WARC-Record-ID']} in {path}")
                        named = [x and x.removeprefix("<urn:x-page:").removesuffix(">") or None
                                 for x in (head["WARC-Record-ID"], head.get("WARC-Refers-To"))]
                        rows.append((named[0], kind, head.get("WARC-Target-URI"), length, digest, named[1],
                                     data if payloads and kind == "response" else None))
                    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
                    names = [part.split()[0] for part in schema.split(", ")]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return _archives(spark, folder).mapInArrow(parsed, schema)


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies: ``record_id``, ``path``, its frame's start and size, and its offset and length within the frame."""
    schema = "record_id string, path string, frame_start long, frame_bytes long, offset long, length long"

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                archive = content.as_py()
                frames = seek_table(archive)
                start, size = frames[-1]
                places = json.loads(zstandard.decompress(archive[start + 8:start + size]))
                rows = [(name, path.as_py(), *frames[frame], offset, length) for name, frame, offset, length in places]
                names = [part.split()[0] for part in schema.split(", ")]
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names)

    return _archives(spark, folder).mapInArrow(placed, schema)
