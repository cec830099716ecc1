"""Web archives in seekable Zstandard bundles: any record can be read without unpacking the rest.

A bundle is a series of independent Zstandard frames, each with some whole WARC records, and a footer
in a skippable frame that lists the frames' sizes. The index table maps the id of each record to its frame
and to its place inside the unpacked frame.
"""

from __future__ import annotations

import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inundata.llm.storage import new_folder, opened, read_table, readable

# The Zstandard seekable format: magic numbers of the skippable frame and of its footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = "<IBI"  # number of frames, descriptor, magic number

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame int, place long, size long"


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, response_id) per page; response_id names the page that holds the same payload.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is the
    response; for it, and for pages that share no payload, response_id is null. A null payload is empty.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = pages.select("page_id", F.sha1(payload).alias("digest")).groupBy("digest").agg(F.max("page_id").alias("first_id"))
    repeats = (F.col("first_id") != F.col("page_id")) | (F.col("page_id").isNull() & F.col("first_id").isNotNull())
    return page.join(first, "digest").select(
        "page_id", "url", "payload", F.when(repeats & (F.octet_length("payload") >= least_bytes), F.col("first_id")).alias("response_id")
    )


def record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if response_id is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if response_id is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}")
    if response_id is not None:
        head += [f"WARC-Refers-To: <urn:page:{response_id}>", f"WARC-Profile: {IDENTICAL_PAYLOAD}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(marked: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", frame_bytes: int = 1 << 20) -> DataFrame:
    """Writes one bundle per partition and returns the index, which is stored beside the bundles.

    ``marked`` comes from ``mark_revisits``. A frame is closed once its records hold ``frame_bytes``.
    Each attempt of a task writes a file of its own, and the index lists only those of successful ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{uuid.uuid4().hex}.warc.zst"
        store, path = opened(f"{folder}/{name}")
        sizes: list[tuple[int, int]] = []
        pack = zstandard.ZstdCompressor(level=6).compress
        with store.open_output_stream(path, compression=None) as out:

            def close(ids: list[int | None], parts: list[bytes]) -> pa.RecordBatch:
                packed = pack(b"".join(parts))
                out.write(packed)
                ends = list(accumulate(map(len, parts)))
                sizes.append((len(packed), ends[-1]))
                columns = [ids, [name] * len(parts), [len(sizes) - 1] * len(parts), [0, *ends[:-1]], [len(part) for part in parts]]
                return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], ["page_id", "file", "frame", "place", "size"])

            ids, parts, held = [], [], 0
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    ids.append(row[0])
                    parts.append(record(*row, date))
                    held += len(parts[-1])
                    if held >= frame_bytes:
                        yield close(ids, parts)
                        ids, parts, held = [], [], 0
            if parts:
                yield close(ids, parts)
            table = b"".join(struct.pack("<II", *pair) for pair in sizes) + struct.pack(FOOTER, len(sizes), 0, SEEKABLE_MAGIC)
            out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)

    marked.select("page_id", "url", "payload", "response_id").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return marked.sparkSession.read.parquet(f"{folder}/index")


class Bundle:
    """Random access to the frames of a bundle, by its seek table."""

    def __init__(self, uri: str):
        self._file = readable(uri)
        end = self._file.size()
        count, _, magic = struct.unpack(FOOTER, self._file.read_at(struct.calcsize(FOOTER), end - struct.calcsize(FOOTER)))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        table = self._file.read_at(8 * count, end - struct.calcsize(FOOTER) - 8 * count)
        self._sizes = list(struct.iter_unpack("<II", table))
        self._starts = [0, *accumulate(packed for packed, _ in self._sizes)]
        self._last: tuple[int, bytes] = (-1, b"")

    def read(self, frame: int, place: int, size: int) -> bytes:
        if self._last[0] != frame:
            packed, unpacked = self._sizes[frame]
            data = self._file.read_at(packed, self._starts[frame])
            self._last = (frame, zstandard.ZstdDecompressor().decompress(data, max_output_size=unpacked))
        return self._last[1][place : place + size]


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = lambda part: dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])
    warc = fields(head)
    http, payload = block[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url, html) of the records that ``index`` lists.

    The full index reads everything; any part of it, such as the rows of some ``page_id``, reads only the
    frames that hold its records. A revisit tells size and digest of its payload, but its html is null; the
    page that ``refers_to`` names has it.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("html", pa.string())])
    number = lambda urn: int(text) if (text := (urn or "").removeprefix("<urn:page:").rstrip(">")) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, bundle = None, None
        for batch in batches:
            rows = []
            for file, frame, place, size in zip(*(column.to_pylist() for column in batch.columns)):
                if file != name:
                    name, bundle = file, Bundle(f"{folder}/{file}")
                warc, http, payload = parse(bundle.read(frame, place, size))
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                whole = warc["WARC-Type"] == "response"
                if whole and b32encode(sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{file}, frame {frame}: the payload at {place} does not match its digest")
                rows.append((number(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest, warc["WARC-Type"], number(warc.get("WARC-Refers-To")), warc.get("WARC-Target-URI"), payload.decode() if whole else None))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return index.select("file", "frame", "place", "size").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What the archives say of every page, read back after all pages were written to them."""
    folder = new_folder(spark, "archives")
    index = write_archives(mark_revisits(read_table(spark, tables, "pages")), folder)
    return read_records(index, folder).drop("url", "html")
