"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that can be unpacked one by one.  A bundle ends
with a seek table (a frame that other readers skip), and an index says in which
frame, and where in it, a page's record lies.  A page whose payload an earlier
page has is written as a revisit without payload.
"""

from __future__ import annotations

import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.session import materialize

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 16 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_RECORD = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  The stored HTTP header keeps the payload's length, also
    for a revisit, which has no payload."""
    payload = (html or "").encode()
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _RECORD.format("" if page_id is None else page_id)}
    if refers_to is None:
        body += payload
    else:
        head |= {"WARC-Refers-To": _RECORD.format(refers_to), "WARC-Profile": _PROFILE}
    if url is not None:
        # Line breaks and other control characters would end the field.
        head["WARC-Target-URI"] = re.sub("[\x00-\x1f\x7f]", lambda c: quote(c[0]), url)
    head |= {"WARC-Date": date, "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + body + b"\r\n\r\n"


def bundle(frames: list[tuple[bytes, int]]) -> bytes:
    """Packed frames, with their unpacked sizes, and the seek table after them."""
    table = b"".join(struct.pack("<II", len(packed), size) for packed, size in frames)
    table += struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return b"".join([*(packed for packed, _ in frames), struct.pack("<II", _SKIPPABLE, len(table)), table])


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """Start and end of every frame of a bundle, read from its end."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    place, frames = 0, []
    for size, _ in struct.iter_unpack("<II", data[len(data) - 9 - 8 * count : -9]):
        frames.append((place, place + size))
        place += size
    return frames


def unpack(data: bytes, frame: tuple[int, int]) -> bytes:
    return zstandard.decompress(data[slice(*frame)])


def parse(data: bytes, place: int) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """WARC fields, HTTP fields and payload of the record at ``place``, and
    where the next one begins."""
    head, start = _fields(data, place)
    end = start + int(head["Content-Length"])
    http, payload = _fields(data, start)
    return head, http, data[payload:end], end + 4


def _fields(data: bytes, place: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", place)
    return dict(line.split(": ", 1) for line in data[place:end].decode().split("\r\n")[1:]), end + 4


def _page(name: str | None) -> int | None:
    number = name[len("<urn:page:") : -1] if name else ""
    return int(number) if number else None


def _bundles(date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames, index, open_, size = [], [], [], 0

        def close_frame() -> None:
            nonlocal open_, size
            if open_:
                frames.append((zstandard.compress(b"".join(open_), 3), size))
            open_, size = [], 0

        def close_bundle() -> pa.RecordBatch:
            data, places = bundle(frames), [*index]
            frames.clear()
            index.clear()
            return pa.RecordBatch.from_pylist([{"data": data, "records": places}], schema)

        place = pa.struct([("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64())])
        schema = pa.schema([("data", pa.binary()), ("records", pa.list_(place))])
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                page = [x.as_py() for x in row]
                index.append({"page_id": page[0], "frame": len(frames), "offset": size})
                open_.append(record(*page, date))
                size += len(open_[-1])
                if size >= FRAME_BYTES:
                    close_frame()
                    if sum(unpacked for _, unpacked in frames) >= BUNDLE_BYTES:
                        yield close_bundle()
        close_frame()
        if frames:
            yield close_bundle()

    return write


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``: the smallest page with the same payload,
    null for that page itself and for payloads under ``least_bytes``."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    firsts = pages.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = (F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes) & ~F.col("first").eqNullSafe(F.col("page_id"))
    return pages.join(firsts, "digest").select("page_id", "url", "html", F.when(again, F.col("first")).alias("refers_to"))


def write_bundles(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``data``, a whole .warc.zst bundle, and ``records``, where each page lies.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A null html is an empty
    payload, a null url leaves its field out.  Urls are stored as they are, but
    for control characters, which are percent-encoded.  Rows that repeat the smallest
    id of a payload are all responses.  The bundles are rows of a Parquet
    table in the shared folder, as Spark writes no other binary files there.
    """
    return materialize(with_originals(pages, least_bytes).mapInArrow(
        _bundles(date), "data binary, records array<struct<page_id: long, frame: int, offset: long>>"), "warc-bundles")


def read_page(data: bytes, frame: int, offset: int) -> bytes:
    """The payload of one record, unpacking its frame only."""
    return parse(unpack(data, seek_table(data)[frame]), offset)[2]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("data"):
            data = data.as_py()
            for frame in seek_table(data):
                text, place, rows = unpack(data, frame), 0, []
                while place < len(text):
                    head, http, payload, place = parse(text, place)
                    original = _page(head.get("WARC-Refers-To"))
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and b32encode(sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
                    rows.append({"page_id": _page(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
                                 "html": payload.decode() if original is None else None, "payload_bytes": int(http["Content-Length"]),
                                 "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": original})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles: ``page_id, url, html`` (null for a revisit),
    ``payload_bytes, payload_digest, record_type, refers_to``."""
    return bundles.select("data").mapInArrow(
        _records, "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: archive all pages, read the archives back and list their records."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_bundles(write_bundles(pages)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
