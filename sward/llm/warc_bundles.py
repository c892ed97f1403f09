"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one .warc.zst file: records grouped into frames that decompress on
their own, then a seek table in a skippable frame, as the Zstandard seekable
format has it. The index maps each record id to its bundle, its frame and its
place inside the decompressed frame, so one record costs one frame. Bundles are
rows of a table (name, content, records), which Spark writes and commits like
any other; each ``content`` can be saved as a file of its own.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.session import new_run_dir
from sward.sources.tables import table_path

FRAME_BYTES = 512 << 10
BUNDLE_BYTES = 8 << 20
#: Equal payloads of at least this size are stored once; the other records refer to it.
SHARED_PAYLOAD_BYTES = 1000
RECORD_DATE = "1970-01-01T00:00:00Z"
_SKIPPABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:page:"
_RECORDS = pa.list_(pa.struct([("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int32()),
                               ("length", pa.int32())]))


def write_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                 refers_to: int | None, date: str = RECORD_DATE) -> bytes:
    """One WARC record; a revisit holds no payload but names the response that does."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    name = "" if page_id is None else page_id
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{_URN}{name}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<{_URN}{refers_to}>")]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Payload-Length", size),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_record(frame: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(fields, payload, end) of the record that starts at ``offset``."""
    body = frame.index(b"\r\n\r\n", offset) + 4
    lines = frame[offset:body - 4].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    end = body + int(fields["Content-Length"])
    return fields, frame[frame.index(b"\r\n\r\n", body) + 4:end], end + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """Skippable frame with the (compressed, decompressed) size of every frame before it."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(body)) + body


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """(start, end) of every frame in a bundle, from the seek table at its end."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    table = bundle[len(bundle) - 9 - 8 * count:len(bundle) - 9]
    places, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", table):
        places.append((start, start + compressed))
        start += compressed
    return places


def pack_bundles(pages: DataFrame) -> DataFrame:
    """Bundles (name, content, records) of rows (page_id, url, html, size, digest, refers_to)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        part, number = TaskContext.get().partitionId(), 0
        frames, sizes, records, frame, length = [], [], [], [], 0

        def close_frame():
            nonlocal frame, length
            if frame:
                frames.append(compressor.compress(b"".join(frame)))
                sizes.append((len(frames[-1]), length))
                frame, length = [], 0

        def bundle() -> pa.RecordBatch:
            nonlocal number, frames, sizes, records
            close_frame()
            row = pa.RecordBatch.from_arrays(
                [pa.array([f"pages-{part:05d}-{number:05d}.warc.zst"]),
                 pa.array([b"".join(frames) + seek_table(sizes)], pa.binary()), pa.array([records], _RECORDS)],
                ["name", "content", "records"])
            number, frames, sizes, records = number + 1, [], [], []
            return row

        for batch in batches:
            columns = [batch.column(c) for c in range(6)]
            for i in range(batch.num_rows):
                page_id, url, html, size, digest, refers_to = (c[i].as_py() for c in columns)
                record = write_record(page_id, url, (html or "").encode(), size, digest, refers_to)
                records.append({"page_id": page_id, "frame": len(frames), "offset": length, "length": len(record)})
                frame.append(record)
                length += len(record)
                if length >= FRAME_BYTES:
                    close_frame()
                    if sum(s for s, _ in sizes) >= BUNDLE_BYTES:
                        yield bundle()
        if frame or frames:
            yield bundle()

    return pages.mapInArrow(pack, "name string, content binary, "
                                  "records array<struct<page_id:long,frame:int,offset:int,length:int>>")


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with size, digest and the response that each revisit refers to.

    Of equal payloads of SHARED_PAYLOAD_BYTES or more, the largest page_id is
    stored. Only ids and digests are grouped and joined; a payload moves once.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keys = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    large = keys.where(F.col("size") >= SHARED_PAYLOAD_BYTES).select("page_id", "digest")
    stored = (large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
              .where("least < refers_to").drop("least"))
    revisits = (large.join(stored, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct())
    return (pages.join(revisits, "page_id", "left")
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), html).alias("html"),
                    F.octet_length(html).cast("long").alias("size"), F.sha1(html).alias("digest"), "refers_to"))


def write_bundles(pages: DataFrame, path: str) -> DataFrame:
    """Write all pages as bundles to a new table at ``path`` and return that table.

    Null html is an empty payload. Pages that repeat an id get a record each.
    Other columns than page_id, url and html are ignored.
    """
    pack_bundles(shared_payloads(pages.select("page_id", "url", "html"))).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles: its fields, and size and digest of the payload it holds or refers to.

    A response's size and digest are taken from the payload as read back.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "")[len(_URN) + 1:-1]
        return int(digits) if digits else None

    def read(batches):
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for content in batch.column(0):
                content = content.as_py()
                for start, end in frame_places(content):
                    frame, offset, rows = unpacker.decompress(content[start:end]), 0, []
                    while offset < len(frame):
                        fields, payload, offset = read_record(frame, offset)
                        held = fields["WARC-Type"] == "response"
                        rows.append((number(fields["WARC-Record-ID"]),
                                     len(payload) if held else int(fields["Payload-Length"]),
                                     hashlib.sha1(payload).hexdigest() if held
                                     else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     fields["WARC-Type"], number(fields.get("WARC-Refers-To")),
                                     fields.get("WARC-Target-URI")))
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])

    return bundles.select("content").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def fetch_payloads(bundles: DataFrame, page_ids: DataFrame) -> DataFrame:
    """(page_id, payload) of the wanted ids, decompressing only the frames that hold them.

    A revisit gives an empty payload; ids that no record has give no row.
    """
    index = bundles.select("name", F.explode("records").alias("r")).select("name", "r.*")
    wanted = (index.join(page_ids.select("page_id").distinct(), "page_id")
              .groupBy("name", "frame").agg(F.collect_list(F.struct("page_id", "offset")).alias("places")))

    def fetch(batches):
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for content, frame, places in zip(*(batch.column(c).to_pylist() for c in range(3))):
                start, end = frame_places(content)[frame]
                data = unpacker.decompress(content[start:end])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["page_id"] for p in places], pa.int64()),
                     pa.array([read_record(data, p["offset"])[1] for p in places], pa.binary())],
                    ["page_id", "payload"])

    return (bundles.select("name", "content").join(wanted, "name").select("content", "frame", "places")
            .mapInArrow(fetch, "page_id long, payload binary"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to bundles and list the records that are read back."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return read_bundles(write_bundles(pages, new_run_dir(spark, "warc"))).drop("url")
