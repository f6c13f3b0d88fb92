"""WARC archives as seekable Zstandard bundles."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 24
LEAST_REVISIT_BYTES = 1000

#: The seekable format: a skippable frame at the end lists the sizes of the frames before it.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = struct.Struct("<II"), struct.Struct("<II"), struct.Struct("<IBI")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BundleWriter:
    """Collects records in independent frames and notes where each one lies."""

    def __init__(self):
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.start()

    def start(self) -> None:
        self.frames, self.sizes, self.open, self.places, self.total = [], [], bytearray(), [], 0

    def add(self, identifier: str, record: bytes) -> None:
        self.places.append({"record_id": identifier, "frame": len(self.frames), "offset": len(self.open), "length": len(record)})
        self.open += record
        self.total += len(record)
        if len(self.open) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        self.frames.append(self.compressor.compress(bytes(self.open)))
        self.sizes.append((len(self.frames[-1]), len(self.open)))
        self.open = bytearray()

    def finish(self) -> tuple[bytes, list[dict]]:
        """The archive with its seek table, and the place of each record; a new bundle begins."""
        if self.open:
            self._close_frame()
        table = b"".join(_ENTRY.pack(*x) for x in self.sizes) + _FOOTER.pack(len(self.sizes), 0, SEEKABLE_MAGIC)
        out = b"".join(self.frames) + _HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table, self.places
        self.start()
        return out


class BundleReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, archive: bytes):
        count, _, magic = _FOOTER.unpack_from(archive, len(archive) - _FOOTER.size)
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the archive has no seek table")
        first = len(archive) - _FOOTER.size - count * _ENTRY.size
        self.archive, self.sizes = archive, [_ENTRY.unpack_from(archive, first + i * _ENTRY.size) for i in range(count)]
        self.starts = np.append(0, np.cumsum([x for x, _ in self.sizes], dtype=np.int64)).tolist()
        self.last = (-1, b"")

    def frame(self, number: int) -> bytes:
        if self.last[0] != number:
            data = self.archive[self.starts[number] : self.starts[number + 1]]
            self.last = (number, zstandard.ZstdDecompressor().decompress(data, max_output_size=self.sizes[number][1]))
        return self.last[1]

    def record(self, frame: int, offset: int, length: int) -> bytes:
        return self.frame(frame)[offset : offset + length]


def _identifier(page_id, number: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}#{number}>"


def format_record(identifier: str, url: str | None, date: str, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """A response record, or, with ``refers_to``, a revisit record that keeps the HTTP header alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = head if refers_to else head + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": identifier,
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({"WARC-Refers-To": refers_to, "WARC-Profile": REVISIT_PROFILE} if refers_to else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in fields.items() if v != ""), b"\r\n", body, b"\r\n\r\n"])


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


_PLACES = pa.list_(pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("offset", pa.int32()), ("length", pa.int32())]))


def _write(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter()

        def bundle() -> pa.RecordBatch:
            archive, places = writer.finish()
            return pa.record_batch([pa.array([archive], pa.binary()), pa.array([places], _PLACES)], names=["archive", "records"])

        for batch in batches:
            for row in range(batch.num_rows):
                number, page_id, url, html, digest, size, response, first = (batch.column(i)[row].as_py() for i in range(8))
                identifier = _identifier(page_id, number)
                writer.add(identifier, format_record(identifier, url, date, (html or "").encode(), size, digest, None if response is None else _identifier(response, first)))
                if writer.total >= BUNDLE_BYTES:
                    yield bundle()
        if writer.places:
            yield bundle()

    return run


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a WARC record for each page and return the table of archives.

    ``archive`` holds the bytes of a complete ``.warc.zst`` file and ``records`` the frame,
    the offset in it and the length of each record. The table is written by Spark to the
    shared work folder, so a lost executor or a repeated task leaves no partial archive.

    Of pages with the same payload of ``LEAST_REVISIT_BYTES`` or more, the one with the largest
    id is stored and the others refer to it; of rows that also share this id, one is stored.
    A reference is the stored record's identifier, as in ``records``.
    Null html is an empty payload; a null id is the smallest. An empty table gives no archive.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    source = pages.select(
        F.monotonically_increasing_id().alias("number"), F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).cast("long").alias("size")
    )
    repeated = source.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest", "size").agg(F.count("*").alias("n"), F.max("id").alias("response")).where("n > 1 and response is not null")
    repeated = tables.stored(repeated.drop("n"), "repeated-payloads")
    shared, others = tables.separate(source, repeated, "digest")
    shared = shared.join(repeated, ["digest", "size"], "left")
    stored = F.col("response").isNull() | F.col("id").eqNullSafe(F.col("response"))
    shared = shared.withColumn("html", F.when(stored, F.col("html")))
    # of rows with the response's own id, the first one in the table is the response
    firsts = shared.where("id <=> response").groupBy("digest", "size").agg(F.min("number").alias("first"))
    shared = shared.join(firsts, ["digest", "size"], "left").withColumn("response", F.when(~F.col("first").eqNullSafe(F.col("number")), F.col("response")))
    columns = ["number", "id", "url", "html", "digest", "size", F.col("response").cast("string").alias("response"), "first"]
    rows = others.withColumn("response", F.lit(None).cast("string")).withColumn("first", F.lit(None).cast("long")).select(*columns).union(shared.select(*columns))

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = "archive binary, records array<struct<record_id: string, frame: int, offset: int, length: int>>"
    return tables.stored(rows.mapInArrow(_write(date), schema), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, places in zip(batch.column("archive"), batch.column("records"), strict=True):
            reader, found = BundleReader(archive.as_py()), []
            for place in places.as_py():
                fields, http, payload = parse_record(reader.record(place["frame"], place["offset"], place["length"]))
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {place['record_id']} is damaged")
                page, response = (fields.get(x, "").removeprefix("<urn:page:").rstrip(">").split("#")[0] or None for x in ("WARC-Record-ID", "WARC-Refers-To"))
                found.append((page, fields.get("WARC-Target-URI"), int(http["Content-Length"]), digest, fields["WARC-Type"], response))
            kinds = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.record_batch([pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)], names=["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record: ``id`` and ``refers_to`` as text, ``url``, size and digest of the full payload, and the record's type.

    Payloads are checked against their digests.
    """
    return archives.select("archive", "records").mapInArrow(_read, "id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    records = read_archives(write_archives(tables.read(spark, data_dir, "pages")))
    return records.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")
