"""Web archives: write pages as WARC records with an index, read selected records by byte range.

Each record is a gzip member of its own. The index has a row per record with its archive, offset and
length, so a reader fetches only what it needs, neighbouring records in one read. Pages with equal
payloads are stored once; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.sharedfiles import create, in_reading_order, read_ranges
from reelspark.operators.joins import maybe_broadcast
from reelspark.session import TableStore, run_folder
from reelspark.sources.tables import read_table

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, record_type string, address string, offset long, length long"
RECORD = re.compile(rb"<urn:page:(-?\d+)>")


def record_bytes(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None,
                 date: str) -> bytes:
    """One WARC 1.1 record; ``original`` is the page that holds the payload, if another does."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if original is not None:
        fields += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {IDENTICAL}"]
    fields += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(body)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files below ``folder``; returns the index.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the largest ``page_id`` is stored
    and the others refer to it. A null html is an empty payload, a null url leaves the field out. Pages
    without an id are always stored whole. An empty table writes no archive. Other columns are not read.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    store = TableStore(pages.sparkSession, folder)
    # Only payloads that occur more than once need to know their original.
    shared = store.write("originals", hashed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
                         .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
                         .where("pages > 1").drop("pages"))
    marked = hashed.join(maybe_broadcast(shared), "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = stream = None
        for batch in batches:
            rows = []
            for page, url, body, sha1, original in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    address, stream = create(folder, ".warc.gz")
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                record = gzip.compress(record_bytes(page, url, body, digest, original, date), 5, mtime=0)
                kind = "response" if original is None else "revisit"
                rows.append((page, url, digest, kind, address, stream.tell(), len(record)))
                stream.write(record)
            if rows:
                types = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["page_id", "url", "digest", "record_type", "address", "offset", "length"])
        if stream is not None:
            stream.close()

    return store.write("index", marked.mapInArrow(write, INDEX))


def parse_record(data: bytes) -> tuple[int | None, str | None, str, int, str, int | None, bytes]:
    """Page, url, type, payload size, digest, original and payload of one gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = rest[:int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    page, original = (RECORD.fullmatch(fields.get(name, b"")) for name in (b"WARC-Record-ID", b"WARC-Refers-To"))
    url = fields.get(b"WARC-Target-URI")
    return (page and int(page[1]), url and url.decode(), fields[b"WARC-Type"].decode(), size,
            fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:"), original and int(original[1]), payload)


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``payload`` (empty for a revisit)."""
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        rows, held = [], 0
        for data in read_ranges(ranges):
            rows.append(parse_record(data))
            held += len(rows[-1][-1])
            if held > 8_000_000 or len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return (in_reading_order(index.select("address", "offset", "length"), "length")
            .mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, "
                              "payload_digest string, refers_to long, payload binary"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and describe every record."""
    index = write_archives(read_table(spark, data_dir, "pages"), run_folder(spark, "web-archives"))
    return read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
