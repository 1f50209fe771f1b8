"""Web archives: WARC files written from pages, and a reader that salvages what it
can from damaged ones.

**Writing.** Records are made by Spark expressions and written by its text writer,
with the record end as line separator, so archives go wherever Spark can write.
Of pages with equal payloads one is stored; the others are *revisit* records, which
have its HTTP headers and refer to it.

**Reading.** A record is accepted if its headers are whole, its length leads to a
record end and its digests are right. After a failed check the reader looks for the
next gzip member or version line from which a valid record starts, goes on there,
and logs the bytes between as a gap. So one damaged record costs that record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.frames import narrowed

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 4000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"

RECORDS = (
    "file string, at long, bytes long, problem string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes long"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a string or binary column in upper-case base 32."""
    digest = F.sha1(data.cast("binary"))
    parts = [
        F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)
    ]  # 40 bits at a time are 8 digits
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add payload_digest, payload_bytes and refers_to: the smallest page_id with an
    equal payload, null for that page itself and for payloads under ``min_bytes``."""
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).select(
        "*",
        base32_sha1(F.col("html")).alias("payload_digest"),
        F.octet_length("html").cast("long").alias("payload_bytes"),
    )
    first = (
        pages.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", "original")
    )
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    copies = narrowed(pages, "payload_digest", first).join(first, "payload_digest", "left")
    alone = narrowed(pages, "payload_digest", first, "left_anti")
    return copies.withColumn(
        "refers_to", F.when(F.col("payload_bytes") >= min_bytes, original)
    ).drop("original").unionByName(alone.withColumn("refers_to", F.lit(None).cast("long")))


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def records(pages: DataFrame, date: datetime) -> DataFrame:
    """One column: each page's record without its end. ``pages`` as from
    ``with_originals``. Line breaks in a URL are percent-encoded."""
    new = F.lit("\r\n")
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(RECORD_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    also = F.concat(
        F.lit(f"WARC-Profile: {IDENTICAL}\r\nWARC-Refers-To: "), record_id(F.col("refers_to")), new
    )
    fields = [
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit(f"\r\nWARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.lit("\r\nWARC-Block-Digest: sha1:"), base32_sha1(F.col("block")), new,
        F.when(revisit, also).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit(RECORD_END), F.col("block"),
    ]
    return pages.withColumn("block", block).select(F.concat(*fields).alias("value"))


def write(
    pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files to the new folder ``path``.
    Null html is an empty payload and a null URL an empty one; equal rows are a record
    each; other columns are ignored."""
    (
        records(with_originals(pages, min_bytes), datetime.now(UTC))
        .write.option("lineSep", RECORD_END)
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


@dataclass
class Found:
    """A record of a file, or with a ``problem`` the bytes that hold none."""

    at: int
    bytes: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_headers(data: bytes) -> dict[str, str]:
    """Header lines by lower-case name; lines that begin with a blank continue one."""
    out, name = {}, None
    for line in data.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and name:
            out[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            out[name] = value.strip()
    return out


def parse_record(data: bytes, at: int) -> Found | str:
    """The record that begins at ``at``, or what is wrong with it."""
    if not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), at):
        return "no version line"
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        return "headers do not end"
    headers = parse_headers(data[at:body])
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return "no content length"
    end = body + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return "no record end after the content length"
    block = data[body:end]
    if headers.get("warc-block-digest", "sha1:").startswith("sha1:") and "warc-block-digest" in headers:
        if headers["warc-block-digest"] != digest(block):
            return "wrong block digest"
    out = Found(at, end + 4 - at, None, headers, block, len(block))
    if headers.get("content-type", "").startswith("application/http"):
        head, _, out.payload = block.partition(b"\r\n\r\n")
        out.payload_bytes = len(out.payload)
        if headers.get("warc-type") == "revisit":
            stated = parse_headers(head).get("content-length", "")
            out.payload, out.payload_bytes = None, int(stated) if stated.isdigit() else None
    wanted = headers.get("warc-payload-digest", "")
    if out.payload is not None and wanted.startswith("sha1:") and wanted != digest(out.payload):
        return "wrong payload digest"
    return out


def parse_member(data: bytes, at: int) -> tuple[list[Found], int] | str:
    """The records of the gzip member that begins at ``at`` and its length, or what is
    wrong with it. They all have the member's place."""
    member = zlib.decompressobj(31)
    try:
        plain = member.decompress(memoryview(data)[at:])
    except zlib.error:
        return "damaged gzip member"
    if not member.eof:
        return "gzip member does not end"
    found, inner = [], 0
    size = len(data) - at - len(member.unused_data)
    while inner < len(plain):
        record = parse_record(plain, inner)
        if isinstance(record, str):
            return record
        inner += record.bytes
        record.at, record.bytes = at, size
        found.append(record)
    return found, size


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of a file in order, and the gaps between them."""
    at, gap, problem = 0, 0, None
    while at < len(data):
        found = parse_member(data, at) if data.startswith(MEMBER, at) else parse_record(data, at)
        if isinstance(found, str):
            problem = problem or found
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if problem:
            yield Found(gap, at - gap, problem)
        records, size = found if isinstance(found, tuple) else ([found], found.bytes)
        yield from records
        at, problem = at + size, None
        gap = at
    if problem:
        yield Found(gap, len(data) - gap, problem)


def read(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """All records of the WARC files in ``path``, plain or gzipped, and a row with a
    ``problem`` for each gap. ``payloads`` adds the column payload (binary; null for
    revisits). A file is read in one piece by one task."""
    schema = RECORDS + ", payload binary" * payloads

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for row in range(batch.num_rows):
                file, content = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                rows, held = [], 0
                for x in salvage(content):
                    h = x.headers or {}
                    rows.append((
                        file, x.at, x.bytes, x.problem, h.get("warc-type"), h.get("warc-record-id"),
                        h.get("warc-refers-to"), h.get("warc-target-uri"),
                        h.get("warc-payload-digest", "").removeprefix("sha1:") or None, x.payload_bytes,
                        *[x.payload] * payloads,
                    ))
                    held += len(x.payload or b"") * payloads
                    if len(rows) >= 5000 or held > 1 << 24:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"at": pa.int64(), "bytes": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds.get(n, pa.string())) for c, n in zip(columns, names, strict=True)], names=names
    )
