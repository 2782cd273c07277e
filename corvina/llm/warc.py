"""WARC archives: written by Spark, and read back past damaged parts."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.tables import materialize
from corvina.session import scratch_path
from corvina.sources.tables import read_table

VERSION = "WARC/1.1"
#: Payloads from this size on are stored once; equal ones refer to that record.
LEAST_SHARED_BYTES = 100
#: Names the way in which a revisit stands for an equal payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one archive file at most, and bytes of their pages: readers take a file as one value of up to 2 GB.
FILE_RECORDS = 2000
FILE_BYTES = 1 << 30
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
#: Compressed bytes that are read at once.
MEMBER_BYTES = 1 << 14
HEADER_END = b"\r\n\r\n"


def write_pages(pages: DataFrame, path: str) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) to text files under ``path``.

    The payload is the html in UTF-8, a null one counts as empty.  Of the
    records with equal payloads of at least LEAST_SHARED_BYTES, the one with
    the smallest page_id is a response that holds the payload; the others are
    revisits that refer to it.  Smaller ones, rows without an id, and rows
    repeated under the smallest id are responses too.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce(F.regexp_replace("url", "[\\r\\n]", ""), F.lit("")).alias("url"),
                        html.alias("html"))
    digest, size = F.sha2("html", 256), F.octet_length("html")
    sizes = materialize(rows.select("page_id", digest.alias("digest"), size.alias("size")), "payload-sizes")
    largest = sizes.agg(F.max("size")).first()[0] or 0
    shared = materialize(
        sizes.where(f"size >= {LEAST_SHARED_BYTES}").groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "shared-payloads")
    rows = rows.withColumn("digest", digest).join(shared, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    record = F.concat(
        F.lit(f"{VERSION}\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"),
                                  F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}")))
        .otherwise(""), F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.when(revisit, 0).otherwise(size) + len(http)).cast("string"),
        F.lit("\r\n\r\n" + http), F.when(revisit, "").otherwise(F.col("html")))
    # Pages that are too large for full files of them go to files of fewer records.
    usual = FILE_BYTES // FILE_RECORDS
    parts = [(size <= usual, FILE_RECORDS)]
    if largest > usual:
        parts.append((size > usual, max(1, FILE_BYTES // largest)))
    for part, records in parts:
        # The line separator is the blank lines that end a record.
        rows.where(part).select(record.alias("value")).write.mode("append").option("maxRecordsPerFile", records) \
            .text(path, lineSep="\r\n\r\n")


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Records and gaps of an archive: ``(start, end, headers, block)``, where a gap has no headers.

    Every record is checked: its version line, headers, length, the blank
    lines after it, a declared SHA-256 of its payload and, in compressed
    archives, its member's checksum.  After
    a failed check, reading goes on at the next place where a record passes
    them all, and the bytes in between are a gap.
    """
    at, gap = 0, None
    while at < len(data):
        found = _record_at(data, at)
        if found:
            if gap is not None:
                yield gap, at, None, b""
                gap = None
            yield at, *found
            at = found[0]
            continue
        gap = at if gap is None else gap
        following = START.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap is not None:
        yield gap, len(data), None, b""


def _record_at(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | None:
    """The record that starts at ``at`` with the place behind it, if it passes all checks."""
    if data[at:at + 2] == b"\x1f\x8b":
        member, parts, end = zlib.decompressobj(31), [], at
        try:
            while not member.eof and end < len(data):
                parts.append(member.decompress(data[end:end + MEMBER_BYTES]))
                end += MEMBER_BYTES
        except zlib.error:
            return None
        text = b"".join(parts)
        inner = _record_at(text, 0) if member.eof and text[:2] != b"\x1f\x8b" else None
        end = min(end, len(data)) - len(member.unused_data)
        return (end, *inner[1:]) if inner and inner[0] == len(text) else None
    head_end = data.find(HEADER_END, at)
    if not START.match(data, at) or head_end < 0:
        return None
    lines = data[at:head_end].split(b"\r\n")[1:]
    if not all(b":" in line and b"\0" not in line for line in lines):
        return None
    headers = {k.strip().decode("latin-1").lower(): v.strip().decode("utf-8", "replace")
               for k, _, v in (line.partition(b":") for line in lines)}
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", ""), re.ASCII):
        return None
    begin = head_end + len(HEADER_END)
    end = begin + int(headers["content-length"])
    block = data[begin:end]
    if data[end:end + 4] != b"\r\n\r\n" or not _payload_is_whole(headers, block):
        return None
    return end + 4, headers, block


def _payload(block: bytes) -> bytes:
    """A block without the HTTP headers that it may start with."""
    return block.partition(HEADER_END)[2] if block.startswith(b"HTTP/") else block


def _payload_is_whole(headers: dict[str, str], block: bytes) -> bool:
    """Whether a response's payload has the digest that its headers declare, if they do."""
    kind, _, declared = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") != "response" or kind != "sha256" or len(declared) != 64:
        return True
    return hashlib.sha256(_payload(block)).hexdigest() == declared


RECORD = ("path string, start long, end long, record_type string, record_id string, refers_to string, "
          "url string, payload_digest string, payload binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, plain or compressed by record.

    Damaged parts come as rows of type ``gap`` with the byte range that was
    left out; the records behind them are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
                             [c.split()[1]]) for c in RECORD.split(", ")])
        def cells(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for name, content in zip(*batch.columns):
                rows, held = [], 0
                for start, end, headers, block in read_records(content.as_py()):
                    h = headers or {"warc-type": "gap"}
                    payload = _payload(block)
                    rows.append((name.as_py(), start, end, h.get("warc-type"), h.get("warc-record-id"),
                                 h.get("warc-refers-to"), h.get("warc-target-uri"), h.get("warc-payload-digest"), payload))
                    held += len(payload)
                    if held > 1 << 22:
                        yield cells(rows)
                        rows, held = [], 0
                if rows:
                    yield cells(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORD)


def archived_payloads(records: DataFrame, id_type: str = "long") -> DataFrame:
    """The payload of every page in ``records``, with those of revisits looked up where they refer to.

    Returns ``(page_id, payload_bytes, payload_digest, record_type,
    refers_to)``, sizes and digests as computed from the payloads read.  A
    revisit whose response was lost keeps its row, with null for both.
    """
    def number(column: str):
        return F.expr(f"try_cast(regexp_extract({column}, '^<urn:page:(.*)>$', 1) as {id_type})")

    pages = materialize(records.where("record_type in ('response', 'revisit')").select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"),
        F.regexp_extract("payload_digest", "^sha256:(.*)$", 1).alias("declared")), "archived-pages")
    responses = pages.where("record_type = 'response'")
    known = responses.where(f"payload_bytes >= {LEAST_SHARED_BYTES}") \
        .select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("declared"), "payload_bytes").distinct()
    revisits = pages.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest") \
        .join(known, ["refers_to", "declared"], "left") \
        .withColumn("payload_digest", F.when(F.col("payload_bytes").isNotNull(), F.col("declared")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).union(revisits.select(columns))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold of each."""
    path = scratch_path(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    write_pages(pages, path)
    return archived_payloads(read_archives(spark, path), pages.schema["page_id"].dataType.simpleString())
