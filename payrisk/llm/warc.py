"""Web archives (WARC 1.1) without repeated payloads.

Records with the same payload digest are resolved to one response; the others
become revisit records that name it. Archives are written and read by Spark's
own text and binary sources, so any store that Spark reaches will do.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.frames import read_table
from payrisk.session import work_dir
from payrisk.sources.steps import settle, spread

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20


def base32(digits: Column) -> Column:
    """A SHA-1 of 40 hex digits in upper-case base32: five hex digits give four characters."""
    characters = []
    for at in range(0, 40, 5):
        group = F.conv(F.substring(digits, at + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            characters.append(F.substring(F.lit(BASE32), F.shiftright(group, shift).bitwiseAND(31) + 1, F.lit(1)))
    return F.concat(*characters)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, bytes, sha1 (hex), and refers_to and refers_url for revisits.

    Of the records with one digest and at least min_bytes of payload, the one
    with the largest page_id is the response and has no refers_to, nor have rows
    that repeat its page_id. Only page ids, urls and digests are aggregated by
    digest, and only digests that occur more than once are joined to the pages, so
    payloads stay where they are read while those digests are few enough to
    broadcast. A null html counts as empty. Without any page_id in a group, all
    of it are responses.
    """
    rows = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        pages["url"].cast("string").alias("url"),
        F.coalesce(pages["html"].cast("string"), F.lit("")).alias("payload"),
    )
    rows = rows.withColumn("bytes", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1(F.col("payload").cast("binary")))
    by_digest = rows.where(F.col("bytes") >= min_bytes).groupBy("sha1")
    originals = by_digest.agg(F.count("*").alias("n"), F.max("page_id").alias("original_id"), F.max_by("url", "page_id").alias("original_url"))
    originals = spread(settle(originals.where("n > 1 and original_id is not null").drop("n")))
    revisits = F.col("original_id").isNotNull() & (F.col("bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("original_id"))
    return rows.join(originals, "sha1", "left").select(
        "page_id", "url", "payload", "bytes", "sha1",
        F.when(revisits, F.col("original_id")).alias("refers_to"),
        F.when(revisits, F.col("original_url")).alias("refers_url"),
    )


def _header(name: str, value: Column) -> Column:
    """One header line, left out for a null value; control characters, which would end the line, are percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def records_per_file(pages: DataFrame, file_bytes: int = FILE_BYTES) -> int:
    """How many records of these pages' mean size make an archive of about file_bytes before compression, at least 1."""
    mean = pages.agg(F.avg(F.octet_length(F.coalesce(pages["html"].cast("string"), F.lit(""))))).first()[0] or 0
    return max(1, int(file_bytes / (mean + 1000)))


def write_archives(records: DataFrame, path: str, written_at: dt.datetime, file_records: int = 4000) -> None:
    """Write resolved records as gzipped WARC files of up to file_records; a revisit keeps its HTTP header but not the payload."""
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n")
    )
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\n"),
        _header("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.lit("<urn:page:>"))),
        _header("WARC-Date", F.lit(written_at.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _header("WARC-Refers-To-Target-URI", F.col("refers_url")),
        _header("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
    )
    # The text writer ends every row with a line feed, the last byte of a record.
    rows = records.select(F.concat(head, block, F.lit("\r\n\r")).alias("value"))
    rows.write.option("maxRecordsPerFile", file_records).option("lineSep", "\n").option("compression", "gzip").text(path)


def _records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one at a time."""
    while first := archive.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {first[:40]!r}")
        headers = {}
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError("archive ends within a record's header")
            name, value = line.decode().removesuffix("\r\n").split(": ", 1)
            headers[name] = value
        size = int(headers["Content-Length"])
        block = archive.read(size)
        if len(block) != size or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"archive ends within record {headers['WARC-Record-ID']}")
        yield headers, block


def _page_number(record_id: str | None) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">") if record_id else ""
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to and target_uri.

    A response's digest is computed from its payload and must equal the one in its header.
    """

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())

    def listed(headers: dict[str, str], block: bytes) -> tuple:
        http = block[:4096].split(b"\r\n\r\n", 1)[0]
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response":
            found = base64.b32encode(hashlib.sha1(memoryview(block)[len(http) + 4 :]).digest()).decode()
            if found != digest:
                raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
        original = _page_number(headers.get("WARC-Refers-To"))
        return _page_number(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], original, headers.get("WARC-Target-URI")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                # Unpacked as it is read: only the packed file and one record are in memory.
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    rows = (listed(*record) for record in _records(archive))
                    while some := list(islice(rows, 10_000)):
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names=names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, target_uri string"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated archives and list the records read back from them."""
    path = f"{work_dir(spark, 'page_archives')}/warc"
    pages = read_table(spark, tables_dir, "pages")
    write_archives(resolve_revisits(pages), path, dt.datetime.now(dt.timezone.utc), records_per_file(pages))
    return read_archives(spark, path)
