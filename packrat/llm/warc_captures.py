"""WARC archives of page captures: write them, read them back, assemble each capture.

A capture is three records: the request, the response (or a revisit of an
earlier response with the same payload) and metadata. Request and metadata name
the response in ``WARC-Concurrent-To``; ``assemble_captures`` joins them by it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packrat.session import scratch_dir

ARCHIVE_BYTES = 32 << 20
_HOT_PARTS = 16


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as WARC digests are written."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, record_id: Column, date: Column, content_type: str, block: Column,
            *headers: tuple[str, Column]) -> Column:
    """The text of one record; headers with a null value are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.concat(F.lit("WARC-Date: "), date),
             *(F.concat(F.lit(f"{name}: "), value) for name, value in headers),
             F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write every page as one capture to gzip-compressed WARC files of up to about ``ARCHIVE_BYTES``.

    Of pages whose payloads are equal and hold at least ``min_revisit_bytes``
    bytes, the one with the smallest id is the response; the others are revisits
    of it, without payload. A null payload counts as empty, a null url as none.
    Repeated rows are captures of their own; a null id sorts after all others.
    ``pages`` is read twice; rows are known by a hash of their values, so it may be
    split in other ways the second time.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(html_col), F.lit(""))
    # Line breaks would end a header.
    url = F.regexp_replace(F.regexp_replace(F.col(url_col), "\r", "%0D"), "\n", "%0A")
    rows = pages.select(F.xxhash64(F.col(id_col).cast("bigint"), url, html).alias("row"), F.col(id_col).cast("bigint").alias("id"), url.alias("url"),
                        html.alias("html"), base32_sha1(F.encode(html, "UTF-8")).alias("digest"))
    capture = F.struct(F.col("id").isNull().alias("last"), "id", "row").alias("capture")
    # Which payloads are equal is settled without them, so that they are shuffled once.
    listed = scratch_dir(spark, "payloads")
    rows.select(capture, "digest", F.octet_length("html").cast("bigint").alias("size")).write.parquet(listed)
    payloads = (spark.read.parquet(listed)
                .withColumn("part", F.pmod(F.xxhash64("capture"), F.lit(_HOT_PARTS))))
    first = (payloads.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("capture").alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(_HOT_PARTS - 1))).alias("part")))
    revisits = (payloads.join(first, ["digest", "part"]).where("first != capture")
                .select("capture.row", "first").distinct())

    def name(kind: str, capture: str, copy: Column) -> Column:
        digest = F.md5(F.concat_ws(":", F.lit(kind), F.lit(date), F.col(f"{capture}.id"), F.col(f"{capture}.row"), copy))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
                        F.lit(">"))

    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    parts = r"^[^/]*//([^/?#]*)([^#]*)"
    asked = F.concat(F.lit("GET "), F.coalesce(F.regexp_extract("url", parts, 2), F.lit("")), F.lit(" HTTP/1.1\r\nHost: "),
                     F.coalesce(F.regexp_extract("url", parts, 1), F.lit("")), F.lit("\r\n\r\n"))
    own, when, target = F.col("response_id"), F.lit(date), ("WARC-Target-URI", F.col("url"))
    records = F.array(
        _record(F.lit("request"), name("request", "capture", F.col("copy")), when, "application/http; msgtype=request", asked,
                target, ("WARC-Concurrent-To", own)),
        _record(F.when(revisit, "revisit").otherwise("response"), own, when, "application/http; msgtype=response",
                F.when(revisit, http).otherwise(F.concat(http, F.col("html"))), target,
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                ("WARC-Refers-To", F.when(revisit, name("response", "first", F.lit(0))))),
        _record(F.lit("metadata"), name("metadata", "capture", F.col("copy")), when, "application/warc-fields",
                F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit("")),
                target, ("WARC-Concurrent-To", own)))
    total = payloads.agg(F.sum("size")).first()[0] or 0
    # With fewer partitions than the session's default the join would shuffle the payloads once more.
    archives = max(total // ARCHIVE_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Rows that are equal in all values lie in one archive, where they are numbered; those after the first revisit it.
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row")) - 1
    again = (F.col("copy") > 0) & (F.octet_length("html") >= min_revisit_bytes)
    (rows.repartition(archives, "row")
         .join(revisits.repartition(archives, "row").hint("shuffle_hash"), "row", "left")
         .select("id", "url", "digest", "html", capture, "first", copy.alias("copy"))
         .withColumn("first", F.coalesce("first", F.when(again, F.col("capture"))))
         .withColumn("response_id", name("response", "capture", F.col("copy")))
         .select(F.explode(records).alias("value"))
         .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


_HEADER = re.compile(rb"([^\r\n:]+):[ \t]*([^\r\n]*)")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record; raises ValueError on a broken archive."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.decode().strip().lower(): v.decode("utf-8", "replace")
                   for k, v in _HEADER.findall(data, data.index(b"\n", at), end)}
        start = end + 4
        at = start + int(headers["content-length"])
        if data[at:at + 4] != b"\r\n\r\n":
            raise ValueError(f"the WARC record before byte {at} has another length than it says")
        yield headers, data[start:at]
        at += 4


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files under ``path``, with digest and size of the payload.

    A task holds as many archives as ``spark.sql.files.maxPartitionBytes`` allows,
    or one larger archive, which should be far smaller than an executor's memory. Without ``payloads`` only digests and sizes are
    passed on. A revisit has the size and digest that its headers give.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
                        ("refers_to", pa.string()), ("url", pa.string()), ("date", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("block", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, rows, size = content.as_buffer().to_pybytes(), [], 0
                for headers, block in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    kind, digest, length = headers["warc-type"], None, None
                    if kind in ("response", "revisit"):
                        http, _, block = block.partition(b"\r\n\r\n")
                        length = len(block)
                        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
                        if kind == "revisit":
                            sizes = [v for k, v in _HEADER.findall(http) if k.lower() == b"content-length"]
                            length = int(sizes[0]) if sizes else None
                            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    keep = payloads or kind == "metadata"
                    rows.append({"record_id": headers["warc-record-id"], "record_type": kind,
                                 "concurrent_to": headers.get("warc-concurrent-to"),
                                 "refers_to": headers.get("warc-refers-to"), "url": headers.get("warc-target-uri"),
                                 "date": headers.get("warc-date"), "payload_digest": digest,
                                 "payload_bytes": length, "block": block if keep else None})
                    size += len(block) if keep else 0
                    if size > 4 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "record_id string, record_type string, concurrent_to string, refers_to string, url string, date string, "
              "payload_digest string, payload_bytes bigint, block binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit: ``response``, ``request`` and ``metadata``.

    A request or metadata record belongs to the response that it names as
    concurrent; where it is missing, its column is null. Records that name no
    response of these archives belong to no capture.
    """
    def of(kind: str, *columns: str) -> DataFrame:
        return (records.where(F.col("record_type") == kind)
                .select(F.col("concurrent_to").alias("capture_id"), F.struct(*columns).alias(kind)))

    response = F.struct("record_id", "record_type", "refers_to", "url", "date", "payload_digest", "payload_bytes", "block")
    return (records.where(F.col("record_type").isin("response", "revisit"))
            .select(F.col("record_id").alias("capture_id"), response.alias("response"))
            .join(of("request", "record_id", "url", "block"), "capture_id", "left")
            .join(of("metadata", "record_id", "block"), "capture_id", "left"))
