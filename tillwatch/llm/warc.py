"""Read and write WARC 1.1 records (ISO 28500) as rows with two binary columns.

``head`` holds the WARC header and the HTTP header, if any, verbatim; ``payload`` holds the rest of the record's
content block. A serialized record is the two concatenated, followed by a terminating blank line.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from tillwatch.llm.corpus import deduplicate_by_id, coalesce_to_empty
from tillwatch.llm.execution import SLICE_BYTES, Columns, map_partitions
from tillwatch.operators.skew import group_totals, salted_join
from tillwatch.runtime import broadcast_if_small, materialize

CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_GZIP_MAGIC = b"\x1f\x8b"
# The base-32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def content_address(payload: Column | str) -> Column:
    """Return a payload's SHA-256. The SHA-1 in WARC headers has known collisions and is unsafe for deduplication."""
    return unhex(sha2(payload, 256))


def serialize_record() -> Column:
    """Serialize a row as a complete WARC record."""
    return concat("head", "payload", lit(BLANK_LINE))


def header_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = substring_index(col("head").cast("string"), CRLF * 2, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def build_page_records(
    pages: DataFrame, crawled_at: datetime = UNKNOWN_DATE, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a record for each ``(page_id, url, html)``, with the page id in the ``WARC-Page-ID`` extension field.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the others become revisit records that refer to it. Null html produces an empty payload. A
    missing URL defaults to ``urn:page:<id>``, and spaces, tabs and line breaks in URLs are percent-encoded. Page ids
    are handled by ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.
    """
    payload = coalesce_to_empty("html").cast("binary").alias("payload")
    deduped = deduplicate_by_id(
        pages.select("page_id", coalesce_to_empty("url").alias("url"), payload),
        "page_id",
        "payload",
    )
    eligible = deduped.filter(length("payload") >= min_revisit_bytes)
    content_hashes = materialize(
        eligible.select("page_id", content_address("payload").alias("address"))
    )
    duplicate_groups = group_totals(
        content_hashes, "address", response_id=F.max("page_id")
    ).filter("group_size > 1")
    revisits = salted_join(
        content_hashes, duplicate_groups, "address", ["page_id"]
    ).filter("page_id != response_id")
    joined = deduped.join(
        broadcast_if_small(revisits.select("page_id", "response_id")), "page_id", "left"
    )

    date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = isnotnull("response_id")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _target_uri(),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("response_id", date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    head = concat(_build_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return joined.withColumn("sha1", sha1("payload")).select(
        head.alias("head"), body.alias("payload")
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the page id, type, revisited page, payload size and SHA-1 of each ``build_page_records`` record.

    A revisit record reports the payload size and digest of the response it refers to. The query fails if that
    response is missing from ``records``, or if a payload does not match the digest declared in the header.
    """
    metadata = materialize(
        records.select(
            header_field("WARC-Page-ID").cast("bigint").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            coalesce(
                header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
            ).alias("response"),
            header_field("WARC-Payload-Digest").alias("stated"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("sha1"),
        )
    )
    responses = metadata.filter("record_type = 'response'").dropDuplicates(["response"])
    response_page_id = col("page_id").alias("holder")
    digest = _hex_to_base32("sha1").alias("digest")
    payloads = responses.select("response", response_page_id, "payload_bytes", digest)
    ref_counts = group_totals(metadata, "response")
    resolved = salted_join(
        metadata.drop("payload_bytes"),
        payloads,
        "response",
        ["page_id"],
        "left",
        sizes=ref_counts,
    )
    error = raise_error(
        format_string("The payload of page %s is missing or damaged.", "page_id")
    )
    verified = when(
        concat(lit("sha1:"), "digest") == col("stated"), col("digest")
    ).otherwise(error)
    refers_to = when(col("record_type") == "revisit", col("holder"))
    return resolved.select(
        "page_id",
        "payload_bytes",
        verified.alias("payload_digest"),
        "record_type",
        refers_to.alias("refers_to"),
    )


def parse_records(contents: DataFrame) -> DataFrame:
    """Parse a DataFrame's single binary column, where each value holds complete WARC records, plain or gzipped."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records, buffered_bytes = [], 0
        for content in (
            value.as_py() or b"" for batch in batches for value in batch.column(0)
        ):
            stream = io.BytesIO(content)
            for record in split_records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            ):
                records.append(record)
                if (
                    buffered_bytes := buffered_bytes + sum(map(len, record))
                ) >= SLICE_BYTES:
                    yield list(zip(*records))
                    records, buffered_bytes = [], 0
        yield list(zip(*records))

    return map_partitions(contents, parse_partition, "head binary, payload binary")


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` per record. Records are delimited by length, so payloads may contain any bytes."""
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(BLANK_LINE)
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"This is not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"A WARC record does not end where its header says: {header[:200]!r}"
            )
        is_http = (
            re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
            and BLANK_LINE in block
        )
        payload_offset = block.index(BLANK_LINE) + len(BLANK_LINE) if is_http else 0
        yield header + block[:payload_offset], block[payload_offset:]


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write the records to a new directory as gzipped WARC files."""
    unterminated = records.select(concat("head", "payload").cast("string"))
    unterminated.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip", lineSep=CRLF * 2
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each task holds one file's raw bytes in memory at a time."""
    return parse_records(spark.read.format("binaryFile").load(path).select("content"))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header with its terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF))


def _record_id(id_column: str, date: str) -> Column:
    """Build a name-based UUID, so ids are stable across task retries and a revisit can derive its response's id."""
    hex_digest = md5(concat(col(id_column).cast("string"), lit(date), col("sha1")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri() -> Column:
    uri = when(col("url") == "", format_string("urn:page:%s", "page_id")).otherwise(
        col("url")
    )
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _hex_to_base32(sha1_hex: str) -> Column:
    """Convert a hex SHA-1 to base 32 in groups of ten hex digits (eight base-32 digits), which each fit in a long."""
    groups = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
