"""Tests for WARC records and the payload archive. The pages, URLs and corrupt records defined here are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, column
from tillwatch.llm import warc
from tillwatch.llm.archive import DigestCollisionError, PayloadArchive
from tillwatch.llm.queries import archived_pages
from tillwatch.runtime import create_local_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD_SCHEMA = "head binary, payload binary"
NESTED_WARC_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
HTML = {
    1: None,
    2: "",
    3: NESTED_WARC_HTML,
    4: "long " * 300_000,
    -5: NESTED_WARC_HTML,
} | dict.fromkeys(range(10, 400), "<p>hot</p>")


def edge_case_pages(spark):
    urls = [None, "", "http://a.example/é x\r\nWARC-Type: forged\r\n\r\n"]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in HTML.items()]
    pages_df = create_local_df(
        spark, [*rows, rows[2], (None, None, "no id")], PAGE_SCHEMA
    )
    return pages_df.selectExpr("*", "1 AS payload", "1 AS sha1")


def expected_archive_rows(pages: dict, min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}

    def build_row(page_id: int, payload: bytes) -> tuple:
        is_revisit = (
            canonical_ids[payload] != page_id and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", canonical_ids[payload]) if is_revisit else ("response", None)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    return [build_row(*page) for page in payloads.items()]


def test_edge_case_pages_round_trip_through_archive(spark, tmp_path):
    edge_case_pages(spark).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected_archive_rows(HTML))


def test_warc_files_round_trip_and_small_payloads_are_not_revisits(spark, tmp_path):
    records_df = warc.build_page_records(edge_case_pages(spark), min_revisit_bytes=11)
    path = str(tmp_path / "files")
    warc.write_warc_files(records_df, path, records_per_file=100)
    assert_same_rows(warc.read_warc_files(spark, path), records_df)
    assert_same_rows(
        warc.describe_pages(warc.read_warc_files(spark, path)),
        expected_archive_rows(HTML, 11),
    )


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path
):
    def build_record(content_type: bytes, block: bytes) -> bytes:
        header = (
            b"WARC/1.0\r\ncontent-type:%b\r\nX-Odd: \xff\r\ncontent-length:  %d"
            % (content_type, len(block))
        )
        return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)

    image = bytes(range(256))
    raw_records = [
        build_record(
            b"application/http", b"HTTP/1.0 200 OK\r\nEtag: %d\r\n\r\n%b" % (i, image)
        )
        for i in range(300)
    ]
    raw_records += [
        build_record(b"image/png", image),
        *[build_record(b"application/warc-fields", b"a: b\r\n\r\n")] * 2,
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, raw_records)))

    archive = PayloadArchive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        archive.add(warc.read_warc_files(spark, str(tmp_path / "crawl.warc.gz")))
    assert sorted(column(archive.table("payloads"), "payload")) == [
        image,
        b"a: b\r\n\r\n",
    ]
    assert_same_rows(
        archive.records().select(warc.serialize_record()), zip(raw_records * 2)
    )


def test_rejects_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillwatch.llm.archive.content_address", lambda payload: lit(b"collision")
    )
    archive = PayloadArchive(spark, str(tmp_path))
    with pytest.raises(DigestCollisionError):
        archive.add(
            create_local_df(
                spark, [(b"head", b"one"), (b"head", b"other")], RECORD_SCHEMA
            )
        )
    assert archive.is_empty()


def test_read_fails_on_payload_digest_mismatch(spark, tmp_path, monkeypatch):
    archive = PayloadArchive(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(
            "tillwatch.llm.archive.content_address",
            lambda payload: warc.content_address(lit(b"intact")),
        )
        archive.add(create_local_df(spark, [(None, b"damaged")], RECORD_SCHEMA))
    with pytest.raises(Exception, match="no intact payload"):
        archive.records().collect()


@pytest.mark.parametrize(
    "data", [b"junk", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"]
)
def test_rejects_malformed_file(data):
    with pytest.raises(ValueError, match="WARC"):
        list(warc.split_records(io.BytesIO(data)))


def test_rejects_non_warc_file_at_first_line():
    stream = io.BytesIO(b"junk\n" * 1000)
    with pytest.raises(ValueError, match="WARC"):
        list(warc.split_records(stream))
    assert stream.tell() == len(b"junk\n")


def test_query_matches_brute_force(spark, shop_dir, table):
    assert_same_rows(
        archived_pages(spark, shop_dir), expected_archive_rows(table("pages", "html"))
    )
