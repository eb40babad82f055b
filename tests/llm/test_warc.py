"""Tests for lossless WARC round trips and the on-disk format. All pages are synthetic."""

import gzip
import uuid
import zlib
from datetime import UTC, datetime
from email import message_from_bytes
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skillboard.llm.tables import PAGES
from skillboard.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
URL = "https://site.example/"
HUNDRED_BYTES, FEWER_BYTES = "é" * 50, "x" * 99
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


@pytest.fixture
def archived(spark, tmp_path):
    def write_and_read(rows, **options):
        pages_df = with_conflicting_columns(
            make_df(spark, rows, PAGES.schema)
        ).repartition(2)
        write_archives(pages_df, str(tmp_path / "out"), NOON, **options)
        return read_archives(spark, str(tmp_path / "out"))

    return write_and_read


def make_report_row(page_id, html, refers_to=None) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return page_id, len(payload), sha256(payload).hexdigest(), record_type, refers_to


def read_gzip_members(archive_dir: Path) -> list[bytes]:
    members = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining_bytes = file.read_bytes()
        while remaining_bytes:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining_bytes))
            remaining_bytes = decompressor.unused_data
    return members


def test_payloads_round_trip_and_duplicates_are_stored_once(archived, as_if_large):
    forged_record = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    )
    originals = list(
        enumerate(
            [HUNDRED_BYTES, *EDGE_CASE_TEXTS, FEWER_BYTES, FEWER_BYTES, forged_record],
            -1,
        )
    )
    duplicates = [(page_id, HUNDRED_BYTES) for page_id in range(100, 160)]
    records_df = archived(
        [(n, URL, html) for n, html in duplicates + originals], records_per_file=7
    )
    assert_same_rows(
        resolve_revisits(records_df).select(*REPORT_COLUMNS),
        [
            *(make_report_row(*page) for page in originals),
            *(make_report_row(*page, -1) for page in duplicates),
        ],
    )
    stored_payloads = {
        row.page_id: row.payload.decode() for row in records_df.collect()
    }
    assert stored_payloads == {n: html or "" for n, html in originals} | {
        n: "" for n, _ in duplicates
    }


def test_each_record_is_a_gzip_member_with_standard_headers(archived, tmp_path):
    archived([(2, f"{URL}a b\r\nPage-ID: 9", HUNDRED_BYTES), (1, None, HUNDRED_BYTES)])
    headers = []
    for record in sorted(read_gzip_members(tmp_path / "out")):
        header_bytes, _, block = record.removeprefix(b"WARC/1.1\r\n").partition(
            b"\r\n\r\n"
        )
        headers.append(fields := message_from_bytes(header_bytes))
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert block.startswith(b"HTTP/1.1 200 OK\r\n")
        assert uuid.UUID(fields["WARC-Record-ID"].strip("<>")).version == 8
    response, revisit = headers
    assert (
        response["WARC-Date"]
        == revisit["WARC-Refers-To-Date"]
        == "2025-03-01T12:00:00Z"
    )
    assert (
        response["WARC-Target-URI"]
        == revisit["WARC-Refers-To-Target-URI"]
        == "about:blank"
    )
    assert (
        response["WARC-Record-ID"]
        == revisit["WARC-Refers-To"]
        != revisit["WARC-Record-ID"]
    )
    assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
    assert revisit.get_all("Page-ID") == ["2"]


def test_handles_page_larger_than_16_mib(archived):
    pages = [(1, "<p>" * 6_000_000), (2, "small")]
    records_df = archived([(page_id, URL, html) for page_id, html in pages])
    assert_same_rows(
        resolve_revisits(records_df).select(*REPORT_COLUMNS),
        [make_report_row(*page) for page in pages],
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(archived):
    pages = [(1, URL), (1, URL), (1, f"{URL}later"), (2, URL), (2, URL), (None, URL)]
    resolved_df = resolve_revisits(archived([(*page, HUNDRED_BYTES) for page in pages]))
    assert_same_rows(
        resolved_df.select("page_id", "refers_to"),
        [(1, None), (1, None), (1, 1), (2, 1), (2, 1), (None, 1)],
    )


def test_revisit_with_missing_response_stays_unresolved(archived):
    records_df = archived([(1, URL, HUNDRED_BYTES), (2, URL, HUNDRED_BYTES)]).filter(
        "page_id = 2"
    )
    assert_same_rows(
        resolve_revisits(records_df).select(*REPORT_COLUMNS),
        [(2, None, None, "revisit", None)],
    )


def test_handles_empty_input(archived):
    assert resolve_revisits(archived([])).collect() == []


def test_reads_third_party_archives_and_reports_corrupt_file_name(spark, tmp_path):
    archive = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type:response\r\ncontent-length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nok"
    )
    (tmp_path / "plain.warc").write_bytes(archive + b"\r\n\r\n")
    assert [row.payload for row in read_archives(spark, str(tmp_path)).collect()] == [
        b"ok"
    ]
    # This file is intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(archive[:-1]))
    with pytest.raises(PySparkException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()
