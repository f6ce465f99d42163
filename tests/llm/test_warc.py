"""Test WARC round trips and reads from arbitrary byte offsets. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomtide.llm.queries import web_archive_report
from roomtide.llm.warc import read_warc, write_warc
from roomtide.llm.warc_format import GZIP_MAGIC, WarcReader, pack_record
from tests.compare import assert_same_rows
from tests.llm.corpus import COLLIDING_COLUMNS, run_sql_definition
from tests.rows import time_at, make_df, records, values


def make_pages_df(spark, rows: list[tuple]):
    row_dicts = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    pages_df = make_df(
        spark, "page_id bigint, url string, html string", row_dicts
    ).repartition(2)
    return pages_df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("theirs")))


def pack_blocks(blocks: list[bytes], level: int) -> bytes:
    return b"".join(
        pack_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(data: bytes, size: int) -> list[bytes]:
    ranges = [(start, start + size) for start in range(0, len(data), size)]
    return [
        record.block
        for byte_range in ranges
        for record in WarcReader(pa.BufferReader(data)).records(*byte_range)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 97, 10_000])
def test_each_record_belongs_to_exactly_one_split(size):
    blocks = [b"", b"a\r\n\r\nb", GZIP_MAGIC * 9, gzip.compress(b"no record"), b"last"]
    assert read_in_ranges(pack_blocks(blocks, level=0), size) == blocks


@pytest.mark.parametrize("size", [9_000, 70_000])
def test_nested_archives_are_not_parsed_as_records(size):
    rng = Random(1)
    nested_archives = [
        pack_blocks([rng.randbytes(3000) for _ in range(count)], level=6)
        for count in (1, 5, 60)
    ]
    blocks = [rng.randbytes(20_000), *nested_archives, b"between", nested_archives[1]]
    assert read_in_ranges(pack_blocks(blocks, level=0), size) == blocks


@pytest.mark.parametrize("size", [700, 30_000, 10**6])
def test_detects_corruption_regardless_of_split_size(size):
    rng = Random(2)
    data = pack_blocks([rng.randbytes(5000) for _ in range(30)], level=6)
    # Deliberately corrupted inputs: a flipped bit and a truncated file.
    for corrupted in (
        data[:90_000] + bytes([data[90_000] ^ 1]) + data[90_001:],
        data[:-3],
    ):
        with pytest.raises(ValueError, match="damaged"):
            read_in_ranges(corrupted, size)


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    huge_html = Random(3).randbytes(700_000).hex()
    rows = [
        (1, "http://a.example/\r\nWARC-Type: forged", large_html),
        (2, None, small_html),
        (3, "http://a.example/ü b", small_html),
        (4, "", None),
        (5, "http://a.example/5", ""),
        (6, "http://a.example/6", huge_html),
        (7, "http://a.example/7", "HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\n\r\n"),
        *[(9, "http://a.example/9", large_html)] * 2,
        (None, "http://a.example/none", large_html),
    ]
    path = str(tmp_path / "an archive")
    write_warc(make_pages_df(spark, rows), path, time_at())
    result_rows = records(read_warc(spark, path, split_bytes=200_000))
    assert len(result_rows) == len(rows)
    rows_by_page_id = {dict(row["headers"]).get("page-id"): row for row in result_rows}
    for page_id, _, html in rows:
        row, payload = rows_by_page_id[page_id and str(page_id)], (html or "").encode()
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        expected = ("revisit", b"") if page_id == 1 else ("response", payload)
        assert (row["record_type"], row["payload"]) == expected
    revisit, response = (dict(rows_by_page_id[page_id]["headers"]) for page_id in "19")
    assert revisit["warc-refers-to"] == response["warc-record-id"]
    assert (revisit["refers-to-page-id"], revisit["warc-date"]) == (
        "9",
        "2026-03-12T12:00:00Z",
    )
    assert [rows_by_page_id[n]["url"] for n in "23"] == [
        "about:blank",
        "http://a.example/%C3%BC%20b",
    ]


def test_reads_external_archives_and_ignores_failed_attempt_files(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path / "own"), time_at())
    (tmp_path / "own" / "lost attempt.warc.gz").write_bytes(
        pack_blocks([b"a", b"b"], level=6)
    )
    assert read_warc(spark, str(tmp_path / "own")).isEmpty()
    assert values(read_warc(spark, str(tmp_path), split_bytes=50), "payload") == [
        b"a",
        b"b",
    ]


def test_task_with_multiple_splits_reads_each_record_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roomtide.llm.warc._TASKS_PER_CORE", 1)
    payloads = [b"%02d" % number for number in range(30)]
    archive = pack_blocks(payloads, level=6)
    (tmp_path / "many.warc.gz").write_bytes(archive)
    warc_df = read_warc(spark, str(tmp_path), split_bytes=len(archive) // 100)
    assert values(warc_df, "payload") == payloads


def test_report_matches_sql_definition(spark, sample):
    assert_same_rows(
        web_archive_report(spark, sample),
        run_sql_definition(sample, "web_archive_report"),
    )
