"""Tests for WARC archives: round trips are lossless and each record is read once however a file is split."""

import base64
import gzip
import io
import random
import tracemalloc

import pyarrow as pa
import pytest

from airledger.llm import queries, sql, warc
from airledger.llm.corpus import read_table
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    PAGES_SCHEMA,
    collect_by_id,
    run_duckdb_sql,
    prose,
    with_clashing_columns,
)


def make_gzip_member(block, level=9):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def spans(archive, split_bytes):
    file = io.BytesIO(archive)
    starts = range(0, len(archive), split_bytes)
    return [
        span
        for start in starts
        for span in warc.read_spans_in_range(file, start, start + split_bytes)
    ]


def test_round_trip_matches_reference_sql(spark, any_corpus):
    actual = queries.warc_round_trip(spark, any_corpus).toArrow()
    digests = pa.array(
        [
            base64.b32decode(digest).hex()
            for digest in actual["payload_digest"].to_pylist()
        ]
    )
    expected = run_duckdb_sql(
        sql.ARCHIVED_PAGES, pages=read_table(spark, any_corpus, "pages")
    )
    assert_same_rows(actual.set_column(2, "payload_digest", digests), expected)


def test_archives_are_valid_gzip_and_readable_in_small_splits(spark, tmp_path):
    pages = [
        (index, f"https://example.org/{index}", prose(index)) for index in range(60)
    ]
    output_dir = tmp_path / "with space"
    warc.write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2), str(output_dir)
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 60
    records = warc.read_warc(spark, str(output_dir), split_bytes=3_000).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == pages
    )


@pytest.mark.parametrize("split", [1, 7, 100, 10**6])
def test_magic_bytes_and_nested_archives_in_payloads_are_not_parsed_as_records(split):
    nested_archive = make_gzip_member(b"inner one") + make_gzip_member(b"inner two")
    blocks = [
        b"first",
        warc.GZIP_MAGIC * 9,
        nested_archive,
        gzip.compress(b"no record"),
        b"",
        b"last",
    ]
    archive = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert [span.payload for span in spans(archive, split)] == blocks


def test_record_spanning_many_splits_is_read_once():
    rng = random.Random(0)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(200))
    blocks = [
        rng.randbytes(70_000),
        nested_archive,
        *(rng.randbytes(3_000) for _ in range(50)),
    ]
    assert [
        span.payload
        for span in spans(
            b"".join(make_gzip_member(block, 0) for block in blocks), 9_001
        )
    ] == blocks


@pytest.mark.parametrize("split", [1, 50, 10**6])
def test_corruption_is_reported_without_losing_valid_records(split):
    # The archive is deliberately corrupted: leading garbage, a bad checksum and a truncated last member.
    bad_checksum_member = make_gzip_member(b"lost")[:-8] + bytes(8)
    archive = (
        b"junk"
        + make_gzip_member(b"one")
        + bad_checksum_member
        + make_gzip_member(b"two")
        + make_gzip_member(b"cut off")[:-5]
    )
    actual = spans(archive, split)
    assert [span.payload for span in actual] == [None, b"one", None, b"two", None]
    assert [span.offset for span in actual] + [len(archive)] == [0] + [
        span.end for span in actual
    ]


def test_whole_file_gzip_is_rejected_with_bounded_memory():
    rng = random.Random(0)
    archive = gzip.compress(
        b"".join(
            gzip.decompress(make_gzip_member(rng.randbytes(9_000))) for _ in range(900)
        ),
        1,
    )
    tracemalloc.start()
    try:
        actual = spans(archive, len(archive))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == [warc.Span(0, len(archive))]
    assert peak_bytes < len(archive) / 20


@pytest.mark.parametrize(
    "length", [b"", b"2", b"99", b"9" * 5_000], ids=["none", "short", "long", "endless"]
)
def test_invalid_content_length_marks_record_as_corrupt(length):
    # The first member's header is deliberately corrupted.
    corrupt_member = gzip.compress(
        b"WARC/1.1\r\nContent-Length: " + length + b"\r\n\r\nblock\r\n\r\n"
    )
    assert [
        span.payload for span in spans(corrupt_member + make_gzip_member(b"next"), 16)
    ] == [None, b"next"]


def test_non_utf8_url_bytes_are_percent_encoded(spark, tmp_path):
    warc.write_warc(
        spark.sql("select 1 page_id, string(x'636166E9') url, 'x' html"),
        f"{tmp_path}/out",
    )
    assert warc.read_warc(spark, f"{tmp_path}/out").first().url == "caf%E9"


def test_small_payloads_are_not_written_as_revisit_records(
    spark, tmp_path, as_if_large
):
    pages = spark.createDataFrame(
        [(index, "u", ["ab", "abc"][index % 2]) for index in range(6)], PAGES_SCHEMA
    )
    warc.write_warc(pages, f"{tmp_path}/out", min_revisit_bytes=3)
    actual = collect_by_id(
        warc.build_payload_index(warc.read_warc(spark, f"{tmp_path}/out")), "page_id"
    )
    assert [actual[index].refers_to for index in range(6)] == [
        None,
        5,
        None,
        5,
        None,
        None,
    ]
    assert [actual[index].payload_bytes for index in range(6)] == [2, 3] * 3


def test_very_long_pages(spark, tmp_path):
    pages = spark.range(2, numPartitions=1).selectExpr(
        "id page_id", "'u' url", "repeat(id, 17000000) html"
    )
    warc.write_warc(pages, f"{tmp_path}/out")
    index = warc.build_payload_index(warc.read_warc(spark, f"{tmp_path}/out"))
    assert [(row.record_type, row.payload_bytes) for row in index.collect()] == [
        ("response", 17_000_000)
    ] * 2


def test_handles_edge_case_rows_and_empty_tables(spark, tmp_path):
    # The second URL is a synthetic header injection attempt.
    pages = [
        (None, None, None),
        (1, "a b\r\nWARC-Type: revisit", "x"),
        (2, "é", "x"),
        (2, "é", "x"),
    ]
    warc.write_warc(
        with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
        f"{tmp_path}/odd",
    )
    records = warc.read_warc(spark, f"{tmp_path}/odd")
    urls = {row.url for row in records.collect()}
    assert urls == {"about:blank", "a%20b%0D%0AWARC-Type:%20revisit", "%C3%A9"}
    index = (
        warc.build_payload_index(records)
        .drop("payload_digest")
        .orderBy("page_id")
        .collect()
    )
    assert index == [
        (None, 0, "response", None),
        (1, 1, "revisit", 2),
        *[(2, 1, "response", None)] * 2,
    ]
    warc.write_warc(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/empty")
    assert (
        warc.build_payload_index(warc.read_warc(spark, f"{tmp_path}/empty")).collect()
        == []
    )
