"""Tests for writing, normalizing and reading WARC archives. The pages and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import zlib

import pytest
from pyspark.errors import PythonException

from martforge.llm import queries, warc
from martforge.sources.tables import create_small_table
from martforge.statements import load_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpora import write_table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def build_warc_record(kind: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {kind}\r\nNote: folded\r\n over lines\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def split_gzip_members(compressed: bytes) -> list[bytes]:
    members = []
    while compressed:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(compressed))
        compressed = decompressor.unused_data
    return members


def test_round_trip_matches_sql(spark, medium_dir):
    result_df = queries.archive_round_trip(spark, medium_dir)
    assert_matches_sql(result_df, load_sql("llm", "archive_round_trip"), medium_dir)


def test_round_trip_matches_sql_on_edge_cases(spark, tmp_path, as_if_large):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    payloads = [
        None,
        "",
        "x" * 999,
        "x" * 1000,
        "é" * 500,
        "\ufeff\x00\r",
        fake_header * 40,
        "😀 " * 900_000,
    ] * 3
    urls = [None, "", "http://a/\r\nWARC-Type: revisit", "http://é/ b", "http://a/"]
    rows = [(7 * i % 31, urls[i % 5], html) for i, html in enumerate(payloads)]
    data_dir = write_table(
        with_conflicting_columns(create_small_table(spark, rows, PAGE_SCHEMA)),
        tmp_path,
        "pages",
    )
    assert_matches_sql(
        queries.archive_round_trip(spark, data_dir),
        load_sql("llm", "archive_round_trip"),
        data_dir,
    )


def test_round_trip_handles_duplicate_and_null_ids(spark, tmp_path):
    rows = [(page_id, "http://a/", "x" * 1000) for page_id in (1, 1, 2, 2, None)]
    actual = queries.archive_round_trip(
        spark,
        write_table(create_small_table(spark, rows, PAGE_SCHEMA), tmp_path, "pages"),
    ).collect()
    assert sorted(
        (row.page_id or 0, row.record_type, row.refers_to, row.payload_bytes)
        for row in actual
    ) == [
        (0, "response", None, 1000),
        *[(1, "revisit", 2, 1000)] * 2,
        *[(2, "response", None, 1000)] * 2,
    ]


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        build_warc_record("warcinfo", b""),
        build_warc_record("resource", bytes(range(256)) * 9000),
        build_warc_record("metadata", b"\r\n\r\n"),
    ]
    source = tmp_path / "the source"
    dest = tmp_path / "the 100% dest"
    source.mkdir()
    (source / "my crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    index_df = warc.normalize_archives(spark, str(source), str(dest))

    (archive,) = (path.read_bytes() for path in dest.glob("*.warc.gz"))
    assert split_gzip_members(archive) == records
    assert [
        gzip.decompress(archive[row.offset :][: row.length])
        for row in index_df.collect()
    ] == records
    (metadata_record,) = warc.read_records(
        index_df.filter("record_type = 'metadata'")
    ).collect()
    assert (
        metadata_record.headers["note"],
        metadata_record.http_head,
        metadata_record.payload,
    ) == ("folded over lines", None, b"\r\n\r\n")
    with pytest.raises(FileExistsError):
        warc.normalize_archives(spark, str(source), str(dest))


def test_write_archives_uses_single_gzip_stream_and_omits_revisit_payloads(
    spark, tmp_path
):
    pages_df = create_small_table(
        spark,
        [(page_id, "http://a/", "page" * 250) for page_id in range(3)],
        PAGE_SCHEMA,
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "out"))
    (stream,) = [
        member
        for path in (tmp_path / "out").glob("*.gz")
        for member in split_gzip_members(path.read_bytes())
    ]
    assert (
        stream.count(b"WARC/1.1\r\n"),
        stream.count(b"WARC-Refers-To"),
        stream.count(b"page" * 250),
    ) == (3, 2, 1)


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(build_warc_record("resource", b"x" * 50))[:-12],
        gzip.compress(build_warc_record("resource", b"x" * 50)[:-10]),
        gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\n\r\n"),
        gzip.compress(b"<html>"),
    ],
    ids=["cut stream", "cut block", "no length", "no record"],
)
def test_corrupt_archive_raises_with_file_name_and_publishes_no_output(
    spark, tmp_path, content
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match=r"bad\.warc\.gz is not a sound"):
        warc.normalize_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not list((tmp_path / "out").glob("bad*"))


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert (
        queries.archive_round_trip(
            spark,
            write_table(create_small_table(spark, [], PAGE_SCHEMA), tmp_path, "pages"),
        ).count()
        == 0
    )
