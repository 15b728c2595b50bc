"""Tests for CSV ingestion and stored event extracts. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import math
from collections import Counter
from datetime import datetime
from hashlib import sha1
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc

from martforge.plans import extracts, queries
from martforge.plans.ingest import land_exports, read_landed, find_rejected_lines
from martforge.plans.mart import mart_from_csv, prepare_mart_input
from martforge.session import session_settings
from martforge.sources.csv_exports import (
    HEADER,
    archive_exports,
    read_csv,
    read_exports,
    restore_exports,
)
from martforge.sources.store import TableStore
from martforge.sources.tables import EVENT_SCHEMA, read_table
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql, fetch_rows, collect_rows

LARGE_CATEGORY_ID = 2**53 + 1
SWAPPED_HEADER = "event_time,event_type,user_id,category_id,category_code,brand,price,product_id,user_session"


def line(user: int | str = 1, product: int = 100, price: str = "2.50") -> str:
    return f'2024-03-04 08:30:34 UTC,view,{product},{LARGE_CATEGORY_ID},,"a, ""b""",{price},{user},s-{product}'


def write_export(
    directory: Path, file_name: str, lines: list[str], line_end: str = "\n"
) -> str:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(line_end.join([*lines, ""]).encode())
    return str(directory)


def write_csv_lines_table(directory: Path, files: dict[str, list[str | None]]) -> str:
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return write_tables(
        directory, {"event_csv_lines": [row for row in rows if row[-1] is not None]}
    )


def test_read_csv_infers_schema_or_uses_explicit_schema(spark, tmp_path):
    path = write_export(tmp_path, "a.csv", [HEADER, line(), line(price="n/a")])
    inferred = dict(read_csv(spark, path).dtypes)
    assert (inferred["product_id"], inferred["category_id"], inferred["price"]) == (
        "int",
        "bigint",
        "string",
    )
    typed_df = read_csv(spark, path, EVENT_SCHEMA).select("event_time", "price")
    assert collect_rows(typed_df) == [
        (datetime(2024, 3, 4, 8, 30, 34), price) for price in (2.5, None)
    ]


def test_read_exports_handles_crlf_gzip_and_special_file_names(spark, tmp_path):
    write_export(tmp_path, "windows +1 é.csv", [HEADER, line()], line_end="\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{line()}".encode())
    )
    (tmp_path / "empty.csv").touch()
    fields = (
        datetime(2024, 3, 4, 8, 30, 34),
        "view",
        100,
        LARGE_CATEGORY_ID,
        None,
        'a, "b"',
        2.5,
        1,
        "s-100",
    )
    events = sorted(collect_rows(read_exports(spark, str(tmp_path))))
    assert events == [("packed.csv.gz", *fields), ("windows +1 é.csv", *fields)]


@pytest.mark.parametrize("optimized", [False, True])
def test_mart_from_csv_logs_invalid_files_and_prints_untruncated_values(
    spark, tmp_path, caplog, capsys, optimized
):
    path = write_export(
        tmp_path / "in",
        "good.csv",
        [HEADER, *(line(product=product) for product in range(17))],
    )
    write_export(
        tmp_path / "in", "swapped.csv", [SWAPPED_HEADER, HEADER, line(product=0)]
    )
    mart = mart_from_csv(
        spark, path, str(tmp_path / "out"), optimized=optimized, multiply=3
    )
    assert collect_rows(mart) == [
        (LARGE_CATEGORY_ID, product, 3, 1, 2.5, 2.5, 2.5, 51) for product in range(17)
    ]
    assert "wrong header: file_name=swapped.csv" in caplog.text
    assert capsys.readouterr().out.count(str(LARGE_CATEGORY_ID)) == 10


@pytest.mark.usefixtures("as_if_large")
def test_archived_lines_are_numbered_across_input_splits(spark, tmp_path):
    files = {
        "long.csv": [HEADER, "", *map(line, range(300)), "", "cut,off"],
        "short.csv": [SWAPPED_HEADER],
    }
    for name, lines in files.items():
        write_export(tmp_path, name, lines)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, small_split_conf):
        archive = archive_exports(spark, str(tmp_path))
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert sorted(collect_rows(archive)) == expected


def test_every_line_is_either_rejected_or_a_clean_event(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "event_csv_lines")
    clean_df = prepare_mart_input(queries.export_events(spark, awkward_dir))
    assert (
        find_rejected_lines(lines_df).count() + clean_df.count()
        == lines_df.filter("line_no > 1").count()
    )


def test_archived_lines_and_file_names_are_not_normalized(spark, tmp_path):
    long_name = "a/" * 200
    files = {
        "marked.csv": [f"\ufeff{HEADER}", line(1)],
        "return.csv": [f"{HEADER}\r", line(2)],
        "": [HEADER, f"{line(3)}\rx", f"{line(4)}\r"],
        long_name: [HEADER, line(5), line("6\r")],
    }
    data_dir = write_csv_lines_table(tmp_path, files)
    landed_df = queries.land_events(spark, data_dir).select(
        "user_id", "file_name", "user_session"
    )
    expected = [
        (3, "", "s-100\rx"),
        (4, "", "s-100\r"),
        (5, long_name, "s-100"),
        (None, long_name, "s-100"),
    ]
    assert Counter(collect_rows(landed_df)) == Counter(expected)
    rejected = sorted(
        collect_rows(queries.csv_rejects(spark, data_dir).select("file_name", "reason"))
    )
    assert rejected == [
        (long_name, "bad_value"),
        ("marked.csv", "wrong_header"),
        ("return.csv", "wrong_header"),
    ]


def test_each_export_is_parsed_using_its_own_header(spark, tmp_path):
    header = 'price,x,"user_id",user_id,brand'
    files = {
        "ragged": [
            header,
            '1e1,,+7,8,"a,""b""",surplus',
            "",
            header,
            "NaN",
            f"-.5,,{2**63}",
        ],
        "texts": ["user_id,price,product_id", 'anonymous,"4,20",1.2E+3'],
        "unnamed": ["", "1,2"],
        "headless": [None, header, "1"],
    }
    events = queries.csv_read_by_header(spark, write_csv_lines_table(tmp_path, files))
    result = events.select(
        "file_name", col("price").cast("string"), "user_id", "brand", "inferred_as_text"
    )
    assert sorted(collect_rows(result), key=str) == [
        ("ragged", "-0.5", None, None, []),
        ("ragged", "10.0", 7, 'a,"b"', []),
        ("ragged", "NaN", None, None, []),
        ("texts", None, None, None, ["price", "user_id"]),
        ("unnamed", None, None, None, []),
    ]


def test_csv_read_by_header_matches_stdlib_parser(spark, medium_dir):
    expected = Counter()
    files = fetch_rows(
        medium_dir,
        "SELECT file_name, list(raw_line ORDER BY line_no) FROM event_csv_lines GROUP BY ALL",
    )
    for name, (header, *lines) in files:
        for row in (
            row
            for text in lines
            if text != header
            for row in csv.DictReader([header, text])
        ):
            user = row["user_id"] or ""
            expected[
                name,
                row["brand"] or None,
                int(user) if user.isdigit() and int(user) < 2**63 else None,
            ] += 1
    events = queries.csv_read_by_header(spark, medium_dir)
    assert (
        Counter(collect_rows(events.select("file_name", "brand", "user_id")))
        == expected
    )


def test_landing_limits_file_size_and_applies_header_validation_to_every_split(
    spark, tmp_path, caplog
):
    lines = [line(user, product=user * 7919) for user in range(2000)]
    path = write_export(
        tmp_path / "in",
        "good.csv",
        [HEADER, "", *lines, HEADER, "cut,off", line("anonymous")],
    )
    write_export(tmp_path / "in", "swapped.csv", [SWAPPED_HEADER, *lines[:1000]])
    landed_df = land_exports(spark, path, str(tmp_path / "out"), file_bytes=20_000)
    assert Counter(row.user_id for row in landed_df.collect()) == Counter(
        [*range(2000), None]
    )
    file_sizes = [
        Path(urlparse(file).path).stat().st_size for file in landed_df.inputFiles()
    ]
    assert max(file_sizes) <= 20_000 < sum(file_sizes)
    assert "lines left out: file_name=good.csv, lines=3" in caplog.text
    assert "lines left out: file_name=swapped.csv, lines=1000" in caplog.text


def test_landing_commits_backlog_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("martforge.plans.ingest.FILES_PER_COMMIT", 2)
    for user in range(3):
        path = write_export(
            tmp_path / "in", f"{user} [a]+{{b}}*%20.csv", [HEADER, line(user)]
        )
    assert sorted(
        row.user_id
        for row in land_exports(spark, path, str(tmp_path / "out")).collect()
    ) == [0, 1, 2]
    assert len(list(tmp_path.glob("out/_commits/*.json"))) == 2


def test_landing_is_idempotent_across_reruns_and_failed_commits(
    spark, tmp_path, monkeypatch
):
    path = write_export(tmp_path / "in", "a.csv", [HEADER, line(1), line(1)])
    output = str(tmp_path / "out")
    land_exports(spark, path, output)
    assert land_exports(spark, path, output).count() == 2

    def fail_commit(_):
        raise InterruptedError

    write_export(tmp_path / "in", "b.csv", [HEADER, line(2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", fail_commit)
        land_exports(spark, path, output)
    assert read_landed(spark, output).count() == 2
    assert sorted(
        row.user_id for row in land_exports(spark, path, output).collect()
    ) == [1, 1, 2]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_each_user_is_stored_in_a_single_partition(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users = queries.events_by_user(spark, data_dir).collect()
    expected = fetch_rows(
        data_dir, "SELECT user_id, count(*) FROM clean_events GROUP BY user_id"
    )
    assert sorted(user[:2] for user in users) == sorted(expected)
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    assert all(
        0 <= user.slice_no < user.slice_count == num_partitions for user in users
    )
    if len(users) >= 100 * num_partitions:
        assert (
            max(Counter(user.slice_no for user in users).values())
            <= 2 * len(users) / num_partitions
        )


def test_store_by_user_preserves_columns_and_supports_user_lookup(
    spark, awkward_dir, tmp_path
):
    stored_df = extracts.store_by_user(
        queries.clean_events(spark, awkward_dir), str(tmp_path), slices=4
    )
    assert_matches_sql(stored_df.drop("slice_no"), "FROM clean_events", awkward_dir)
    history_df = extracts.read_user_history(spark, str(tmp_path), -3).drop("slice_no")
    assert_matches_sql(history_df, "FROM clean_events WHERE user_id = -3", awkward_dir)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_user_sample_has_ten_percent_of_each_stratum_with_full_histories(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    users = set(
        fetch_rows(
            data_dir,
            "SELECT user_id, count(*), count(*) > 50 FROM clean_events GROUP BY 1",
        )
    )
    sampled_users = collect_rows(queries.user_sample(spark, data_dir))
    assert users.issuperset(sampled_users)
    for is_heavy in (False, True):
        size = sum(user[2] == is_heavy for user in users)
        assert abs(
            sum(user[2] == is_heavy for user in sampled_users) - size / 10
        ) <= 1 + 1.5 * math.sqrt(size)


def test_user_sample_depends_on_seed_not_row_order(spark):
    users = spark.range(2000).toDF("user_id")

    def sample(df, **options) -> set[tuple]:
        return set(collect_rows(extracts.sample_users(df, **options)))

    assert (
        sample(users, seed=7)
        == sample(users.orderBy(desc("user_id")), seed=7)
        != sample(users, seed=8)
    )
    assert (len(sample(users, fraction=0)), len(sample(users, fraction=1))) == (0, 2000)
    with pytest.raises(ValueError, match="fraction"):
        extracts.sample_users(users, fraction=10)
