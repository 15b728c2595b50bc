"""Tests for the table store and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from martforge.session import session_settings
from martforge.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    shared_root,
)
from martforge.sources.store import RetentionPolicy, TableStore, publish
from martforge.sources.tables import create_small_table
from tests.comparison import get_physical_plan, collect_rows

KEY_VALUE_SCHEMA = "key int, value string"


def test_commit_publishes_changes_atomically(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("first", spark.range(2))
    store.append("second", spark.range(3))
    store.progress["batch"] = 4
    assert TableStore(spark, str(tmp_path)).read("first", "id bigint").isEmpty()

    store.commit()
    reopened = TableStore(spark, str(tmp_path))
    assert (
        reopened.read("first").count(),
        reopened.read("second").count(),
        reopened.progress,
    ) == (2, 3, {"batch": 4})


def test_store_loads_latest_commit(spark, tmp_path):
    for commit_index in range(20):
        store = TableStore(spark, str(tmp_path))
        assert store.progress.get("number", -1) == commit_index - 1
        store.progress["number"] = commit_index
        store.commit()


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_reading_unknown_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read("missing")


def test_replaced_table_stays_readable_and_is_listed_as_unused(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the store's")
    replaced_df = publish(spark.range(2), str(tmp_path), "numbers")
    publish(spark.range(5), str(tmp_path), "numbers")
    (unused_folder,) = TableStore(spark, str(tmp_path)).unused_folders()
    assert replaced_df.count() == spark.read.parquet(unused_folder).count() == 2
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.usefixtures("as_if_large")
def test_upsert_keeps_latest_value_per_key_before_and_after_compaction(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for updates in (
        {1: "a", 2: "a", None: "a"},
        {2: "b", 3: "b"},
        {None: "c", 1: None},
        {3: "d"},
    ):
        store.upsert(
            "pairs",
            create_small_table(spark, updates.items(), KEY_VALUE_SCHEMA),
            ["key"],
        )
        expected |= updates
        assert sorted(collect_rows(store.read("pairs")), key=str) == sorted(
            expected.items(), key=str
        )


def test_small_upserts_and_lookups_do_not_rewrite_or_shuffle_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("martforge.sources.store.MAX_UPSERTS", 2)
    store = TableStore(spark, str(tmp_path))
    store.upsert(
        "pairs", spark.range(50_000).selectExpr("id AS key", "'old' AS value"), ["key"]
    )
    (base_write,) = store.used_writes()
    for value in ("a", "b", "c"):
        store.upsert(
            "pairs",
            spark.range(7, 8).selectExpr("id AS key", f"'{value}' AS value"),
            ["key"],
        )
    assert base_write in store.used_writes() and len(store.used_writes()) == 2

    matched_df = store.look_up("pairs", spark.range(7, 9).toDF("key"), KEY_VALUE_SCHEMA)
    assert sorted(collect_rows(matched_df)) == [(7, "c"), (8, "old")]
    plan = get_physical_plan(matched_df)
    assert "GreaterThanOrEqual(key,7), LessThanOrEqual(key,8)" in plan
    assert "hashpartitioning" not in plan[plan.index("LeftSemi") :]


def test_replace_partitions_overwrites_only_written_partitions(spark, tmp_path):
    schema = "day date, value string"
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    store = TableStore(spark, str(tmp_path))
    store.replace_partitions(
        "days",
        create_small_table(spark, [(monday, "a"), (tuesday, "a")], schema),
        "day",
    )
    store.replace_partitions(
        "days", create_small_table(spark, [(tuesday, "b")], schema), "day"
    )
    assert sorted(collect_rows(store.read("days"))) == [(monday, "a"), (tuesday, "b")]
    assert collect_rows(store.read("days", partitions=[monday])) == [(monday, "a")]


def test_writer_expires_only_its_own_superseded_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("martforge.sources.store.KEPT_COMMITS", 1)
    other_run_df = publish(spark.range(9), str(tmp_path), "latest")
    retention = RetentionPolicy()
    for row_count in range(1, 5):
        store = TableStore(spark, str(tmp_path))
        store.replace("latest", spark.range(row_count))
        store.append("log", spark.range(1))
        store.commit()
        retention.after_commit(store)
    assert (
        other_run_df.count(),
        store.read("latest").count(),
        store.read("log").count(),
    ) == (9, 4, 4)
    assert sorted(
        spark.read.parquet(folder).count() for folder in store.unused_folders()
    ) == [3, 9]


def test_scratch_scope_deletes_only_its_own_tables_on_exit(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        materialize(unscoped_df, "inside")
        assert list(Path(shared_root(spark)).glob("*/scope-*/inside-*"))
    assert not list(Path(shared_root(spark)).glob("*/scope-*/inside-*"))
    assert unscoped_df.count() == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://host:7077"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark, "doubling")
    df = spark.range(1)
    for _ in range(3):
        df, metrics = checkpointer.save(df.union(df))
    assert metrics == {"rows": 8}
    (folder,) = Path(shared_root(spark)).glob("*/doubling-*")
    assert len(list(folder.iterdir())) == 1


def test_session_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    original_settings = {key: spark.conf.get(key) for key in overrides}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert {key: spark.conf.get(key) for key in overrides} == original_settings
