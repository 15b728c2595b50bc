"""Tests for the mart's business rules (on handcrafted events), execution modes and physical plans."""

from __future__ import annotations

import logging

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import (
    col,
    count_distinct,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)

from martforge.operators import mart as steps
from martforge.operators import prepare
from martforge.operators.by_user import kept_by_user
from martforge.plans import queries
from martforge.plans.mart import (
    build_partitioned_mart,
    build_mart,
    publish_mart,
    read_mart,
)
from martforge.session import session_settings
from tests.builders import event, create_events_df
from tests.comparison import get_physical_plan, collect_rows

# Two category IDs that would collide if cast to double.
A, B = 2**53, 2**53 + 1

# (user, product, category, price, copies). User 1 has 51 events. User 2 has exactly 50 clean events, so
# counting an incomplete one would move product 107 to rank 1. Category 30 has no heavy user.
EDGE_CASES = [
    (1, 101, A, 2.0, 10),
    (1, 102, A, 2.0, 9),
    (1, 103, A, 2.0, 9),
    (1, 104, A, 2.0, 7),
    (1, 105, A, 2.0, 5),
    (1, 106, A, 2.0, 5),
    (1, 107, A, 2.0, 4),
    (1, 101, B, 6.0, 2),
    (2, 107, A, 4.0, 50),
    (2, 107, A, float("nan"), 1),
    (2, 107, A, None, 1),
    (2, 107, None, 4.0, 1),
    (2, None, A, 4.0, 1),
    (None, 107, A, 4.0, 1),
    (3, 101, A, 2.0, 1),
    (3, 201, B, -4.0, 1),
    (3, 201, B, 0.0, 1),
    (3, 301, 30, 1.0, 3),
]
EXPECTED_EDGE_CASE_MART = [
    (A, 101, 10, 1, 3.0, 4.0, 2.0, 100),
    (A, 102, 9, 2, 3.0, 4.0, 2.0, 100),
    (A, 103, 9, 2, 3.0, 4.0, 2.0, 100),
    (A, 104, 7, 4, 3.0, 4.0, 2.0, 100),
    (A, 105, 5, 5, 3.0, 4.0, 2.0, 100),
    (A, 106, 5, 5, 3.0, 4.0, 2.0, 100),
    (B, 101, 2, 1, 2.0, 6.0, -4.0, 4),
]


@pytest.fixture
def events(spark):
    return create_events_df(
        spark, [event(*fields) for *fields, copies in EDGE_CASES for _ in range(copies)]
    )


@pytest.mark.parametrize("optimized", [False, True])
def test_edge_cases_produce_expected_sorted_mart(events, tmp_path, optimized):
    assert (
        collect_rows(publish_mart(events, str(tmp_path), optimized=optimized))
        == EXPECTED_EDGE_CASE_MART
    )


def test_mart_is_independent_of_row_order_and_partitioning(events, tmp_path):
    shuffled_df = events.orderBy(rand(seed=3)).repartition(5)
    assert (
        collect_rows(publish_mart(shuffled_df, str(tmp_path)))
        == EXPECTED_EDGE_CASE_MART
    )


def test_replication_with_scaled_threshold_only_multiplies_counts(events, tmp_path):
    mart = publish_mart(events, str(tmp_path), multiply=4, threshold=200)
    assert collect_rows(mart) == [
        (*row[:2], 4 * row[2], *row[3:7], 4 * row[7]) for row in EXPECTED_EDGE_CASE_MART
    ]


@pytest.mark.parametrize("copies", [-1, 0, 1])
def test_replicate_is_noop_for_one_copy_or_fewer(events, copies):
    assert prepare.replicate(events, copies).count() == events.count()


def test_rerun_overwrites_stored_mart(spark, events, tmp_path):
    publish_mart(events, str(tmp_path))
    publish_mart(events, str(tmp_path), threshold=49, top=1)
    assert [row[:4] for row in collect_rows(read_mart(spark, str(tmp_path)))] == [
        (A, 107, 54, 1),
        (B, 101, 2, 1),
    ]


def test_mart_is_empty_without_heavy_users(events, tmp_path):
    mart = publish_mart(events, str(tmp_path), threshold=51)
    assert mart.columns == list(steps.MART_FIELDS)
    assert mart.isEmpty()


def test_mart_supports_string_ids(events):
    string_ids_df = events.withColumns(
        {name: col(name).cast("string") for name in ("user_id", "category_id")}
    )
    mart = steps.sort_mart(build_mart(prepare.drop_incomplete(string_ids_df)))
    assert collect_rows(mart) == [
        (str(row[0]), *row[1:]) for row in EXPECTED_EDGE_CASE_MART
    ]


def test_cached_events_are_counted_reused_and_unpersisted(events, caplog):
    clean_df = prepare.drop_incomplete(events)
    with caplog.at_level(logging.INFO, "martforge"), kept_by_user(clean_df) as cached:
        assert "InMemoryTableScan" in get_physical_plan(build_partitioned_mart(cached))
        assert clean_df.storageLevel == StorageLevel.NONE
    assert "keeping 107 events" in caplog.text
    assert cached.ordinary.storageLevel == cached.hot.storageLevel == StorageLevel.NONE


def test_caching_by_user_scans_source_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with kept_by_user(
        spark.range(3000).toDF("user_id").mapInArrow(count_rows, "user_id bigint")
    ) as cached:
        assert cached.heavy_activity(threshold=0).count() == 3000
    assert rows_read.value == 3000


def test_partitioning_by_user_colocates_regular_users_and_splits_hot_user(spark):
    user_id = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("user_id")
    df = spark.range(0, 90_000, 1, 8).select(user_id, xxhash64("id").alias("payload"))
    spark_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, spark_conf), kept_by_user(df, slices=8) as cached:
        partitioned_df = cached.rows.withColumn("task", spark_partition_id())
        partitions_per_user = dict(
            partitioned_df.groupBy("user_id").agg(count_distinct("task")).collect()
        )
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
            steps.user_activity(cached.ordinary)
        )
        assert (
            "ENSURE_REQUIREMENTS"
            not in cached.heavy_activity()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert [
            cached.heavy_activity(threshold).count() for threshold in (29_999, 30_000)
        ] == [30_000, 0]
    assert partitions_per_user.pop(-1) == 8
    assert set(partitions_per_user.values()) == {1}


def test_plan_prunes_columns_pushes_down_filters_and_avoids_event_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(queries.mart_preview(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "WindowGroupLimit" in plan
    assert "IsNotNull(user_id)" in plan
    assert "user_session" not in plan
    assert "hashpartitioning(user_id" not in plan


def test_replication_uses_single_file_scan(spark, small_dir):
    assert (
        get_physical_plan(queries.replicated_events(spark, small_dir)).count("FileScan")
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_cohort_is_not_broadcast(spark, small_dir):
    plan = get_physical_plan(queries.cohort_activity(spark, small_dir))
    (semi_join,) = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert "SortMergeJoin" in semi_join
    assert "_salt" in semi_join
