"""Tests comparing the skew-safe operators with the standard operations they replace."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    create_map,
    desc,
    floor,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from martforge.operators import joins
from martforge.operators.expand import repeat_rows
from martforge.operators.intervals import range_join, compact_intervals
from martforge.operators.joins import lookup_join, salted_join
from martforge.operators.ordered import (
    compute_median_bounds,
    with_running_aggregates,
    with_position,
    with_previous,
)
from martforge.operators.ranking import rank_all, top_ranked
from martforge.session import session_settings
from martforge.sources.tables import create_small_table
from tests.comparison import get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
KEYS = st.sampled_from([0, 0, 0, 1, 2])
KEYED_NUMBERS = st.lists(
    st.tuples(KEYS, st.integers(-30, 30)), min_size=15, max_size=60
)


def largest_partition_share(df) -> float:
    fixed_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(df.sparkSession, fixed_partition_conf):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("weight", [None, "guess"])
def test_salted_join_matches_standard_join(spark, how, weight):
    key = (
        when(col("id") % 3 == 0, 0)
        .otherwise(nullif(col("id") % 11, lit(5)))
        .alias("key")
    )
    df = spark.range(0, 300, 1, 6).select(key, (col("id") % 4).alias("value"))
    size_estimates = [
        (0, 100),
        (1, 0),
        (2, 10**12),
        (3, None),
        (None, 50),
        (99, 9),
        (6, 9),
        (7, 9),
        (8, 9),
    ]
    lookup_df = create_small_table(spark, size_estimates, "key bigint, guess bigint")
    joined_df = salted_join(df, lookup_df, ["key"], how, weight)
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize(
    ("join", "weight"),
    [(salted_join, "count"), (salted_join, None), (lookup_join, None)],
)
def test_joins_distribute_hot_key_across_partitions(
    spark, monkeypatch, hot_key, join, weight
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    df = spark.range(0, 16_000, 1, 16).select(key)
    joined_df = join(df, df.groupBy("key").count(), ["key"], "left", weight)
    assert joined_df.agg(F.count("*"), F.count("count")).first() == (
        16_000,
        8_000 if hot_key is None else 16_000,
    )
    assert largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize(
    ("tasks", "expected"), [(10, (40, 80)), (5000, (20_000, 40_000))]
)
def test_hot_key_and_salt_counts_scale_with_shuffle_partitions(
    spark, monkeypatch, tasks, expected
):
    monkeypatch.setattr(joins, "HOT_KEYS_PER_TASK", 4)
    key_counts = spark.range(30_000).withColumn("rows", lit(10**12))
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        hot_keys = joins._find_hot_keys(key_counts, ["id"])
    assert hot_keys.agg(F.count("*"), F.max("_salts")).first() == expected


def test_lookup_join_raises_when_lookup_size_cannot_be_estimated(spark):
    with pytest.raises(TypeError, match="cannot bound"):
        lookup_join(
            spark.range(3),
            spark.range(3).withColumn("map", create_map("id", "id")),
            ["id"],
        )


@pytest.mark.parametrize(("items", "is_broadcast"), [(1, True), (1000, False)])
def test_lookup_join_size_estimate_includes_array_elements(
    spark, monkeypatch, items, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    lookup_df = spark.range(3).withColumn(
        "list", array_repeat(struct(lit("some text").alias("text")), items)
    )
    assert (
        "SortMergeJoin"
        not in get_physical_plan(lookup_join(spark.range(3), lookup_df, ["id"]))
    ) == is_broadcast


@pytest.mark.parametrize("join", [salted_join, lookup_join])
def test_joins_distribute_hot_key_from_single_input_partition(spark, monkeypatch, join):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(16_000).select(key, "id").repartition(16, "key")
    assert largest_partition_share(join(df, df.groupBy("key").count(), ["key"])) < 0.2


@few_examples
@given(rows=KEYED_NUMBERS)
def test_ranking_matches_sql_rank_semantics(spark, rows):
    rows = [(key, abs(number) % 6) for key, number in rows]
    expected = [
        (key, count, 1 + sum(k == key and c > count for k, c in rows))
        for key, count in rows
    ]
    df = create_small_table(spark, rows, "key bigint, count bigint")
    assert sorted(collect_rows(rank_all(df, ["key"], "count"))) == sorted(expected)
    assert sorted(collect_rows(top_ranked(df, ["key"], "count", 3))) == sorted(
        row for row in expected if row[2] <= 3
    )


@few_examples
@given(rows=KEYED_NUMBERS)
def test_running_sums_span_buckets_and_include_ties(spark, rows):
    df = create_small_table(spark, rows, "key bigint, at bigint")
    value = col("at")
    result = with_running_aggregates(
        df, ["key"], value, floor(value / 7), F.sum, {"sum": value}, totals=True
    )
    expected = [
        (
            key,
            value,
            sum(v for k, v in rows if k == key and v <= value),
            sum(v for k, v in rows if k == key),
        )
        for key, value in rows
    ]
    assert sorted(collect_rows(result)) == sorted(expected)


def test_running_aggregates_distribute_large_group_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", lit(0))
    value = col("id")
    result = with_running_aggregates(
        df, ["key"], value, floor(value / 100), F.max, {"latest": value}
    )
    assert largest_partition_share(result.filter(col("latest") >= 0)) < 0.2


@few_examples
@given(
    rows=st.lists(st.tuples(KEYS, st.floats(allow_nan=False)), min_size=10, max_size=40)
)
@example(
    rows=[
        (0, 1.0),
        (0, 1.0),
        (0, 1.001),
        (0, float("inf")),
        (1, float("-inf")),
        (1, -1e-300),
    ]
)
def test_median_bounds_are_exact(spark, rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    histogram = (
        create_small_table(spark, rows, "key bigint, value double")
        .groupBy("key", "value")
        .count()
    )
    expected = [
        (key, statistics.median_low(values), statistics.median_high(values))
        for key, values in groups.items()
    ]
    assert sorted(
        collect_rows(compute_median_bounds(histogram, ["key"], "value", "count"))
    ) == sorted(expected)


@few_examples
@given(rows=KEYED_NUMBERS)
def test_with_previous_lags_across_buckets(spark, rows):
    rows = sorted(set(rows))
    df = create_small_table(spark, rows, "key bigint, at bigint")
    result = with_previous(df, ["key"], ["at"], floor(col("at") / 9), "at", "previous")
    expected = [
        (key, value, max((v for k, v in rows if k == key and v < value), default=None))
        for key, value in rows
    ]
    assert sorted(collect_rows(result)) == expected


def test_positions_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(spark.range(500).repartition(4), [desc("id")])
    assert sorted(collect_rows(numbered_df)) == [
        (row_id, 500 - row_id) for row_id in range(500)
    ]


def test_repeat_rows_adds_copy_index(spark):
    counts = create_small_table(
        spark, [(0,), (-1,), (None,), (1,), (2,), (5,)], "times int"
    )
    result = repeat_rows(counts, col("times"), "copy", spread_by="times")
    assert sorted(collect_rows(result)) == [
        (times, copy) for times in (1, 2, 5) for copy in range(times)
    ]


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = create_small_table(spark, [(2_000,)], "times int")
    assert (
        largest_partition_share(
            repeat_rows(counts, col("times"), "copy", spread_by="times")
        )
        < 0.2
    )


def test_range_join_handles_intervals_of_any_length(spark):
    bounds = [-(2**62), -17, -16, -1, 0, 1, 15, 16, 17, 255, 256, 257, 2**40, 2**62]
    intervals = [
        (key, start, end)
        for key in (0, 1)
        for start in bounds[key::2]
        for end in [*bounds, None]
    ]
    points = [
        (key, bound + offset)
        for key in (0, 1, 2)
        for bound in bounds
        for offset in (-1, 0)
    ]
    result = range_join(
        create_small_table(spark, points, "key int, at bigint"),
        create_small_table(spark, intervals, "key int, start bigint, end bigint"),
        ["key"],
        "at",
        "start",
        "end",
    )
    expected = [
        (key, point, start, end)
        for key, point in points
        for interval_key, start, end in intervals
        if key == interval_key and start <= point and (end is None or point < end)
    ]
    assert Counter(collect_rows(result)) == Counter(expected)


@few_examples
@given(
    bounds=st.lists(
        st.tuples(st.integers(-40, 40), st.none() | st.integers(-40, 40)),
        min_size=5,
        max_size=80,
    )
)
def test_compact_intervals_preserves_highest_priority_at_every_point(spark, bounds):
    def get_priorities(intervals: list[tuple], point: int) -> list[int]:
        return [
            priority
            for start, end, priority in intervals
            if start <= point and (end is None or point < end)
        ]

    intervals = [(start, end, priority) for priority, (start, end) in enumerate(bounds)]
    df = create_small_table(
        spark, intervals, "start bigint, end bigint, priority bigint"
    )
    blocks = collect_rows(compact_intervals(df, [], "start", "end", "priority"))
    for point in [*range(-42, 70), 2**62]:
        assert max(get_priorities(blocks, point), default=None) == max(
            get_priorities(intervals, point), default=None
        )
        assert len(get_priorities(blocks, point)) <= 7
