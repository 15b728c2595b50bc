"""Tests that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from martforge.analytics import queries, sketches
from tests.comparison import fetch_rows, collect_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(result, exact_rows):
    """Assert that keys and event counts match exactly and estimates are within 5% or 2, whichever is larger."""
    expected = [
        (*row[:2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[2:]))
        for row in sorted(exact_rows)
    ]
    assert sorted(collect_rows(result)) == expected


def test_category_reach(spark, data_dir):
    exact_sql = """
        SELECT category_id, count(*), count(DISTINCT user_id), count(DISTINCT product_id), count(DISTINCT user_session)
        FROM clean_events GROUP BY category_id
    """
    assert_estimates(
        queries.approx_category_reach(spark, data_dir), fetch_rows(data_dir, exact_sql)
    )


def test_rolling_active_users(spark, data_dir):
    exact_sql = """
        WITH daily AS (SELECT event_time::DATE AS day, user_id, count(*) AS events FROM clean_events GROUP BY ALL)
        SELECT last, sum(events) FILTER (day = last), count(DISTINCT user_id) FILTER (day = last),
               count(DISTINCT user_id) FILTER (day > last - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS last FROM daily) JOIN daily ON day BETWEEN last - 27 AND last
        GROUP BY last
    """
    assert_estimates(
        queries.approx_rolling_active_users(spark, data_dir),
        fetch_rows(data_dir, exact_sql),
    )


def test_price_quantiles(spark, data_dir):
    prices = dict(
        fetch_rows(
            data_dir,
            "SELECT category_id, list(price ORDER BY price) FROM clean_events GROUP BY ALL",
        )
    )
    result = collect_rows(queries.approx_price_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (category, len(prices[category])) for category in prices
    )
    for category, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            lower_rank = bisect_left(prices[category], estimate)
            upper_rank = bisect_right(prices[category], estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * count
            assert upper_rank >= (quantile - 0.01) * count


def test_hot_keys(spark, data_dir):
    exact_sql = """
        SELECT name, value, count(*)
        FROM (UNPIVOT (SELECT user_id, product_id, category_id FROM clean_events) ON COLUMNS(*)) GROUP BY ALL
    """
    exact_counts = {
        (name, value): count for name, value, count in fetch_rows(data_dir, exact_sql)
    }
    num_events = sum(exact_counts.values()) / 3
    result = collect_rows(queries.approx_hot_keys(spark, data_dir))
    estimated_counts = {(name, value): estimate for name, value, estimate in result}
    assert len(estimated_counts) == len(result)
    assert estimated_counts.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.001 * num_events
    }
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.0005 * num_events
        assert abs(estimate - exact_counts[key]) <= 0.0005 * num_events


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 2_000_000
    user_id = when(col("id") % 1000 < 3, -1 - col("id") % 1000).otherwise(col("id"))
    hot_keys = sketches.find_hot_keys(
        spark.range(num_rows).select(user_id.alias("user_id")), ["user_id"]
    )
    expected_count = pytest.approx(2000, abs=0.0005 * num_rows)
    assert sorted(collect_rows(hot_keys)) == [
        ("user_id", user_id, expected_count) for user_id in (-3, -2, -1)
    ]
