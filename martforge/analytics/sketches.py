"""Approximate aggregations using fixed-size, mergeable sketches. Only sketches are shuffled, never raw events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martforge.functions.times import event_day
from martforge.operators.prepare import filter_timestamped

# HyperLogLog with 2**14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
ACTIVE_WINDOW_DAYS = (1, 7, 28)
PRICE_PERCENTILES = (25, 50, 75, 95)
# The rank error of a quantile is at most the event count divided by this value.
QUANTILE_ACCURACY = 1_000
HOT_KEY_COLUMNS = ("user_id", "product_id", "category_id")
HOT_KEY_MIN_SHARE = 0.001

_MERGE_GROUPS = 256


def estimate_category_reach(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user, product and session counts per category."""
    distinct_columns = {
        "users": "user_id",
        "products": "product_id",
        "sessions": "user_session",
    }
    return events.groupBy("category_id").agg(
        count("*").alias("total_events"),
        *(
            hll_sketch_estimate(_distinct_sketch(column)).alias(name)
            for name, column in distinct_columns.items()
        ),
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return one row per event day with its event count and an HLL sketch of its users, for storage."""
    return (
        filter_timestamped(events)
        .groupBy(event_day().alias("event_day"))
        .agg(count("*").alias("events"), _distinct_sketch("user_id").alias("users"))
    )


def estimate_rolling_active_users(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct users over trailing windows ending on each day, using only the daily sketches."""
    age = col("age")
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in window_days
    )
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("event_day", age).alias("event_day"))
        .agg(F.sum(when(age == 0, col("events"))).alias("events"), *estimates)
        .filter(col("events").isNotNull())
    )


def estimate_price_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PRICE_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of event prices per category. Each result is an observed price."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = events.groupBy("category_id").agg(
        count("*").alias("total_events"),
        percentile_approx("price", probabilities, QUANTILE_ACCURACY).alias("prices"),
    )
    columns = (
        col("prices")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return quantiles_df.select("category_id", "total_events", *columns)


def find_hot_keys(
    events: DataFrame,
    columns: Sequence[str] = HOT_KEY_COLUMNS,
    min_share: float = HOT_KEY_MIN_SHARE,
) -> DataFrame:
    """Return each ID column's values that occur in roughly ``min_share`` of events or more, with estimated counts.

    All values at or above ``min_share`` are returned, and none below half of it. A frequent-items
    sketch with m counters has an error of at most 3.5 / m of the event count. That error is kept under a quarter
    of ``min_share``, and the threshold is set at three quarters of it. Sketches are merged in two stages so that
    no single task receives a sketch from every partition.
    """
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = events.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("all_events"),
        *(
            call_function(
                "approx_top_k_accumulate", col(name), lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ),
    )

    def estimate_top_keys(name: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", col(name), lit(max_items_tracked)
        )
        top_keys = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
        return struct(lit(name).alias("key_name"), top_keys.alias("leaders"))

    # Group by a constant so that empty input yields no rows; the merge cannot handle zero sketches.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(
            F.sum("all_events").alias("all_events"),
            array(*map(estimate_top_keys, columns)).alias("columns"),
        )
        .select("all_events", inline("columns"))
        .select(
            "all_events", "key_name", inline("leaders").alias("key_value", "events")
        )
        .filter(col("events") >= 0.75 * min_share * col("all_events"))
        .drop("all_events")
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch. Values are hashed first because it supports few types and ignores empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )
