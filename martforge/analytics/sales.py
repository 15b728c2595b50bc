"""Sales analytics: daily orders and revenue, and a backtest of the mart against actual purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
)

from martforge.functions.events import PURCHASE, is_event_type
from martforge.functions.times import event_day, midnight
from martforge.functions.units import total
from martforge.operators.mart import HEAVY_THRESHOLD, TOP_RANKS, mark_heavy
from martforge.operators.prepare import filter_before, filter_timestamped
from martforge.operators.ranking import top_ranked
from martforge.sources.scratch import materialize


def compute_daily_sales(
    events: DataFrame, threshold: int = HEAVY_THRESHOLD
) -> DataFrame:
    """Compute daily items, orders, buyers, first-time buyers and revenue, split by heavy and non-heavy users.

    An order is all purchases with the same user, session and timestamp, so ``mean_order_value`` is a true per-order
    average, whereas a profile's ``avg_check`` is a mean price per event. The window runs over one row per buyer and day.
    """
    daily_buyer_sales = (
        filter_timestamped(events)
        .filter(is_event_type(PURCHASE))
        .groupBy("user_id", event_day().alias("sale_day"))
        .agg(
            count("*").alias("items"),
            count_distinct(struct("user_session", "event_time")).alias("orders"),
            F.sum("price").alias("revenue"),
        )
        .withColumn(
            "is_new",
            col("sale_day") == F.min("sale_day").over(Window.partitionBy("user_id")),
        )
    )
    return (
        mark_heavy(daily_buyer_sales, events, threshold)
        .groupBy("sale_day", "is_heavy")
        .agg(
            F.sum("items").alias("items"),
            F.sum("orders").alias("orders"),
            count("*").alias("buyers"),
            count_if("is_new").alias("new_buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("mean_order_value", col("revenue") / col("orders"))
    )


def backtest_mart(
    events: DataFrame,
    cutoff: date,
    threshold: int = HEAVY_THRESHOLD,
    top: int = TOP_RANKS,
) -> DataFrame:
    """Count purchases on or after ``cutoff`` per category, for the mart's products and for a popularity baseline.

    Both rankings and the heavy-user cohort use only events before the cutoff.
    """
    is_before_cutoff = col("event_time") < midnight(cutoff)
    flagged_events = mark_heavy(
        filter_timestamped(events).filter(is_before_cutoff | is_event_type(PURCHASE)),
        filter_before(events, cutoff),
        threshold,
    )
    product_counts = flagged_events.groupBy("category_id", "product_id").agg(
        count_if(is_before_cutoff & col("is_heavy")).alias("mart"),
        count_if(is_before_cutoff).alias("popular"),
        count_if(~is_before_cutoff).alias("purchases"),
    )
    product_counts = materialize(product_counts, "backtest-products")

    category_stats = product_counts.groupBy("category_id").agg(
        total("purchases").alias("purchases")
    )
    for ranking in ("mart", "popular"):
        top_by_category = top_ranked(
            product_counts.filter(col(ranking) > 0), ["category_id"], ranking, top
        ).groupBy("category_id")
        top_by_category = top_by_category.agg(
            count("*").alias(f"{ranking}_products"),
            F.sum("purchases").alias(f"{ranking}_hits"),
        )
        category_stats = category_stats.join(top_by_category, "category_id", "left")
    count_cols = [
        "mart_products",
        "popular_products",
        "purchases",
        "mart_hits",
        "popular_hits",
    ]
    return category_stats.fillna(0, count_cols).select(
        "category_id",
        *count_cols,
        try_divide("mart_hits", "purchases").alias("mart_hit_rate"),
    )
