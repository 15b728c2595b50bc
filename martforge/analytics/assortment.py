"""Product assortment analytics derived from events: category tree rollups and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    split,
    struct,
    when,
)

from martforge.functions.events import merged_price_totals, price_totals
from martforge.functions.times import event_day
from martforge.operators.prepare import filter_timestamped


def roll_up_categories(events: DataFrame) -> DataFrame:
    """Compute event counts, exact distinct user and product counts, and price statistics per category tree node.

    An event counts toward the root (depth 0, empty path) and every prefix of its dot-separated
    ``category_code``. Events are pre-aggregated by (code, user) and by (code, product) in a single scan,
    and only the aggregated rows are exploded to their ancestor nodes.
    """
    code = col("category_code")
    code_depth = when(code != "", size(split(code, r"\."))).otherwise(0)
    code_aggregates = events.groupingSets(
        [["category_code", "user_id"], ["category_code", "product_id"]],
        "category_code",
        "user_id",
        "product_id",
    ).agg(*price_totals())
    node_aggregates = (
        code_aggregates.withColumn("depth", explode(sequence(lit(0), code_depth)))
        .withColumn(
            "path",
            coalesce(
                call_function("substring_index", code, lit("."), col("depth")), lit("")
            ),
        )
        .groupBy("depth", "path", "user_id", "product_id")
        .agg(*merged_price_totals())
    )
    # The user grouping set covers each event exactly once, so sum only its rows to avoid double counting.
    is_user_row = col("user_id").isNotNull()
    total_events = F.sum(when(is_user_row, col("total_events")))
    return node_aggregates.groupBy("depth", "path").agg(
        total_events.alias("total_events"),
        count("user_id").alias("users"),
        count("product_id").alias("products"),
        (F.sum(when(is_user_row, col("price_sum"))) / total_events).alias("avg_price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The daily price is the mode, with ties going to the lowest price. Days without events do not close a
    period. The windows run over one row per product and day, so partition size is bounded by the number of days.
    """
    daily_prices = (
        filter_timestamped(events)
        .groupBy("product_id", event_day().alias("day"), "price")
        .count()
        .groupBy("product_id", "day")
        .agg(F.min(struct(-col("count"), "price"))["price"].alias("price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    price_changes = daily_prices.withColumns(
        {
            "is_change": ~col("price").eqNullSafe(lag("price").over(product_window)),
            "days_before": row_number().over(product_window) - 1,
            "all_days": count("*").over(Window.partitionBy("product_id")),
        }
    ).filter("is_change")
    return price_changes.select(
        "product_id",
        col("day").alias("valid_from"),
        lead("day").over(product_window).alias("valid_to"),
        "price",
        (
            coalesce(lead("days_before").over(product_window), "all_days")
            - col("days_before")
        ).alias("days_seen"),
    )
