"""Heavy-user demand analytics: weekly rank changes, threshold sensitivity, top brands and lift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    lower,
    nullif,
    struct,
    trim,
    try_divide,
    when,
)

from martforge.functions.times import event_week
from martforge.functions.units import total
from martforge.operators.joins import lookup_join
from martforge.operators.mart import (
    HEAVY_THRESHOLD,
    TOP_RANKS,
    heavy_activity,
    heavy_users,
    is_heavy,
    mark_heavy,
    user_activity,
)
from martforge.operators.prepare import filter_timestamped
from martforge.operators.ranking import top_ranked
from martforge.sources.scratch import materialize, materialize_with_metrics

SWEEP_THRESHOLDS = (10, 25, 50, 100, 200)

_CATEGORY_PRODUCT_KEY = ("category_id", "product_id")


def compute_weekly_top_changes(
    events: DataFrame, threshold: int = HEAVY_THRESHOLD, top: int = TOP_RANKS
) -> DataFrame:
    """Report which products ``entered``, ``stayed`` in or ``left`` each category's top ranks, week over week.

    Heavy users are identified from their full history. Weeks start on Monday, and weeks without events are omitted.
    """
    demand = (
        filter_timestamped(heavy_activity(events, threshold))
        .groupBy(event_week().alias("week_start"), *_CATEGORY_PRODUCT_KEY)
        .count()
    )
    top_products = top_ranked(demand, ["week_start", "category_id"], "count", top)

    # Emit each top product twice: for its own week, and for the next week as the previous rank.
    week_offset = col("weeks_on")
    ranks = (
        top_products.withColumn("weeks_on", explode(array(lit(0), lit(1))))
        .groupBy(
            date_add("week_start", 7 * week_offset).alias("week_start"),
            *_CATEGORY_PRODUCT_KEY,
        )
        .agg(
            F.max(when(week_offset == 0, col("rank"))).alias("rank"),
            F.max(when(week_offset == 1, col("rank"))).alias("previous_rank"),
        )
    )
    # Safe to broadcast: there is only one row per week.
    active_weeks = broadcast(
        filter_timestamped(events).select(event_week().alias("week_start")).distinct()
    )
    has_entered = col("previous_rank").isNull()
    has_left = col("rank").isNull()
    movement = when(has_entered, "entered").when(has_left, "left").otherwise("stayed")
    return ranks.join(active_weeks, "week_start").withColumn("movement", movement)


def sweep_thresholds(
    events: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    baseline: int = HEAVY_THRESHOLD,
    top: int = TOP_RANKS,
) -> DataFrame:
    """Compute the cohort size, mart size and row overlap with the ``baseline`` mart for each threshold.

    All thresholds are evaluated together in a single pass over the events.
    """
    all_thresholds = sorted({*thresholds, baseline})

    def count_cohort(threshold: int) -> Column:
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_heavy(threshold)).alias("heavy_users"),
            total(when(is_heavy(threshold), col("user_events"))).alias("heavy_events"),
        )

    def count_interactions(threshold: int) -> Column:
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_heavy(threshold)).alias("interactions"),
        )

    cohort = materialize(
        heavy_users(user_activity(events), all_thresholds[0]), "cohort"
    )
    cohort_sizes = cohort.agg(
        array(*map(count_cohort, all_thresholds)).alias("levels")
    ).select(inline("levels"))
    demand = (
        lookup_join(events, cohort, ["user_id"], weight="user_events")
        .groupBy(*_CATEGORY_PRODUCT_KEY)
        .agg(array(*map(count_interactions, all_thresholds)).alias("levels"))
        .select(*_CATEGORY_PRODUCT_KEY, inline("levels"))
        .filter(col("interactions") > 0)
    )
    mart_sizes = (
        top_ranked(demand, ["threshold", "category_id"], "interactions", top)
        .withColumn(
            "in_base",
            bool_or(col("threshold") == baseline).over(
                Window.partitionBy(*_CATEGORY_PRODUCT_KEY)
            ),
        )
        .groupBy("threshold")
        .agg(count("*").alias("mart_rows"), count_if("in_base").alias("shared_rows"))
    )
    return (
        cohort_sizes.join(mart_sizes, "threshold", "left")
        .fillna(0)
        .filter(col("threshold").isin(*thresholds))
    )


def compute_heavy_user_lift(
    events: DataFrame, threshold: int = HEAVY_THRESHOLD
) -> DataFrame:
    """Compute lift per product to separate heavy-user preference from general popularity or single-account skew.

    ``lift`` is the heavy users' share of a product's events divided by their share of all events.
    ``top_user_share`` is the fraction of a product's heavy-user events that come from its most active heavy user.
    """
    # Non-heavy users share a null key, so partial aggregation combines their events before the shuffle.
    heavy_user_id = when(col("is_heavy"), col("user_id")).alias("whale")
    heavy_event_count = when(col("whale").isNotNull(), col("count"))
    product_stats = (
        mark_heavy(events, events, threshold)
        .groupBy(*_CATEGORY_PRODUCT_KEY, heavy_user_id)
        .count()
        .groupBy(*_CATEGORY_PRODUCT_KEY)
        .agg(
            F.sum("count").alias("all_interactions"),
            total(heavy_event_count).alias("whale_interactions"),
            count("whale").alias("whale_users"),
            F.max(heavy_event_count).alias("top_user_events"),
        )
    )
    product_stats, metrics = materialize_with_metrics(
        product_stats,
        "product-audiences",
        share=F.sum("whale_interactions") / F.sum("all_interactions"),
    )
    product_heavy_share = col("whale_interactions") / col("all_interactions")
    return product_stats.withColumns(
        {
            "lift": try_divide(
                product_heavy_share, lit(metrics["share"]).cast("double")
            ),
            "top_user_share": try_divide("top_user_events", "whale_interactions"),
        }
    ).drop("top_user_events")


def rank_top_brands(
    events: DataFrame, threshold: int = HEAVY_THRESHOLD, top: int = TOP_RANKS
) -> DataFrame:
    """Rank each category's top brands among heavy users. Brand names are trimmed and lowercased before grouping.

    ``share`` is relative to all heavy-user events in the category, including those without a brand.
    """
    normalized_brand = nullif(lower(trim("brand")), lit("")).alias("brand")
    demand = (
        heavy_activity(events, threshold)
        .groupBy("category_id", normalized_brand)
        .agg(
            count("*").alias("whale_interactions"),
            count_distinct("product_id").alias("products"),
        )
    )
    demand = materialize(demand, "brand-demand")
    top_brands = top_ranked(
        demand.filter(col("brand").isNotNull()),
        ["category_id"],
        "whale_interactions",
        top,
    )
    category_totals = demand.groupBy("category_id").agg(
        F.sum("whale_interactions").alias("category_interactions")
    )
    return (
        top_brands.join(category_totals, "category_id")
        .withColumn("share", col("whale_interactions") / col("category_interactions"))
        .drop("category_interactions")
    )
