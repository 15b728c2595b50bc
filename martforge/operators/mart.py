"""Transformations for the marketing mart, which ranks each category's products by heavy-user activity.

All steps expect cleaned events (:func:`martforge.operators.prepare.drop_incomplete`). Events of
every type are counted, and IDs may be of any orderable type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, desc

from martforge.functions.events import price_statistics
from martforge.operators.joins import lookup_join
from martforge.operators.ranking import rank_all, top_ranked

# A user with more events than this is a heavy user, or "whale".
HEAVY_THRESHOLD = 50
# The mart keeps the products up to this rank in each category.
TOP_RANKS = 5
PREVIEW_ROWS = 10

MART_FIELDS = {
    "category_id": "bigint",
    "product_id": "bigint",
    "whale_interactions": "bigint",
    "rank": "int",
    "avg_price": "double",
    "max_price": "double",
    "min_price": "double",
    "total_events": "bigint",
}
MART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MART_FIELDS.items()
)


def category_stats(events: DataFrame) -> DataFrame:
    """Compute the mean, maximum and minimum price and the event count per category, across all users."""
    return events.groupBy("category_id").agg(
        *price_statistics(), count("*").alias("total_events")
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Count events per user, the profile metric that identifies heavy users."""
    return events.groupBy("user_id").agg(_user_event_count())


def user_category_breadth(events: DataFrame) -> DataFrame:
    """Compute the exact number of distinct categories per user."""
    return events.groupBy("user_id").agg(_distinct_category_count())


def user_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's event count, distinct category count and mean price per event (``avg_check``)."""
    return events.groupBy("user_id").agg(
        _user_event_count(), _distinct_category_count(), avg("price").alias("avg_check")
    )


def is_heavy(threshold: int = HEAVY_THRESHOLD) -> Column:
    """Return a predicate matching profiles with strictly more than ``threshold`` events."""
    return col("user_events") > threshold


def heavy_users(profiles: DataFrame, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """Filter profiles to heavy users."""
    return profiles.filter(is_heavy(threshold))


def heavy_user_keys(profiles: DataFrame, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """Return the IDs of heavy users for downstream systems."""
    return heavy_users(profiles, threshold).select("user_id")


def cohort_activity(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter events to the users in ``cohort``, which has one row per user. The semi join never duplicates rows."""
    weight_col = "user_events" if "user_events" in cohort.columns else None
    cohort_users = (
        cohort.select("user_id", weight_col) if weight_col else cohort.select("user_id")
    )
    return lookup_join(events, cohort_users, ["user_id"], "left_semi", weight_col)


def heavy_activity(events: DataFrame, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """Filter events to those of heavy users."""
    return cohort_activity(events, heavy_users(user_activity(events), threshold))


def mark_heavy(
    df: DataFrame, events: DataFrame, threshold: int = HEAVY_THRESHOLD
) -> DataFrame:
    """Add an ``is_heavy`` flag to ``df``, based on the number of ``events`` for each ``user_id``."""
    cohort = heavy_users(user_activity(events), threshold)
    joined = lookup_join(df, cohort, ["user_id"], "left", "user_events")
    return joined.withColumn("is_heavy", col("user_events").isNotNull()).drop(
        "user_events"
    )


def product_demand(cohort_events: DataFrame) -> DataFrame:
    """Count a cohort's events (not users) per product, separately for each category the product appears in."""
    return cohort_events.groupBy("category_id", "product_id").agg(
        count("*").alias("whale_interactions")
    )


def rank_in_category(demand: DataFrame) -> DataFrame:
    """Rank every product within its category by demand."""
    return rank_all(demand, ["category_id"], "whale_interactions")


def top_products(demand: DataFrame, top: int = TOP_RANKS) -> DataFrame:
    """Return the products up to rank ``top`` in each category. Ties can yield more than ``top`` products."""
    return top_ranked(demand, ["category_id"], "whale_interactions", top)


def attach_category_stats(products: DataFrame, stats: DataFrame) -> DataFrame:
    """Join ranked products to their category statistics and select the mart columns."""
    return products.join(stats, "category_id").select(*MART_FIELDS)


def sort_mart(mart: DataFrame) -> DataFrame:
    """Sort categories by descending event count and products by rank. Product ID breaks ties deterministically."""
    return mart.orderBy(desc("total_events"), "category_id", "rank", "product_id")


def preview(mart: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows of the sorted mart without a full sort."""
    return sort_mart(mart).limit(num_rows)


def _user_event_count() -> Column:
    return count("*").alias("user_events")


def _distinct_category_count() -> Column:
    return count_distinct("category_id").alias("unique_categories")
