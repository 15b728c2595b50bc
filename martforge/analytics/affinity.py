"""Product affinity: market basket analysis and audience similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size, struct

from martforge.functions.events import PURCHASE, is_event_type
from martforge.operators.overlaps import frequent_sets, find_similar_pairs
from martforge.sources.scratch import materialize

MIN_PAIR_BASKETS = 2
MIN_SET_BASKETS = 3
# Relative minimum support: a frequent itemset must also appear in at least 1 in this many baskets.
SET_SUPPORT_DIVISOR = 20_000
MIN_AUDIENCE = 5
MIN_SIMILARITY = 0.25


def find_basket_pairs(
    events: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Find product pairs bought together at least ``min_baskets`` times, with their confidence and lift.

    A basket is the set of products that one user bought in one session. Baskets are not filtered by size.
    """
    basket_items, basket_count = _build_baskets(events)
    pair_count = col("shared")
    count_a = col("size_a")
    count_b = col("size_b")
    return find_similar_pairs(
        basket_items, min_size=min_baskets, min_shared=min_baskets
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count.alias("pair_baskets"),
        count_a.alias("baskets_a"),
        count_b.alias("baskets_b"),
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (
            pair_count.cast("double")
            * basket_count
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def find_frequent_itemsets(
    events: DataFrame,
    min_baskets: int = MIN_SET_BASKETS,
    support_divisor: int = SET_SUPPORT_DIVISOR,
) -> DataFrame:
    """Find bundle candidates: all itemsets of two or more products that meet the minimum support."""
    basket_items, basket_count = _build_baskets(events)
    min_support = max(
        min_baskets, (basket_count + support_divisor - 1) // support_divisor
    )
    return frequent_sets(basket_items, min_support).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("groups").alias("baskets"),
    )


def find_similar_products(
    events: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_audience: int = MIN_AUDIENCE,
) -> DataFrame:
    """Find all product pairs whose audiences have a Jaccard similarity of at least ``min_similarity``.

    The result is exact and uses every account, even shared accounts that have seen most of the catalog.
    """
    audiences = events.select(
        col("product_id").alias("item"), col("user_id").alias("group")
    ).distinct()
    pairs = find_similar_pairs(
        materialize(audiences, "audiences"), min_audience, min_similarity=min_similarity
    )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("shared_users"),
        (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
            "similarity"
        ),
    )


def _build_baskets(events: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (product, basket) pairs and the total number of baskets."""
    purchases = events.filter(is_event_type(PURCHASE) & col("user_session").isNotNull())
    basket_key = struct("user_id", "user_session").alias("group")
    basket_items = materialize(
        purchases.select(col("product_id").alias("item"), basket_key).distinct(),
        "baskets",
    )
    return basket_items, basket_items.select("group").distinct().count()
