"""Top-five product recommendations per user, complementing the mart's top five per category.

The model is a mixture of *popularity lists*: one for each category the user has browsed, weighted by the
number of products seen there, plus a global list. Each product appears in the global list and in the list
for its most frequent category, with a probability proportional to its user count. Only the first few unseen
products in each of a user's lists can reach the top N, so the exact result is computed without scoring
every user-product pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    struct,
    when,
)

from martforge.operators.expand import repeat_rows
from martforge.operators.joins import lookup_join, salted_join
from martforge.operators.ordered import with_position
from martforge.sources.scratch import materialize, materialize_with_metrics

NUM_RECOMMENDATIONS = 5
# The global list has the same weight as a category in which the user has seen this many products.
GLOBAL_POPULARITY_WEIGHT = 1.0


def recommend(
    events: DataFrame,
    top_n: int = NUM_RECOMMENDATIONS,
    global_weight: float = GLOBAL_POPULARITY_WEIGHT,
) -> DataFrame:
    """Return each user's ``top_n`` highest-scoring unseen products from ``events``.

    ``rank`` starts at 1 and has no ties. Users with fewer than ``top_n`` unseen products get all of them.
    """
    seen, metrics = materialize_with_metrics(
        events.select("user_id", "category_id", "product_id").distinct(), "seen"
    )
    popularity_lists = _build_popularity_lists(seen)
    seen = seen.drop("category_id")

    list_cols = ["is_shop", "first_position", "shelf_size", "shelf_users"]
    global_affinity = global_weight / max(metrics["rows"], 1)
    category_affinity = when(col("is_shop"), 0.0).otherwise(
        col("seen") / col("shelf_users")
    )
    affinities = (
        lookup_join(
            seen, popularity_lists.select("product_id", *list_cols), ["product_id"]
        )
        .groupBy("user_id", *list_cols)
        .agg(count("*").alias("seen"))
        .select(
            "user_id",
            "first_position",
            # A product's score in this list is this affinity times its user count.
            (category_affinity + global_affinity).alias("taste"),
            # This depth yields enough unseen candidates even if all the seen products rank first.
            least(col("seen") + top_n, "shelf_size").alias("depth"),
        )
    )
    candidates = repeat_rows(
        affinities, col("depth"), "offset", spread_by="user_id"
    ).select(
        "user_id", "taste", (col("first_position") + col("offset")).alias("position")
    )
    candidates = lookup_join(
        candidates,
        popularity_lists.select("position", "product_id", "users"),
        ["position"],
    )
    scored = candidates.select(
        "user_id", "product_id", (col("taste") * col("users")).alias("score")
    )
    return _select_top_unseen(scored, seen, top_n)


def _build_popularity_lists(seen: DataFrame) -> DataFrame:
    """Build the category and global lists, most popular first, with one ``position`` index across all lists."""
    products = (
        seen.groupBy("category_id", "product_id")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("users"),
            F.max(struct("count", "category_id")).alias("home"),
        )
    )
    entries = products.withColumn(
        "category_id", explode(array("home.category_id", lit(None)))
    ).drop("home")
    entries = with_position(entries, ["category_id", desc("users"), "product_id"])
    # The global list has a null category. Wrapping it in a struct makes the join key null-safe.
    entries = entries.withColumns(
        {"shelf": struct("category_id"), "is_shop": col("category_id").isNull()}
    )
    list_stats = entries.groupBy("shelf").agg(
        F.min("position").alias("first_position"),
        count("*").alias("shelf_size"),
        F.sum("users").alias("shelf_users"),
    )
    return materialize(
        salted_join(entries, list_stats, ["shelf"], weight="shelf_size").drop("shelf"),
        "shelves",
    )


def _select_top_unseen(scored: DataFrame, seen: DataFrame, top_n: int) -> DataFrame:
    """Return the top unseen products per user.

    Duplicate candidates keep the higher (category) score. A null score marks a product as seen and excludes it.
    """
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        scored.unionByName(seen, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            bool_and(col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .select(
            "user_id",
            row_number().over(rank_window).alias("rank"),
            "product_id",
            "score",
        )
        .filter(col("rank") <= top_n)
    )
