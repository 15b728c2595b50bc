"""Exact overlaps between grouped items, such as products in baskets or user histories.

The input, ``memberships``, is a materialized table of distinct ``item`` and ``group`` pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martforge.functions.units import coalesce_zero
from martforge.operators.joins import lookup_join, salted_join
from martforge.sources.scratch import materialize, materialize_with_metrics

# Groups with more items than this are considered large and are excluded from the full self-join.
LARGE_GROUP = 128

_PAIR_COLUMNS = ("item_a", "item_b", "size_a", "size_b")
# Maps the sizes of two items to the minimum number of groups they must share.
_MinOverlapFn = Callable[[Column, Column], Column]


def find_similar_pairs(
    memberships: DataFrame,
    min_size: int,
    min_shared: int = 1,
    min_similarity: float = 0.0,
) -> DataFrame:
    """Find all item pairs with at least ``min_shared`` common groups and ``min_similarity`` Jaccard similarity.

    An item's size is its number of groups, and items smaller than ``min_size`` are excluded. Returns
    ``item_a`` < ``item_b``, ``size_a``, ``size_b`` and the exact number of ``shared`` groups.

    A self-join is quadratic in group size, so only small groups are fully paired. Two items that never co-occur
    in a small group must share enough large groups, and are paired only in a group that could be the smallest
    of these for both (the prefix and positional filters of Xiao et al., 2008). Only candidates that could
    still qualify are then verified against the large groups.
    """
    size_a = col("size_a")
    size_b = col("size_b")
    shared = col("shared")

    def min_overlap(size: Column, other_size: Column) -> Column:
        return _required_overlap(
            min_shared, min_similarity / (1 + min_similarity) * (size + other_size)
        )

    is_large = col("group_size") > LARGE_GROUP
    sized_members, metrics = materialize_with_metrics(
        _with_sizes(memberships, min_size), "members", large=count_if(is_large)
    )
    if metrics["large"]:
        # There is at most one large group per LARGE_GROUP input rows, which bounds the window partition size.
        position = row_number().over(
            Window.partitionBy("item").orderBy(desc("group_size"), "group")
        )
        large_group_members = materialize(
            sized_members.filter(is_large).withColumn("place", position), "large-groups"
        )
        large_group_counts = large_group_members.groupBy("item").agg(
            F.count("*").alias("large")
        )
        cooccurrences = _count_cooccurrences(
            lookup_join(
                sized_members.filter(~is_large), large_group_counts, ["item"], "left"
            ),
            min_overlap,
            "large",
        )
        max_large_overlap = least(coalesce_zero("large_a"), coalesce_zero("large_b"))
        candidates = cooccurrences.filter(
            shared + max_large_overlap >= min_overlap(size_a, size_b)
        ).select(*_PAIR_COLUMNS, "shared")
        pairs = _add_large_group_overlap(
            candidates.union(_large_group_candidates(large_group_members, min_overlap)),
            large_group_members,
        )
    else:
        pairs = _count_cooccurrences(sized_members, min_overlap)
    return pairs.filter(
        (shared >= min_shared) & (shared / (size_a + size_b - shared) >= min_similarity)
    )


def frequent_sets(memberships: DataFrame, support: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``support`` groups.

    Returns the sorted ``items`` and their number of ``groups``. Itemsets are extended one item at a time until
    none is frequent (a level-wise version of Zaki's Eclat, 2000). An itemset is extended only by items that form
    a frequent pair with its last item, so the cost scales with the frequent itemsets rather than group size.
    Items are ordered by ascending frequency, so a popular item has few extensions despite being in many groups.
    """
    a_is_rarer = col("size_a") <= col("size_b")
    items_by_frequency = when(a_is_rarer, array("item_a", "item_b")).otherwise(
        array("item_b", "item_a")
    )
    pairs = find_similar_pairs(memberships, min_size=support, min_shared=support)
    pairs = materialize(
        pairs.select(items_by_frequency.alias("items"), col("shared").alias("groups")),
        "frequent-pairs",
    )
    extensions = pairs.select(
        col("items")[0].alias("last"), col("items")[1].alias("item")
    )

    def extend_itemsets(occurrences: DataFrame, row_count: int | None) -> DataFrame:
        """Extend each itemset by one item and return the occurrences of the resulting itemsets."""
        prefixes = occurrences.select(
            "group", "items", element_at("items", -1).alias("last")
        )
        return (
            salted_join(prefixes, extensions, ["last"], most_rows=row_count)
            .join(memberships, ["group", "item"], "left_semi")
            .select("group", array_append("items", col("item")).alias("items"))
        )

    levels = [pairs]
    singletons = memberships.select("group", array("item").alias("items"))
    occurrences, metrics = materialize_with_metrics(
        extend_itemsets(singletons, None), "occurrences"
    )
    while row_count := metrics["rows"]:
        candidates = extend_itemsets(occurrences, row_count)
        frequent_itemsets = (
            candidates.groupBy("items")
            .agg(F.count("*").alias("groups"))
            .filter(col("groups") >= support)
        )
        frequent_occurrences = salted_join(
            candidates,
            frequent_itemsets,
            ["items"],
            weight="groups",
            most_rows=row_count,
        )
        occurrences, metrics = materialize_with_metrics(
            frequent_occurrences, "occurrences"
        )
        levels.append(occurrences.select("items", "groups"))
    return (
        reduce(DataFrame.union, levels)
        .distinct()
        .withColumn("items", sort_array("items"))
    )


def _required_overlap(count: int, lower_bound: Column) -> Column:
    """Return ``max(count, ceil(lower_bound))``, with a tolerance so floating-point error never inflates it."""
    return greatest(lit(count), ceil(lower_bound * (1 - 1e-12)))


def _with_sizes(memberships: DataFrame, min_size: int) -> DataFrame:
    """Add ``size`` and ``group_size``, dropping items below ``min_size`` and groups left with a single item."""
    item_sizes = (
        memberships.groupBy("item")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    sized_members = salted_join(memberships, item_sizes, ["item"], weight="size")
    sized_members, metrics = materialize_with_metrics(sized_members, "sized-members")
    group_sizes = (
        sized_members.groupBy("group")
        .agg(F.count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return salted_join(
        sized_members,
        group_sizes,
        ["group"],
        weight="group_size",
        most_rows=metrics["rows"],
    )


def _select_pair_side(
    memberships: DataFrame, end: str, join_keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    return memberships.select(
        *join_keys,
        *(col(name).alias(f"{name}_{end}") for name in ("item", "size", *extra_cols)),
    )


def _count_cooccurrences(
    small_group_members: DataFrame, min_overlap: _MinOverlapFn, *extra_cols: str
) -> DataFrame:
    """Count the small groups shared by each pair of size-compatible items, keeping ``extra_cols`` for both."""
    size_a, size_b = col("size_a"), col("size_b")
    return (
        _select_pair_side(small_group_members, "a", ["group"], *extra_cols)
        .join(
            _select_pair_side(small_group_members, "b", ["group"], *extra_cols), "group"
        )
        .filter(
            (col("item_a") < col("item_b"))
            & (least(size_a, size_b) >= min_overlap(size_a, size_b))
        )
        .groupBy(
            *_PAIR_COLUMNS,
            *(f"{name}_{side}" for name in extra_cols for side in ("a", "b")),
        )
        .agg(F.count("*").alias("shared"))
    )


def _large_group_candidates(
    large_group_members: DataFrame, min_overlap: _MinOverlapFn
) -> DataFrame:
    """Generate candidate pairs that could qualify through large groups alone, with ``shared`` initialized to 0.

    ``place`` is a group's position among an item's groups, largest first, and must reach the pair's minimum
    overlap for both items. The smaller item needs at least the overlap it would with an equal-sized item, so this
    prefix filter removes most items from the smaller side in huge groups such as a crawler's history. The
    remaining prefix items are hashed into tiles so that no single task pairs an entire group.
    """
    size = col("size")
    position = col("place")
    num_tiles = col("tiles")
    in_prefix = position >= min_overlap(size, size)
    group_stats = (
        large_group_members.filter(in_prefix)
        .groupBy("group", col("group_size").alias("weight"))
        .agg(
            F.min(size).alias("smallest"),
            ceil(F.count("*") / LARGE_GROUP).alias("tiles"),
        )
    )
    eligible = salted_join(
        large_group_members, group_stats, ["group"], weight="weight"
    ).filter(position >= min_overlap(col("smallest"), size))
    smaller_items = eligible.filter(in_prefix).withColumn(
        "tile", pmod(xxhash64("item"), num_tiles)
    )
    larger_items = eligible.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))

    a, b = (
        struct(*(col(f"{name}_{side}").alias(name) for name in ("item", "size")))
        for side in ("a", "b")
    )
    first, second = least(a, b), greatest(a, b)
    return (
        _select_pair_side(smaller_items, "a", ["group", "tile"], "place")
        .join(
            _select_pair_side(larger_items, "b", ["group", "tile"], "place"),
            ["group", "tile"],
        )
        .filter(
            (a["size"] < b["size"])
            | ((a["size"] == b["size"]) & (a["item"] < b["item"]))
        )
        .filter(least("place_a", "place_b") >= min_overlap(a["size"], b["size"]))
        .select(first["item"], second["item"], first["size"], second["size"], lit(0))
    )


def _add_large_group_overlap(
    pairs: DataFrame, large_group_members: DataFrame
) -> DataFrame:
    """Increment each pair's ``shared`` count by the number of large groups containing both items."""

    def sum_overlaps(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))

    pairs, metrics = materialize_with_metrics(sum_overlaps(pairs), "hopeful-pairs")
    groups_a, groups_b = (
        large_group_members.select(col("item").alias(name), "group")
        for name in ("item_a", "item_b")
    )
    shared_groups = salted_join(
        pairs, groups_a, ["item_a"], most_rows=metrics["rows"]
    ).join(groups_b, ["item_b", "group"], "semi")
    return sum_overlaps(pairs.union(shared_groups.select(*_PAIR_COLUMNS, lit(1))))
