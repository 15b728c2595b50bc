"""Tests for graph and set overlap algorithms against brute force, on inputs that break naive implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, concat, explode, floor, lit, sequence

from martforge.analytics import queries
from martforge.operators.graphs import bipartite_core, connected_components, page_rank
from martforge.operators.overlaps import frequent_sets, find_similar_pairs
from martforge.sources.tables import create_small_table
from tests.comparison import fetch_rows, collect_rows

MEMBERSHIP_SCHEMA = "item bigint, group bigint"


def exact_page_rank(
    nodes: list[int], weights: dict[tuple[int, int], int]
) -> dict[int, float]:
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes))),
            strict=True,
        )
    )


def generate_memberships(seed: int) -> dict[int, set[int]]:
    """Return a skewed item-to-groups mapping: a few groups contain most items, and the rest are small."""
    rng = Random(seed)
    groups_by_item = defaultdict(set)
    for group, size in enumerate(
        [14, 13, 9, 9, 6, *(rng.randint(1, 5) for _ in range(25))]
    ):
        for item in rng.sample(range(16), size):
            groups_by_item[item].add(group)
    return groups_by_item


def create_memberships_df(spark, groups_by_item: dict[int, set[int]]):
    return create_small_table(
        spark,
        [(item, group) for item in groups_by_item for group in groups_by_item[item]],
        MEMBERSHIP_SCHEMA,
    )


def test_connected_components_on_long_paths_star_and_cycle(spark):
    shuffled_nodes = Random(5).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(-50, 150)),
        *pairwise(shuffled_nodes),
        *((2999, leaf) for leaf in range(2000, 2100)),
    ]
    edges += [
        (5001, 5002),
        (5002, 5003),
        (5003, 5001),
        (5002, 5001),
        (7, 7),
        (9000, 9000),
    ]
    expected = {
        node: min(component)
        for component in (
            range(-50, 150),
            shuffled_nodes,
            [2999, *range(2000, 2100)],
            [5001, 5002, 5003],
        )
        for node in component
        if node != min(component)
    }
    labels = collect_rows(
        connected_components(create_small_table(spark, edges, "a bigint, b bigint"))
    )
    assert sorted(labels) == sorted(expected.items())


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark):
    core_edges = [(user, product) for user in (0, 1) for product in (0, 1)]
    tail_edges = [
        (user, product) for user in range(2, 8) for product in (user - 1, user)
    ]
    edges_df = create_small_table(
        spark, core_edges + tail_edges, "user bigint, product bigint"
    )
    assert (
        sorted(collect_rows(bipartite_core(edges_df, "user", "product", min_links=2)))
        == core_edges
    )


def test_page_rank_with_cycles_dangling_and_isolated_nodes(spark):
    cycle_weights = {
        (0, 1): 1,
        (1, 0): 5,
        (2, 3): 1,
        (3, 4): 1,
        (4, 5): 1,
        (5, 2): 1,
        (8, 8): 2,
    }
    weights = {**cycle_weights, (6, 2): 3, (6, 7): 1, (8, 0): 1}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_small_table(
        spark, rows, "source bigint, target bigint, weight bigint"
    )
    scores = dict(page_rank(spark.range(11).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(exact_page_rank(list(range(11)), weights), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large", "other_time_zone")
def test_browse_rank_matches_exact_page_rank_on_edge_cases(spark, awkward_dir):
    sessions = fetch_rows(
        awkward_dir,
        """
        SELECT list(product_id ORDER BY event_time, product_id) FROM clean_events
        WHERE event_type = 'view' AND event_time IS NOT NULL AND user_session IS NOT NULL
        GROUP BY user_id, user_session
        """,
    )
    transitions = Counter(
        edge for (views,) in sessions for edge in pairwise(views) if edge[0] != edge[1]
    )
    scores = exact_page_rank(
        sorted({product for (views,) in sessions for product in views}), transitions
    )
    expected = [
        (
            product,
            sum(
                count for (_, target), count in transitions.items() if target == product
            ),
            sum(
                count for (source, _), count in transitions.items() if source == product
            ),
            pytest.approx(score, rel=0.001),
        )
        for product, score in scores.items()
    ]
    assert (
        sorted(collect_rows(queries.product_browse_rank(spark, awkward_dir)))
        == expected
    )


def test_browse_rank_handles_empty_input(spark, empty_dir):
    assert queries.product_browse_rank(spark, empty_dir).isEmpty()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("min_size", "min_shared", "min_similarity"),
    [(1, 4, 0.0), (5, 1, 0.3), (1, 1, 1 / 3)],
)
def test_similar_pairs_match_brute_force(spark, min_size, min_shared, min_similarity):
    groups_by_item = generate_memberships(seed=2)
    expected = [
        (a, b, len(groups_by_item[a]), len(groups_by_item[b]), shared_count)
        for a, b in combinations(
            sorted(
                item for item in groups_by_item if len(groups_by_item[item]) >= min_size
            ),
            2,
        )
        if (shared_count := len(groups_by_item[a] & groups_by_item[b])) >= min_shared
        and shared_count / len(groups_by_item[a] | groups_by_item[b]) >= min_similarity
    ]
    pairs_df = find_similar_pairs(
        create_memberships_df(spark, groups_by_item),
        min_size,
        min_shared,
        min_similarity,
    )
    assert expected
    assert sorted(collect_rows(pairs_df)) == expected


def test_similar_pairs_avoid_pair_explosion_for_group_containing_all_items(spark):
    items_df = spark.range(200_000).toDF("item")
    memberships_df = items_df.withColumn(
        "group", explode(array(lit(-1), floor(col("item") / 2)))
    )
    assert (
        find_similar_pairs(memberships_df, min_size=2, min_shared=2).count() == 100_000
    )


def test_similar_pairs_avoid_pair_explosion_for_multiple_hot_groups(spark):
    item = col("item")
    user_ids = concat(
        lit([-1, -2, -3]).cast("array<bigint>"), sequence(5 * item, 5 * item + 4)
    )
    memberships_df = (
        spark.range(100_000).toDF("item").withColumn("group", explode(user_ids))
    )
    assert find_similar_pairs(memberships_df, min_size=5, min_similarity=0.25).isEmpty()


def test_frequent_itemsets_match_brute_force_for_all_sizes(spark):
    groups_by_item = generate_memberships(seed=3)
    expected = [
        (list(itemset), count)
        for size in range(2, len(groups_by_item) + 1)
        for itemset in combinations(sorted(groups_by_item), size)
        if (count := len(set.intersection(*(groups_by_item[item] for item in itemset))))
        >= 3
    ]
    assert max(len(itemset) for itemset, _ in expected) > 4
    assert sorted(
        collect_rows(
            frequent_sets(create_memberships_df(spark, groups_by_item), support=3)
        )
    ) == sorted(expected)
