"""Test connected components and tiled comparisons against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest

from martforge.llm import components
from martforge.llm.tiles import compare_tiles, replicate_to_tiles
from martforge.sources.tables import create_small_table
from tests.comparison import collect_rows
from tests.llm.corpora import smallest_ids


@pytest.mark.parametrize("links_per_task", [40, 10**6])
def test_finds_components_in_chains_stars_and_cycles(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-50, 100), 150)),
        *((999, leaf) for leaf in range(200, 260)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)),
        (500, 500),
    ]
    rng.shuffle(edges)
    expected = smallest_ids({node for edge in edges for node in edge}, edges)
    actual = collect_rows(
        components.find_connected_components(
            create_small_table(spark, edges, "a bigint, b bigint")
        )
    )
    assert sorted(actual) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


def test_empty_edge_list_returns_no_components(spark):
    assert (
        components.find_connected_components(
            create_small_table(spark, [], "a bigint, b bigint")
        ).count()
        == 0
    )


def test_tiles_compare_each_left_right_pair_in_a_group_exactly_once(spark):
    rows = [(0, key, 1, key < 30) for key in range(80)] + [
        (1, 80, 99, True),
        (1, 81, 1, False),
        (2, 82, 1, True),
    ]
    tiles = replicate_to_tiles(
        create_small_table(
            spark, rows, "group int, id bigint, weight int, is_left boolean"
        ),
        ["group"],
        8,
    )

    def cross_join_ids(left: pa.Table, right: pa.Table) -> list[list[int]]:
        assert len(left) and len(right)
        pairs = list(product(left["id"].to_pylist(), right["id"].to_pylist()))
        return [[a for a, _ in pairs], [b for _, b in pairs]]

    pairs_df = compare_tiles(
        tiles, ["group"], cross_join_ids, pa.schema({"a": pa.int64(), "b": pa.int64()})
    )
    assert Counter(collect_rows(pairs_df)) == Counter(
        [*product(range(30), range(30, 80)), (80, 81)]
    )
    assert (
        max(size for *_, size in tiles.groupBy("group", "tile").count().collect()) < 32
    )
