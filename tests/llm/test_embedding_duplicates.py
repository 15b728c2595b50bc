"""Test spill-tree embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from martforge.llm import embedding_duplicates, queries
from martforge.llm.embedding_duplicates import group_similar_vectors
from martforge.llm.spill_trees import BallBuilder, SpillForest
from martforge.sources.tables import create_small_table
from tests.comparison import collect_rows
from tests.llm.corpora import write_table, smallest_ids, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def generate_cluster(rng, size: int, cosines) -> np.ndarray:
    return rotate_vectors(rng, np.tile(units(rng.normal(size=32)), (size, 1)), cosines)


def brute_force_duplicate_groups(
    vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    group_ids = smallest_ids(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (vec_id, n_matches - 1, group_ids[vec_id], group_ids[vec_id] == vec_id)
        for vec_id, n_matches in enumerate(adjacency.sum(axis=1).tolist())
    ]


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return create_small_table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
        SCHEMA,
    )


def test_borderline_pairs_and_varied_clusters_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    base_vectors = units(rng.normal(size=(900, 32)))
    neighbours = rotate_vectors(
        rng, base_vectors[:400], 0.93 + rng.choice([-1e-9, 1e-9, 0.01, 0.05], 400)
    )
    clusters = [
        generate_cluster(rng, 300, 0.999),
        generate_cluster(rng, 300, rng.uniform(0.9, 1, 300)),
        generate_cluster(rng, 50, 1),
    ]
    vectors = rng.permutation(np.concatenate([base_vectors, neighbours, *clusters]))
    vectors, labels = vectors * rng.uniform(0.1, 9, (len(vectors), 1)), rng.choice(
        [0, 0, 0, 1], len(vectors)
    )
    data_dir = write_table(table(spark, vectors, labels), tmp_path, "embeddings")
    assert sorted(
        collect_rows(queries.similar_vector_groups(spark, data_dir))
    ) == brute_force_duplicate_groups(vectors, labels)


def test_centre_rounding_preserves_matches_for_anisotropic_float32_vectors(spark):
    rng = np.random.default_rng(3)
    base_vectors = units(rng.normal(size=(300, 256)) * np.r_[20, np.ones(255)])
    neighbours = rotate_vectors(
        rng, base_vectors, 0.93 + rng.choice([-1e-3, -1e-6, 1e-6, 1e-3], 300)
    )
    vectors = (
        np.concatenate([base_vectors, neighbours]).astype(np.float32).astype(float)
    )
    labels = np.zeros(600, int)
    df = table(spark, vectors, labels)
    result = group_similar_vectors(
        df.withColumn("embedding", df["embedding"].cast("array<float>"))
    )
    assert sorted(collect_rows(result)) == brute_force_duplicate_groups(vectors, labels)


@pytest.mark.parametrize("block", [16, 128], ids=["dense cell", "loose ball"])
def test_splits_oversized_label_and_tiles_wide_cluster(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "SAMPLED_PER_CELL", 200)
    monkeypatch.setattr(embedding_duplicates, "SAMPLED_PER_CUT", 40)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", block)
    monkeypatch.setattr(embedding_duplicates, "TILE_VECTORS", 100)
    rng = np.random.default_rng(1)
    base_vectors = units(rng.normal(size=(700, 32)))
    parts = [
        base_vectors,
        rotate_vectors(rng, base_vectors[:200], 0.94),
        generate_cluster(rng, 150, 0.998),
        generate_cluster(rng, 350, 0.96),
    ]
    vectors = np.concatenate(parts)
    labels = np.repeat([0, 1], [1050, 350])
    result = group_similar_vectors(
        table(spark, vectors, labels), SpillForest(leaf_size=64, cell_size=200)
    )
    assert sorted(collect_rows(result)) == brute_force_duplicate_groups(vectors, labels)


@pytest.mark.parametrize(("cosine", "most_balls"), [(0.997, 1), (0.987, 2), (0.97, 2)])
def test_large_cluster_uses_at_most_two_balls_across_blocks(cosine, most_balls):
    vectors = generate_cluster(np.random.default_rng(2), 3000, cosine)
    builder = BallBuilder(SpillForest(), 32)
    ball_ids = [
        builder.add(np.arange(start, start + 500), vectors[start : start + 500])[0]
        for start in range(0, 3000, 500)
    ]
    assert len(set(np.concatenate(ball_ids))) <= most_balls


def test_deeper_forests_have_more_trees():
    tree_counts = [SpillForest().tree_count(n_balls) for n_balls in (0, 10**5, 10**9)]
    assert tree_counts[0] == 8 < tree_counts[1] < tree_counts[2] < 100


def test_handles_invalid_vectors_nulls_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *[
            (20, [1.0, 0.0], None),
            (21, [1.0, 0.0], None),
            (22, [1.0, 0.0], 2),
            (23, [1.0, 0.0, 0.0], 1),
        ],
        *[
            (30, [1.0, 0.0], 1),
            (30, [1.0, 0.0], 1),
            (31, [1e300, 1e299], 1),
            (32, [1e-300, 0.0], 1),
        ],
        (None, [1.0, 0.0], 1),
    ]
    actual = sorted(
        collect_rows(
            group_similar_vectors(
                with_conflicting_columns(create_small_table(spark, rows, SCHEMA))
            )
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22, 23]]
    assert actual == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(create_small_table(spark, [], SCHEMA)).count() == 0


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="between 0 and 1"):
        SpillForest(min_cosine=1.5)
