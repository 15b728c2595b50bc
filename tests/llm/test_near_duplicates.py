"""Test LSH forest near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from martforge.llm import near_duplicates, queries, shingles
from martforge.llm.near_duplicates import (
    LshForest,
    drop_near_duplicates,
    group_near_duplicates,
)
from martforge.llm.tables import read_corpus_table
from martforge.session import session_settings
from martforge.sources.tables import create_small_table
from tests.comparison import collect_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    generate_text,
    smallest_ids,
    with_conflicting_columns,
)


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
            if words
        }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a] and 0.7 < len(shingle_sets[b]) / len(shingle_sets[a]) < 1.4
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 7 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in smallest_ids(shingle_sets, edges).items()
    )


def collect_duplicate_groups(
    spark, texts: list[str | None], forest: LshForest = LshForest()
) -> list[tuple]:
    return sorted(
        collect_rows(
            group_near_duplicates(create_documents_df(spark, texts), forest).drop(
                "n_rows"
            )
        )
    )


def test_full_table_matches_brute_force(spark, medium_dir):
    texts = dict(
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        collect_rows(queries.near_duplicate_groups(spark, medium_dir))
    ) == brute_force_duplicate_groups(texts)


def test_handles_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    words = generate_text(1, 44).split()
    long_text = generate_text(2, 60_000)
    prefixes = [" ".join(words[:length]) for length in (44, 34, 27, 20)]
    short_texts = ["One two", "one\tTWO\n", "two one", "one\u00a0two", "É", "é"]
    texts = [
        *prefixes,
        *short_texts,
        None,
        "",
        " \n",
        "",
        long_text,
        replace_random_words(long_text, 500, 3),
    ]
    result = collect_duplicate_groups(spark, texts)
    assert result == brute_force_duplicate_groups(dict(enumerate(texts)))
    assert [group_id for _, _, group_id, _ in result] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        13,
        14,
        14,
    ]


def test_finds_all_matches_in_loose_cluster_across_batches_and_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40)
    original = generate_text(5, 120)
    texts = [
        *(replace_random_words(original, 2 + seed % 4, seed) for seed in range(300)),
        *[replace_random_words(original, 1, -1)] * 30,
        original,
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        result = collect_duplicate_groups(spark, texts, LshForest(crowd_probes=1))
    assert result == brute_force_duplicate_groups(dict(enumerate(texts)))
    assert 20 < sum(is_kept for *_, is_kept in result) < 200


def test_texts_that_only_share_a_template_are_never_tiled(spark, monkeypatch):
    compare_tiles = near_duplicates.compare_tiles
    tiled_row_counts = []

    def spy_compare_tiles(tiles, *args):
        tiled_row_counts.append(tiles.count())
        return compare_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "compare_tiles", spy_compare_tiles)
    result = collect_duplicate_groups(
        spark,
        [
            f"{generate_text(-1, 84)} {generate_text(seed, 20, 'bb')}"
            for seed in range(600)
        ],
    )
    assert all(is_kept for *_, is_kept in result)
    assert tiled_row_counts == [0]


def test_oversized_region_uses_longer_hash_prefix():
    regions = [1, 2, 2, 3, 3, 3, 3, 3, 4]
    path_prefixes = [0, 1, 2, 1, 1, 1, 2, 2, 0]
    paths = [prefix << 56 | index for index, prefix in enumerate(path_prefixes)]
    entries = pa.record_batch(
        {"region": regions, "path": paths, "id": range(9), "tree": [0] * 9}
    )
    actual = {
        row["id"]: (row["neighbours"], row["is_open"])
        for row in near_duplicates._assign_leaf_neighbours(entries, 3).to_pylist()
    }
    oversized_region = {
        3: ([], True),
        4: ([3], True),
        5: ([3, 4], True),
        6: ([5], True),
        7: ([6], True),
    }
    assert actual == {0: ([], True), 2: ([1], False), **oversized_region, 8: ([], True)}


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.unique(rng.integers(9000, size=size)) for size in (1, 5000, 3, 7000, 9)
    ]
    left, right = shingle_sets[:2], shingle_sets[2:]
    assert shingles.compute_intersection_sizes(left, right).tolist() == [
        [len(set(a) & set(b)) for b in right] for a in left
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (3, a),
        (3, a),
        (7, a),
        (None, a),
        (None, a),
        (8, b),
        (8, c),
        (9, None),
        (10, None),
        (11, d),
    ]
    docs = with_conflicting_columns(
        create_small_table(spark, rows, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        3,
        8,
        9,
        10,
        11,
    ]
    assert set(deduplicated_df.collect()) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == []
