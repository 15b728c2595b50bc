"""Test bin packing against exact and naive solvers, and sequence layout against the ``tokenizers`` library."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from martforge.llm import queries
from martforge.llm.bin_plan import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_instance,
)
from martforge.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from martforge.llm.tables import read_corpus_table
from martforge.llm.tokens import load_codec
from martforge.sources.tables import create_small_table
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.llm.test_tokens import reference_token_ids

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def min_bin_count(items: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...], free_space: int) -> int:
        if not remaining:
            return 0
        candidate_counts = (
            solve(remaining[:i] + remaining[i + 1 :], free_space - item)
            for i, item in enumerate(remaining)
            if item <= free_space
        )
        return min(
            [1 + solve(remaining[1:], capacity - remaining[0]), *candidate_counts]
        )

    return solve(tuple(sorted(items, reverse=True)), 0)


def expand_bin_patterns(patterns: list[BinPattern]) -> list[list[int]]:
    return [
        [size for size, count in runs for _ in range(count)]
        for runs, n_bins in patterns
        for _ in range(n_bins)
    ]


def get_sequence_lengths(packed_rows) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(0), set()
    for _ in range(1500):
        items = [
            rng.randint(rng.choice([1, 6, 8]), rng.choice([12, 20, 30]))
            for _ in range(rng.randint(0, 9))
        ]
        fixed_patterns, remaining_counts = reduce_instance(Counter(items), 30)
        bins, remaining_items = expand_bin_patterns(fixed_patterns), list(
            Counter(remaining_counts).elements()
        )
        assert sorted(sum(bins, remaining_items)) == sorted(items)
        assert all(sum(bin_items) <= 30 for bin_items in bins)
        assert len(bins) + min_bin_count(remaining_items, 30) == min_bin_count(
            items, 30
        )
        items_per_bin |= set(map(len, bins))
    assert items_per_bin == {1, 2, 3}


def test_reduction_can_use_fewer_bins_than_best_fit_alone():
    rng = random.Random(1)
    instances = (Counter(rng.randint(15, 60) for _ in range(20)) for _ in range(2000))
    assert any(
        len(expand_bin_patterns(plan_bins(size_counts, 100)))
        < len(expand_bin_patterns(best_fit_decreasing(size_counts, 100)))
        for size_counts in instances
    )


def test_best_fit_on_counts_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        items, loads = sorted((rng.randint(1, 25) for _ in range(80)), reverse=True), []
        for item in items:
            best_fit_load = max(
                (load for load in loads if load + item <= 40), default=0
            )
            if best_fit_load:
                loads.remove(best_fit_load)
            loads.append(best_fit_load + item)
        assert sorted(
            map(sum, expand_bin_patterns(best_fit_decreasing(Counter(items), 40)))
        ) == sorted(loads)


def test_plan_stays_compact_for_a_trillion_items():
    size_counts = {
        size: int(1e9 * math.exp(-size / 700)) + size for size in range(1, 2049)
    }
    patterns = plan_bins(size_counts, 2048)
    assert sum(len(runs) for runs, _ in patterns) < 30_000
    assert (
        sum(n_bins for _, n_bins in patterns)
        < 1.001 * sum(size * count for size, count in size_counts.items()) / 2048
    )


def test_full_table_layout_matches_reference(spark, medium_dir):
    expected = []
    for doc in read_corpus_table(spark, medium_dir, "documents").collect():
        ids = np.array([*reference_token_ids(doc.text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (doc.doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_rows = queries.sequence_layout(spark, medium_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) <= 2048
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)


def test_packing_handles_skewed_lengths_and_is_independent_of_partitioning(
    spark, as_if_large
):
    pieces = create_small_table(
        spark,
        [(doc_id, 0, 3 if doc_id % 4 else 1 + doc_id % 10) for doc_id in range(1000)],
        PIECE_SCHEMA,
    )
    packed_rows = pack_pieces(pieces, 10).collect()
    assert len(packed_rows) == 1000
    assert max(get_sequence_lengths(packed_rows)) <= 10
    assert sorted(pack_pieces(pieces.repartition(3), 10).collect()) == sorted(
        packed_rows
    )


def test_packs_edge_case_rows_into_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " a" * 3),
        (3, " a" * 4),
        (3, " a" * 4),
        (4, " a" * 7),
    ]
    docs = with_conflicting_columns(
        create_small_table(spark, rows, "doc_id bigint, text string")
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, load_codec(spark), capacity=4, end_id=9), capacity=4
    )
    assert Counter(
        (row.doc_id, row.start, row.length) for row in packed_df.collect()
    ) == Counter(
        [
            (1, 0, 1),
            (2, 0, 1),
            (None, 0, 4),
            *[(3, 0, 1), (3, 1, 4)] * 2,
            (4, 0, 4),
            (4, 4, 4),
        ]
    )
    sequences = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets)
        for row in assemble_sequences(packed_df).collect()
    ]
    assert sorted(offsets for _, offsets in sequences) == [[0]] * 5 + [[0, 1, 2, 3]]
    assert Counter(token for ids, _ in sequences for token in ids) == {
        9: 6,
        reference_token_ids(" a")[0]: 18,
    }


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_small_table(spark, [(1, 0, length)], PIECE_SCHEMA), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), load_codec(spark))
        ).collect()
        == []
    )
