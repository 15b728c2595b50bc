"""Bin packing over a histogram of item sizes. The cost depends on bin capacity rather than item count.

The reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin packing problem", 1990)
first fixes bins of up to three items that are part of some optimal packing. Best-fit decreasing packs the rest.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins. ``runs`` lists their contents as (item size, count per bin) pairs."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(size_counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the given count of each item size, from 1 to ``capacity``."""
    fixed_patterns, remaining_counts = reduce_instance(size_counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def reduce_instance(
    size_counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Extract dominant bins until none remain, and return their patterns and the remaining item counts.

    Removing items preserves dominance, so each dominant pattern is applied as often as the counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(size_counts)] = list(size_counts.values())
    fixed_patterns: list[BinPattern] = []
    previous_num_patterns = None
    while previous_num_patterns != len(fixed_patterns):
        previous_num_patterns = len(fixed_patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (completion := _find_dominant_completion(counts, size)) is not None
            ):
                runs = Counter([size, *completion])
                num_bins = min(
                    int(counts[item_size]) // count for item_size, count in runs.items()
                )
                counts[list(runs)] -= [num_bins * count for count in runs.values()]
                fixed_patterns.append(BinPattern(tuple(runs.items()), num_bins))
    return fixed_patterns, {
        size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
    }


def _find_dominant_completion(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Return the item sizes of a provably dominant completion for a bin with one item of ``size``, or None.

    Completion A dominates B if B's items can be partitioned into subsets that each fit in place of one item of
    A. Swapping them turns any packing into one that contains the dominant bin and uses no additional bins.
    """
    free_space = len(counts) - 1 - size
    candidate_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    # The dominance checks need at most three items of each size.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(candidate_counts, 3))
    if not len(candidates):
        return ()
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return (largest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest later candidate that still fits.
    pair_indices = (
        np.searchsorted(candidates, free_space - candidates, side="right") - 1
    )
    smaller_indices = np.flatnonzero(pair_indices > np.arange(len(candidates)))
    if (
        candidates[smaller_indices] + candidates[pair_indices[smaller_indices]]
    ).max() <= largest:
        return (largest,)
    second_size = int(candidates[smaller_indices[-1]])
    return (largest, second_size) if largest + second_size <= free_space else None


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin it fits in, processing identical bins as a batch.

    After receiving an item, a bin remains the best fit for that size, so it is assigned as many as fit at once.
    """
    open_bins: list[tuple[int, BinPattern]] = []
    for size, num_items in sorted(size_counts.items(), reverse=True):
        while num_items:
            index = bisect_left(open_bins, (size,))
            free_space, (runs, num_bins) = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, BinPattern((), num_items))
            )
            items_per_bin = min(free_space // size, num_items)
            bins_used = min(num_bins, num_items // items_per_bin)
            insort(
                open_bins,
                (
                    free_space - items_per_bin * size,
                    BinPattern((*runs, (size, items_per_bin)), bins_used),
                ),
            )
            if runs and bins_used < num_bins:
                insort(open_bins, (free_space, BinPattern(runs, num_bins - bins_used)))
            num_items -= items_per_bin * bins_used
    return [pattern for _, pattern in open_bins]
