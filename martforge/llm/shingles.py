"""Word shingle sets as sorted 64-bit hashes, with MinHash signatures and pairwise intersection sizes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def build_shingle_set(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's shingles of ``shingle_size`` words.

    A shorter text yields a single shingle, and a text with no words yields none.
    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    words = text.encode().lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(1, len(words) - shingle_size + 1)
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(words))):
        shingles ^= shingles >> 29
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of the minimum hash per permutation. Each odd 32-bit multiplier is one permutation."""
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    high_bits = (shingles >> 32).astype(np.uint32)
    for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            multipliers, high_bits[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(np.uint16)


def compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying membership matrices."""
    shared = pd.Index(np.concatenate(left)).intersection(np.concatenate(right))

    def get_matrix_indices(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's row and column index, sorted by column batch. Unshared items get column -1."""
        columns = shared.get_indexer(np.concatenate(sets))
        order = np.argsort(columns // _SHINGLE_BATCH_SIZE, kind="stable")
        return (
            np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
                order
            ],
            columns[order],
        )

    sides = [(len(sets), *get_matrix_indices(sets)) for sets in (left, right)]
    sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), _SHINGLE_BATCH_SIZE):
        num_columns = min(_SHINGLE_BATCH_SIZE, len(shared) - start)
        matrices = []
        for num_rows, rows, columns in sides:
            batch = slice(*np.searchsorted(columns, [start, start + num_columns]))
            matrices.append(np.zeros((num_rows, num_columns), np.float32))
            matrices[-1][rows[batch], columns[batch] - start] = 1
        sizes += matrices[0] @ matrices[1].T
    return sizes.astype(np.int64)
