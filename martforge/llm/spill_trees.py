"""Task-local routines for random-projection spill trees over bounding balls of unit vectors.

Each node splits its balls at the median of their projections onto a random direction, and balls near the split go to
both children (Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms", 2004). Nodes use
1-based heap numbering. A node's direction is derived from a seed, so only its split threshold has to be stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Balls are compared in single precision. Results within this tolerance are verified on the original vectors.
_ROUNDING_TOLERANCE = 1e-4
_BLOCK_ROWS = 512
_MAX_OPEN_BALLS = 256
# A split that sends more than this fraction to one child crosses a dense cluster, so it would separate many pairs
# and save little work. Such a node is compared by brute force.
_BALANCE_THRESHOLD = 0.6
# Radius of a tight ball as a fraction of the match angle. Below 0.5, all vectors in the ball match each other.
_TIGHT_SHARE = 0.45
# This many matching vectors in a block are clustered even if they do not fit in a tight ball.
_DENSE_CLUSTER_SIZE = 32


@dataclass(frozen=True)
class SpillForest:
    """Similarity threshold and forest parameters for near-duplicate search.

    ``spill`` is the overlap width at a split, in standard deviations of the projected distance of a pair at the
    similarity threshold. The tree count is chosen to miss such a pair with probability ``miss_rate``, assuming
    uniformly distributed vectors. Closer pairs are missed far less often. Each task builds trees over
    ``cell_size`` balls.
    """

    min_cosine: float = 0.93
    miss_rate: float = 1e-4
    spill: float = 0.5
    leaf_size: int = 256
    cell_size: int = 16_384
    min_trees: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1:
            raise ValueError(
                f"min_cosine must lie between 0 and 1, not {self.min_cosine}"
            )

    @property
    def angle(self) -> float:
        """The maximum angle between matching vectors."""
        return math.acos(self.min_cosine)

    def is_tight(self, radius):
        """Return whether all vectors in a ball of this radius must match. Accepts scalars, arrays or columns."""
        return radius < self.angle / 2 * (1 - _ROUNDING_TOLERANCE)

    def tree_count(self, num_balls: int) -> int:
        """Return the number of trees for ``num_balls`` balls. Deeper trees separate more pairs, so more are needed."""
        # A median split separates a pair with probability angle / pi. Only the distance beyond the overlap counts.
        overlap = self.spill / 2**0.5
        beyond_overlap = math.exp(
            -(overlap**2)
        ) - overlap * math.pi**0.5 * math.erfc(overlap)
        child_fraction = min(
            _BALANCE_THRESHOLD, 0.5 + self.spill * self.angle / 2 / (2 * math.pi) ** 0.5
        )
        depth = max(
            1, math.ceil(math.log(self.leaf_size / max(1, num_balls), child_fraction))
        )
        same_leaf_prob = (1 - beyond_overlap * self.angle / math.pi) ** depth
        return max(
            self.min_trees,
            math.ceil(math.log(self.miss_rate) / math.log1p(-same_leaf_prob)),
        )

    def descend(
        self,
        centres: np.ndarray,
        radii: np.ndarray,
        seed: int,
        splits: dict[int, float],
        target_leaf_size: float = math.inf,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the node id and row indices of each leaf.

        A node with more than ``target_leaf_size`` rows gets a new entry in ``splits`` if the split is balanced.
        """
        margins = self.spill * (self.angle / 2 + radii) / centres.shape[1] ** 0.5
        stack = [(1, np.arange(len(centres)))]
        while stack:
            node, rows = stack.pop()
            if node in splits or len(rows) > target_leaf_size:
                direction = np.random.default_rng(
                    [seed % 2**64, node]
                ).standard_normal(centres.shape[1], np.float32)
                projections = centres[rows] @ (direction / np.linalg.norm(direction))
                split = (
                    splits[node] if node in splits else float(np.median(projections))
                )
                low = rows[projections <= split + margins[rows]]
                high = rows[projections >= split - margins[rows]]
                if node in splits or max(
                    len(low), len(high)
                ) <= _BALANCE_THRESHOLD * len(rows):
                    splits[node] = split
                    stack += [(2 * node, low), (2 * node + 1, high)]
                    continue
            yield node, rows

    def close_pairs(
        self, centres: np.ndarray, radii: np.ndarray, rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the row indices of candidate ball pairs, flagging pairs whose vectors are all guaranteed to match."""

        def get_min_cosine(slack):
            return np.cos(np.minimum(math.pi, self.angle + slack)) - _ROUNDING_TOLERANCE

        for start in range(0, len(rows), _BLOCK_ROWS):
            left = rows[start : start + _BLOCK_ROWS]
            right = rows[start:]
            cosines = centres[left] @ centres[right].T
            i, j = np.nonzero(cosines >= get_min_cosine(2 * radii[right].max()))
            slack = radii[left[i]] + radii[right[j]]
            is_candidate = (i < j) & (cosines[i, j] >= get_min_cosine(slack))
            both_tight = self.is_tight(np.maximum(radii[left[i]], radii[right[j]]))
            all_match = both_tight & (
                cosines[i, j] >= np.cos(self.angle - slack) + _ROUNDING_TOLERANCE
            )
            yield np.stack([left[i], right[j], all_match])[:, is_candidate]


class BallBuilder:
    """Clusters a stream of unit vectors into tight balls, using loose balls for the remainder of dense clusters.

    The largest balls stay open across blocks, so a very large cluster becomes one or two balls per task.
    """

    def __init__(self, forest: SpillForest, dimensions: int) -> None:
        self._tight = math.cos(_TIGHT_SHARE * forest.angle)
        self._loose = forest.min_cosine
        fields = [
            ("id", np.int64),
            ("size", np.int64),
            ("limit", float),
            ("centre", float, (dimensions,)),
        ]
        self._open = np.empty(0, fields)

    def add(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ball id and centre assigned to each unit vector in a block. A ball takes its first vector's id."""
        new_slots = len(self._open) + np.arange(len(vectors))
        balls = np.concatenate([self._open, np.zeros(len(vectors), self._open.dtype)])
        balls["id"][new_slots], balls["centre"][new_slots] = ids, vectors
        labels, cosines = np.full(len(vectors), -1), vectors @ vectors.T

        def assign_to_open_balls(cutoff: float) -> None:
            fits = (
                (vectors @ self._open["centre"].T >= cutoff)
                & (self._open["limit"] == cutoff)
                & (labels[:, None] < 0)
            )
            if fits.any():
                labels[fits.any(axis=1)] = fits.argmax(axis=1)[fits.any(axis=1)]

        def create_balls(
            neighbour_cutoff: float, min_neighbours: int, cutoffs: list[float]
        ) -> None:
            is_neighbour = cosines >= neighbour_cutoff
            for seed in np.flatnonzero(is_neighbour.sum(axis=1) >= min_neighbours):
                if (
                    labels[seed] < 0
                    and (unassigned := is_neighbour[seed] & (labels < 0)).sum()
                    >= min_neighbours
                ):
                    centre = (
                        total := vectors[unassigned].sum(axis=0)
                    ) / np.linalg.norm(total)
                    for cutoff in cutoffs:
                        members = np.flatnonzero(
                            (labels < 0) & (vectors @ centre >= cutoff)
                        )
                        labels[members] = slot = new_slots[members[:1]]
                        balls["centre"][slot], balls["limit"][slot] = centre, cutoff

        assign_to_open_balls(self._tight)
        create_balls(self._tight, _DENSE_CLUSTER_SIZE, [self._tight])
        assign_to_open_balls(self._loose)
        create_balls(self._loose, _DENSE_CLUSTER_SIZE, [self._tight, self._loose])
        create_balls(self._tight, 2, [self._tight])
        labels = np.where(labels < 0, new_slots, labels)

        balls["size"] += np.bincount(labels, minlength=len(balls))
        largest = balls[np.argsort(-balls["size"], kind="stable")[:_MAX_OPEN_BALLS]]
        self._open = largest[largest["size"] > 1]
        return balls["id"][labels], balls["centre"][labels]
