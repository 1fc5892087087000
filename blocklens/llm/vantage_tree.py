"""Vantage-point trees over 64-bit fingerprints, with branches that overlap by the search radius.

Each node splits its points by Hamming distance from a vantage point. By the triangle inequality,
two points within `radius` of each other differ by at most `radius` in that distance. The inner and
outer branches overlap by `radius`, so every such pair appears together in at least one branch, and
points on opposite sides of the overlap are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 256
_VANTAGE_TRIES = 4
# If one branch gets a larger share of the points, replication costs more than the split saves.
_MAX_BRANCH_SHARE = 0.85
_GOOD_BRANCH_SHARE = 0.65


class Split(NamedTuple):
    """A split into an inner (distance < `edge + radius`) and outer (distance >= `edge`) branch."""

    vantage: np.uint64
    edge: int
    radius: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(points ^ self.vantage)
        return (
            points[distances < self.edge + self.radius],
            points[distances >= self.edge],
        )


def build_tree(
    points: np.ndarray, radius: int, leaf_size: int
) -> Iterator[tuple[int, Split | np.ndarray]]:
    """Yield each node id with its split, or with its points if it is a leaf.

    The children of node `n` are `2n` and `2n + 1`.
    """
    rng = np.random.default_rng(0)
    stack = [(1, points)]
    while stack:
        node, points = stack.pop()
        split = _choose_split(points, radius, rng) if len(points) > leaf_size else None
        yield node, points if split is None else split
        if split is not None:
            stack += enumerate(split.branches(points), 2 * node)


def route_to_leaves(
    splits: dict[int, Split], points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node id with the points routed to it."""
    stack = [(1, points)]
    while stack:
        node, points = stack.pop()
        if node not in splits:
            yield node, points
        elif len(points):
            stack += enumerate(splits[node].branches(points), 2 * node)


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of the distinct `points` within `radius`, in batches. Pairs may repeat."""
    for _, leaf in build_tree(points, radius, LEAF_POINTS):
        if isinstance(leaf, Split):
            continue
        batch_size = max(1, LEAF_POINTS**2 // max(1, len(leaf)))
        for offset in range(0, len(leaf), batch_size):
            batch = leaf[offset : offset + batch_size]
            candidates = leaf[offset:]
            a, b = np.nonzero(np.bitwise_count(batch[:, None] ^ candidates) <= radius)
            if (upper_triangle := a < b).any():
                yield batch[a[upper_triangle]], candidates[b[upper_triangle]]


def _choose_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> Split | None:
    """Return the most balanced split over a few random vantage points, or None if too skewed."""
    best_split = None
    best_size = _MAX_BRANCH_SHARE * len(points)
    for vantage in points[rng.integers(len(points), size=_VANTAGE_TRIES)]:
        counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=66 + radius)
        counts_below = np.cumsum(counts) - counts
        max_branch_sizes = np.maximum(
            counts_below[radius : 66 + radius], len(points) - counts_below[:66]
        )
        threshold = int(max_branch_sizes.argmin())
        if max_branch_sizes[threshold] <= best_size:
            best_split = Split(vantage, threshold, radius)
            best_size = max_branch_sizes[threshold]
        if best_size <= _GOOD_BRANCH_SHARE * len(points):
            break
    return best_split
