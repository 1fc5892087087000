"""An in-memory k-d tree over a coordinate array, such as a sample or the points of one tile."""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SIZE = 32
_QUERIES_PER_BATCH = 1024
_PAIRS_PER_BATCH = 1_000_000


class KdTree:
    """A k-d tree that splits each node at the median of its widest axis.

    A node becomes a leaf when it has at most `leaf_size` points or all its points coincide.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.order = np.arange(len(points))
        node_ranges, splits = [(0, len(points))], []
        for start, end in node_ranges:
            indices = self.order[start:end]
            if (
                len(indices) <= leaf_size
                or not (extents := np.ptp(points[indices], axis=0)).any()
            ):
                splits.append((0, 0.0, 0))
                continue
            axis = extents.argmax()
            indices[:] = indices[points[indices, axis].argsort()]
            lower_size, split_value = _find_median_split(points[indices, axis])
            splits.append((axis, split_value, len(node_ranges)))
            node_ranges += [(start, start + lower_size), (start + lower_size, end)]
        # `lower` is the index of a node's lower child, or 0 for a leaf. The upper is `lower + 1`.
        self.axis, self.cut, self.lower = map(np.array, zip(*splits))
        self.start, self.end = np.array(node_ranges).T
        self.columns = np.ascontiguousarray(points[self.order].T)

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each query point."""
        nodes = np.zeros(len(queries), dtype=np.int64)
        while len(active_idx := np.flatnonzero(self.lower[nodes])):
            parents = nodes[active_idx]
            nodes[active_idx] = self.lower[parents] + (
                queries[active_idx, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def leaves_within(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a 2 x N array pairing each query with every leaf within its radius on all axes."""
        query_idx = np.arange(len(queries))
        nodes = np.zeros(len(queries), dtype=np.int64)
        pairs = []
        while len(query_idx):
            is_internal = self.lower[nodes] > 0
            pairs.append(np.stack([query_idx[~is_internal], nodes[~is_internal]]))
            query_idx = query_idx[is_internal]
            nodes = nodes[is_internal]
            offsets = queries[query_idx, self.axis[nodes]] - self.cut[nodes]
            visit_lower = offsets <= radii[query_idx]
            visit_upper = -offsets <= radii[query_idx]
            query_idx = np.concatenate([query_idx[visit_lower], query_idx[visit_upper]])
            nodes = np.concatenate(
                [self.lower[nodes[visit_lower]], self.lower[nodes[visit_upper]] + 1]
            )
        return np.concatenate(pairs, axis=1)

    def reach(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on the distance from each query to its `k`-th nearest point."""
        if len(self.order) < k:
            return np.full(len(queries), np.inf)
        window_size = min(max(LEAF_SIZE, 2 * k), len(self.order))
        window_starts = np.minimum(
            self.start[self.leaf_of(queries)], len(self.order) - window_size
        )
        radii = np.empty(len(queries))
        for batch in _batch_indices(len(queries)):
            distances = self._distances(
                queries,
                batch[:, None],
                window_starts[batch, None] + np.arange(window_size),
            )
            radii[batch] = np.partition(distances, k - 1)[:, k - 1]
        return radii

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        tiebreak_ranks: np.ndarray,
        max_distance: np.ndarray | float = np.inf,
    ) -> list[np.ndarray]:
        """Find each query's `k` nearest points within its `max_distance`.

        Returns arrays of query indices, point indices and distances, sorted by query, then by
        distance, then by the point's entry in `tiebreak_ranks`.
        """
        radii = np.minimum(self.reach(queries, k), max_distance)
        results = []
        pending_batches = _batch_indices(len(queries))[::-1]
        while pending_batches:
            batch = pending_batches.pop()
            query_idx, leaves = self.leaves_within(queries[batch], radii[batch])
            leaf_sizes = self.end[leaves] - self.start[leaves]
            if leaf_sizes.sum() > _PAIRS_PER_BATCH and len(batch) > 1:
                pending_batches += np.array_split(batch, 2)[::-1]
                continue
            query_idx = np.repeat(batch[query_idx], leaf_sizes)
            tree_idx = np.repeat(
                self.end[leaves] - leaf_sizes.cumsum(), leaf_sizes
            ) + np.arange(len(query_idx))
            distances = self._distances(queries, query_idx, tree_idx)
            in_radius = np.flatnonzero(distances <= radii[query_idx])
            query_idx = query_idx[in_radius]
            point_idx = self.order[tree_idx[in_radius]]
            distances = distances[in_radius]
            sort_order = np.lexsort(
                (
                    tiebreak_ranks[point_idx],
                    distances,
                    (query_idx - batch[0]).astype(np.uint16),
                )
            )
            top_k = sort_order[places(query_idx[sort_order]) < k]
            results.append((query_idx[top_k], point_idx[top_k], distances[top_k]))
        return [np.concatenate(parts) for parts in zip(*results)]

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, tree_idx: np.ndarray
    ) -> np.ndarray:
        deltas = (
            point_coords[tree_idx] - query_coords[query_idx]
            for point_coords, query_coords in zip(self.columns, queries.T)
        )
        return reduce(np.hypot, deltas)


def places(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its run of equal, non-negative `group_ids`."""
    indices = np.arange(len(group_ids))
    return indices - np.maximum.accumulate(
        np.where(np.diff(group_ids, prepend=-1), indices, 0)
    )


def _find_median_split(sorted_values: np.ndarray) -> tuple[int, float]:
    """Return the lower side's size and the threshold of the most even split between distinct values."""
    median = sorted_values[len(sorted_values) // 2]
    run_start = sorted_values.searchsorted(median, "left")
    run_end = sorted_values.searchsorted(median, "right")
    lower_size = int(
        run_start if run_start >= len(sorted_values) - run_end else run_end
    )
    low = sorted_values[lower_size - 1]
    high = sorted_values[lower_size]
    midpoint = low / 2 + high / 2
    return lower_size, midpoint if low <= midpoint < high else low


def _batch_indices(num_queries: int) -> list[np.ndarray]:
    return np.split(
        np.arange(num_queries),
        range(_QUERIES_PER_BATCH, num_queries, _QUERIES_PER_BATCH),
    )
