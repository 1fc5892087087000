"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blocklens.functions.sql import explode_records, to_named_columns
from blocklens.operators.joins import join_lookup
from blocklens.sources.scratch import discard, materialize

# Approximate limit on the edges a task buffers. Larger partitions are processed in chunks, each
# treated as a separate partition.
MAX_EDGES_PER_PARTITION = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with its `component`, the smallest connected node.

    In each iteration, every partition contracts each of its local components to a single root. A
    node with multiple roots links them, and those links form the much smaller graph of the next
    iteration. Edges are range-partitioned by node, so convergence is fast if nearby nodes have
    similar IDs.
    """
    roots_by_iteration = []
    while True:
        roots = materialize(
            _roots_by_partition(edges)
            .groupBy("node")
            .agg(*to_named_columns(component="min(root)", roots="collect_set(root)"))
        )
        roots_by_iteration.append(roots)
        edges = roots.selectExpr("component AS a", "explode(roots) AS b").filter(
            "a != b"
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()

    labels = roots_by_iteration.pop()
    for previous_roots in reversed(roots_by_iteration):
        label_mapping = labels.selectExpr("node AS component", "component AS merged")
        joined = join_lookup(
            previous_roots, label_mapping, ["component"], spread_by=["node"], how="left"
        )
        relabeled = materialize(
            joined.select("node", *to_named_columns(component="nvl(merged, component)"))
        )
        discard(previous_roots, labels)
        labels = relabeled
    return labels.select("node", "component")


def _roots_by_partition(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` per partition, where `root` is the smallest locally reachable node.

    Edges are sorted by node, so a node's edges are colocated unless there are too many for one task.
    """

    # Nested so that they are pickled by value and executors do not need this package installed.
    def contract_components(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        a, b = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays, num_buffered = [], 0
        for batch in batches:
            edge_arrays.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            num_buffered += batch.num_rows
            if num_buffered >= MAX_EDGES_PER_PARTITION:
                yield contract_components(edge_arrays)
                edge_arrays, num_buffered = [], 0
        if edge_arrays:
            yield contract_components(edge_arrays)

    symmetric_edges = edges.select(
        explode_records([{"a": "a", "b": "b"}, {"a": "b", "b": "a"}])
    )
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    return sorted_edges.mapInArrow(find_roots, "node long, root long")
