"""Near-duplicate detection using SimHash (Charikar, 2002) and exact vantage-point tree search.

Only distinct fingerprints are searched. The top levels of the tree partition them into overlapping
shards, and each shard builds its subtree independently. The top levels are built from a sample,
which affects shard balance but not the result. Each shard emits a spanning forest of its matches,
so even a dense cluster of fingerprints produces no more edges than it has points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blocklens.functions.sql import to_named_columns
from blocklens.llm.documents import (
    ROW_KEY,
    unpack_passthrough_columns,
    pack_passthrough_columns,
    get_shuffle_partitions,
)
from blocklens.llm.vantage_tree import (
    Split,
    find_pairs_within_radius,
    route_to_leaves,
    build_tree,
)
from blocklens.operators.components import connected_components
from blocklens.operators.joins import join_lookup
from blocklens.sources.scratch import materialize

HASH_SEED = 42
MAX_SHARD_POINTS = 500_000
MIN_SHARD_POINTS = 1_000
# Fingerprints sampled per shard to build the top of the tree, with a cap on the total sample size.
_SAMPLES_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 4_000_000
_SHINGLES_PER_BATCH = 2**16


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` for each input row.

    Fingerprints match if their Hamming distance is at most `max_distance`. `component_id` is the
    smallest `doc_id` in the row's connected component, or null if all of its ids are null;
    `group_key` identifies the component even in that case. The `ROW_KEY` columns come last.

    Null or blank text has fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("Shingles need a word, and the distance cannot be negative")
    fingerprint_col = _fingerprints(F.col("text"), shingle_words).alias("fingerprint")
    keyed_df = documents.select("doc_id", "text", *to_named_columns(ROW_KEY))
    fingerprinted_df = materialize(keyed_df.select("doc_id", fingerprint_col, *ROW_KEY))
    agg_cols = to_named_columns(first_id="min(doc_id)", n="count(*)")
    points = materialize(fingerprinted_df.groupBy("fingerprint").agg(*agg_cols))

    components_df = connected_components(
        materialize(_build_spanning_edges(points, max_distance))
    )
    duplicates_df = materialize(
        points.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("n > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first_id",
            *to_named_columns(group_key="nvl(component, fingerprint)"),
        )
    )
    component_ids_df = materialize(
        duplicates_df.groupBy("group_key").agg(
            *to_named_columns(component_id="min(first_id)")
        )
    )
    members_df = duplicates_df.drop("first_id")
    labels_df = materialize(
        join_lookup(members_df, component_ids_df, ["group_key"], ["fingerprint"])
    )
    return join_lookup(
        fingerprinted_df, labels_df, ["fingerprint"], ["text_key"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        *to_named_columns(
            component_id="nvl(component_id, doc_id)",
            group_key="nvl(group_key, fingerprint)",
        ),
        *ROW_KEY,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all of its columns, from each group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` (nulls last) is kept, with ties broken by a hash of the text.
    If that row has exact duplicates, only one copy is kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_keys = materialize(
        groups.groupBy("group_key", *ROW_KEY)
        .agg(*to_named_columns(copies="count(*)"))
        .groupBy("group_key")
        .agg(*to_named_columns(first="min(struct(id_key, text_key, copies))"))
        .select("first.*")
    )
    keyed_df = pack_passthrough_columns(documents, "doc_id", "text").select(
        "*", *to_named_columns(ROW_KEY)
    )
    unique_keys = canonical_keys.filter("copies = 1")
    duplicate_keys = canonical_keys.filter("copies > 1")
    result = join_lookup(keyed_df, unique_keys, list(ROW_KEY), ["text_key"])
    if not duplicate_keys.isEmpty():
        duplicates_df = join_lookup(
            keyed_df, duplicate_keys, list(ROW_KEY), ["text_key"]
        )
        result = result.union(duplicates_df.dropDuplicates(list(ROW_KEY)))
    return unpack_passthrough_columns(result, documents)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash of a UTF-8 text.

    A bit is set if it is set in more than half of the shingle hashes, counting duplicates. Only
    ASCII letters are lowercased. A text shorter than `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hash_bytes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hash_bytes[offset : offset + _SHINGLES_PER_BATCH], bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes), bitorder="little"), "little"
    )


def _fingerprints(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))

    return simhash(text.cast("binary"))


def _build_spanning_edges(points: DataFrame, radius: int) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `radius`."""
    points = points.select("fingerprint")
    num_points = points.count()
    points_per_shard = min(
        MAX_SHARD_POINTS,
        max(MIN_SHARD_POINTS, num_points // get_shuffle_partitions(points)),
    )
    fraction = min(
        1.0,
        _SAMPLES_PER_SHARD / points_per_shard,
        _MAX_SAMPLE_SIZE / max(1, num_points),
    )
    sample = np.sort(_unsigned_fingerprints(points.sample(fraction, seed=0).toArrow()))
    nodes = build_tree(sample, radius, _SAMPLES_PER_SHARD)
    top_splits = {node: split for node, split in nodes if isinstance(split, Split)}

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf_ids, leaf_points = zip(
                *route_to_leaves(top_splits, _unsigned_fingerprints(batch))
            )
            # Hash the node ids, which can exceed 64 bits. A collision only makes a shard larger.
            shard_ids = np.repeat(
                [hash(leaf_id) for leaf_id in leaf_ids], list(map(len, leaf_points))
            )
            fingerprints = np.concatenate(leaf_points).view(np.int64)
            yield pa.record_batch({"shard": shard_ids, "fingerprint": fingerprints})

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        members = np.unique(_unsigned_fingerprints(shard))
        roots = members[
            _union_find_roots(members, find_pairs_within_radius(members, radius))
        ]
        non_root = roots != members
        return pa.table(
            {"a": members[non_root].view(np.int64), "b": roots[non_root].view(np.int64)}
        )

    sharded_df = points.mapInArrow(route_to_shards, "shard long, fingerprint long")
    partitioned_df = sharded_df.repartition(get_shuffle_partitions(points), "shard")
    return partitioned_df.groupBy("shard").applyInArrow(
        build_shard_edges, "a long, b long"
    )


def _union_find_roots(
    members: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return, for each of the sorted `members`, the smallest index in its connected component."""
    parent = np.arange(len(members))

    def find(nodes: np.ndarray) -> np.ndarray:
        roots = parent[nodes]
        while (parent[roots] != roots).any():
            roots = parent[nodes] = parent[roots]
        return roots

    for pair_batch in pairs:
        a, b = (find(np.searchsorted(members, endpoints)) for endpoints in pair_batch)
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            a, b = find(a), find(b)
    return find(np.arange(len(members)))


def _unsigned_fingerprints(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
