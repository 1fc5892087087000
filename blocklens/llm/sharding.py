"""Byte-balanced sharding that co-locates identical texts, using a minimax contiguous partition.

Groups of identical texts are sorted by digest, which also shuffles the corpus, and given cumulative
byte offsets. A binary search finds the smallest shard capacity at which greedy packing succeeds.

The search never collects all group boundaries. It uses a fixed-size histogram and assumes that any
offset inside an unresolved bucket is a valid cut, which can only underestimate the capacity. Spark
then refines the buckets around the cuts until every cut is an actual group boundary. At that point
the capacity is both feasible and a lower bound, so it is the exact minimum.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from blocklens.functions.sql import Sql, to_named_columns
from blocklens.llm.layout import add_global_offsets
from blocklens.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
# Each histogram query returns about 2**OUTLINE_BITS buckets, or 48 per shard if that is larger.
OUTLINE_BITS = 15
_REFINEMENT_BITS = 4


def assign_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Assign each row a `shard` and a consecutive, zero-based `slot` within that shard.

    Also returns `doc_id`, `text_crc32` and `size` (UTF-8 bytes of the text plus the row overhead).
    The largest shard is minimal over all contiguous partitions, and spare capacity is spread across
    all shards. A shard is empty only if there are too few groups. Within a group, slots are ordered
    by `doc_id`, nulls first.

    Null text is treated as empty. Duplicate rows each get their own slot. Other columns are
    ignored, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    text_bytes = "binary(nvl(text, ''))"
    metadata_cols = to_named_columns(
        size=f"bigint(length({text_bytes})) + {ROW_OVERHEAD_BYTES}",
        text_crc32=f"crc32({text_bytes})",
        digest=f"unhex(md5({text_bytes}))",
    )
    metadata_df = materialize(documents.select("doc_id", *metadata_cols))
    offsets_df = materialize(add_global_offsets(metadata_df, ["digest", "doc_id"]))
    boundaries = materialize(
        offsets_df.groupBy("digest")
        .agg(
            *to_named_columns(
                boundary="max(start + size)", rows_before="max(position) + 1"
            )
        )
        .drop("digest")
    )
    shard_starts = find_minimax_cuts(boundaries, shards)[:-1]
    rows_before = dict(
        boundaries.filter(f"boundary IN ({_long_literals(shard_starts)})").collect()
    )
    first_positions = [rows_before.get(start, 0) for start in shard_starts]
    return offsets_df.select(
        "*", *to_named_columns(shard=_binary_search_expr(first_positions, "position"))
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        *to_named_columns(
            slot=f"position - array({_long_literals(first_positions)})[shard]"
        ),
    )


def find_minimax_cuts(boundaries: DataFrame, shards: int) -> list[int]:
    """Return `shards + 1` cuts, from 0 to the last `boundary`, that minimize the largest shard."""
    histogram = _BoundaryHistogram(boundaries)
    while True:
        capacities = range(histogram.total + 1)
        capacity = bisect_left(
            capacities, True, key=lambda c: _is_capacity_feasible(histogram, c, shards)
        )
        cuts = _choose_balanced_cuts(histogram, capacity, shards)
        unresolved_cuts = [cut for cut in cuts if not histogram.is_boundary(cut)]
        if not unresolved_cuts:
            return cuts
        histogram.zoom_in(unresolved_cuts)


class _BoundaryBucket(NamedTuple):
    """A histogram bucket of boundaries that differ only in their lowest `bits` bits."""

    first: int
    last: int
    boundaries: int
    bits: int

    @property
    def resolved(self) -> bool:
        return self.boundaries <= 2


class _BoundaryHistogram:
    """A histogram of boundaries. Any offset in an unresolved bucket is treated as a valid cut."""

    def __init__(self, boundaries: DataFrame):
        self._boundaries = boundaries
        self.total = boundaries.selectExpr("nvl(max(boundary), 0)").first()[0]
        bits = max(0, self.total.bit_length() - OUTLINE_BITS)
        self._stretches = sorted([_BoundaryBucket(0, 0, 1, 0), *self._look(str(bits))])

    def at_or_before(self, offset: int) -> int:
        bucket = self._stretches[self._index(offset)]
        if offset >= bucket.last:
            return bucket.last
        return bucket.first if bucket.resolved else offset

    def at_or_after(self, offset: int) -> int:
        offset = min(offset, self.total)
        bucket = self._stretches[
            bisect_left(self._stretches, offset, key=attrgetter("last"))
        ]
        if offset <= bucket.first:
            return bucket.first
        return bucket.last if bucket.resolved else offset

    def is_boundary(self, offset: int) -> bool:
        bucket = self._stretches[self._index(offset)]
        return offset in (bucket.first, bucket.last)

    def groups_above(self, size: int) -> dict[int, int]:
        """Map end offset to group size for groups larger than `size` that span two buckets."""
        gaps = (
            (curr.first, curr.first - prev.last)
            for prev, curr in pairwise(self._stretches)
        )
        return {end: gap for end, gap in gaps if gap > size}

    def zoom_in(self, points: Sequence[int]) -> None:
        """Split the unresolved buckets around the given offsets into finer buckets."""
        window_radius = max(
            1, 2 ** (OUTLINE_BITS - _REFINEMENT_BITS - 1) // len(points)
        )
        coarse_buckets = {
            bucket
            for index in map(self._index, points)
            for bucket in self._stretches[
                max(0, index - window_radius) : index + window_radius + 1
            ]
            if not bucket.resolved
        }
        bucket_ids_by_bits = defaultdict(list)
        for bucket in sorted(coarse_buckets):
            bucket_ids_by_bits[bucket.bits].append(bucket.first >> bucket.bits)
        when_clauses = " ".join(
            f"WHEN shiftright(boundary, {bits}) IN ({_long_literals(ids)}) THEN {max(0, bits - _REFINEMENT_BITS)}"
            for bits, ids in bucket_ids_by_bits.items()
        )
        self._stretches = sorted(
            [
                *set(self._stretches) - coarse_buckets,
                *self._look(f"CASE {when_clauses} END"),
            ]
        )

    def _index(self, offset: int) -> int:
        return bisect_right(self._stretches, offset, key=attrgetter("first")) - 1

    def _look(self, bits: Sql) -> list[_BoundaryBucket]:
        buckets_df = (
            self._boundaries.select("boundary", *to_named_columns(bits=bits))
            .filter("bits IS NOT NULL")
            .groupBy("bits", *to_named_columns(cell="shiftright(boundary, bits)"))
            .agg(
                *to_named_columns(
                    first="min(boundary)", last="max(boundary)", boundaries="count(*)"
                )
            )
        )
        return [
            _BoundaryBucket(*row)
            for row in buckets_df.select(*_BoundaryBucket._fields).collect()
        ]


def _is_capacity_feasible(
    histogram: _BoundaryHistogram, capacity: int, shards: int
) -> bool:
    """Return whether greedily filling each shard up to `capacity` fits all groups."""
    offset = 0
    for _ in range(shards):
        offset = histogram.at_or_before(offset + capacity)
    return offset == histogram.total


def _choose_balanced_cuts(
    histogram: _BoundaryHistogram, capacity: int, shards: int
) -> list[int]:
    """Choose cuts that split the remaining bytes as evenly as `capacity` allows.

    Greedy packing would also stay within the capacity, but could leave the last shards empty.
    """
    earliest_cuts = [histogram.total]
    for _ in range(shards - 1):
        earliest_cuts.append(histogram.at_or_after(earliest_cuts[-1] - capacity))
    oversized_groups = histogram.groups_above(histogram.total // shards)

    cuts = [0]
    for remaining_shards in range(shards, 0, -1):
        start = cuts[-1]
        oversized_sizes = [
            size for end, size in oversized_groups.items() if end > start
        ]
        target = start + (histogram.total - start - sum(oversized_sizes)) // max(
            1, remaining_shards - len(oversized_sizes)
        )
        candidate_cuts = histogram.at_or_before(target), histogram.at_or_after(target)
        nearest_cut = min(candidate_cuts, key=lambda cut: abs(cut - target))
        preferred_cut = max(
            nearest_cut,
            histogram.at_or_after(start + 1),
            earliest_cuts[remaining_shards - 1],
        )
        cuts.append(min(preferred_cut, histogram.at_or_before(start + capacity)))
    return cuts


def _binary_search_expr(thresholds: Sequence[int], value: Sql, first: int = 0) -> Sql:
    """Build a SQL binary search for the index of the last sorted threshold <= `value`."""
    if len(thresholds) == 1:
        return str(first)
    mid = len(thresholds) // 2
    lower = _binary_search_expr(thresholds[:mid], value, first)
    upper = _binary_search_expr(thresholds[mid:], value, first + mid)
    return f"if({value} < {thresholds[mid]}L, {lower}, {upper})"


def _long_literals(values: Sequence[int]) -> Sql:
    return ", ".join(f"{value}L" for value in values)
