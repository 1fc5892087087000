"""Random assignment of rows to splits of exact sizes, without sorting or shuffling the rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from blocklens.functions.draws import RANDOM_BITS
from blocklens.functions.sql import Sql, literal, to_named_columns

_BITS_PER_PASS = 9


@dataclass
class _SplitPoint:
    """A split boundary at offset `rows_in` in the group's bucket where `value >> shift == prefix`."""

    group: str
    rows_in: int
    prefix: int = 0
    shift: int = RANDOM_BITS

    def narrow(self, histogram: Sequence[Row]) -> None:
        """Narrow the search to the sub-bucket that contains the split point."""
        sub_buckets = [
            entry
            for entry in histogram
            if entry.group == self.group
            and entry.bucket >> _BITS_PER_PASS == self.prefix
        ]
        self.shift -= _BITS_PER_PASS
        for entry in sorted(sub_buckets):
            if entry.size > self.rows_in:
                self.prefix = entry.bucket
                return
            self.rows_in -= entry.size
            self.prefix = entry.bucket + 1

    @property
    def lies_before(self) -> int:
        """The inclusive lower bound on the next split's random values, valid once `rows_in` is 0."""
        return self.prefix << self.shift


def assign_random_splits(
    df: DataFrame,
    group_col: str,
    random_expr: Sql,
    cut_after: Callable[[str, int], Sequence[int]],
) -> Sql:
    """Return a SQL expression for each row's zero-based split index.

    Each group is logically ordered by `random_expr` and split after the row counts returned by
    `cut_after(group as string, group size)`. `group_col` must have low cardinality. Thresholds are
    found by radix selection: build a histogram of the leading bits, then of the next bits within
    the bucket containing the split point, and so on. Each pass collects at most 512 counts per
    split point, and five passes can distinguish a trillion rows.
    """

    def collect_histogram(source_df: DataFrame, shift: int) -> list[Row]:
        bucket_cols = to_named_columns(
            group=f"string({group_col})", bucket=f"shiftright({random_expr}, {shift})"
        )
        return (
            source_df.groupBy(*bucket_cols)
            .agg(*to_named_columns(size="count(*)"))
            .collect()
        )

    histogram = collect_histogram(df, RANDOM_BITS - _BITS_PER_PASS)
    group_sizes: Counter[str] = Counter()
    for entry in histogram:
        group_sizes[entry.group] += entry.size
    split_points = [
        _SplitPoint(name, n)
        for name, size in sorted(group_sizes.items())
        for n in cut_after(name, size)
    ]

    unresolved = split_points
    while unresolved:
        for point in unresolved:
            point.narrow(histogram)
        if unresolved := [
            point for point in unresolved if point.rows_in and point.shift
        ]:
            shift, prefixes = unresolved[0].shift, ", ".join(
                f"{point.prefix}L" for point in unresolved
            )
            candidates_df = df.filter(
                f"shiftright({random_expr}, {shift}) IN ({prefixes})"
            )
            histogram = collect_histogram(candidates_df, shift - _BITS_PER_PASS)

    threshold_indicators = [
        f"int(string({group_col}) = {literal(point.group)} AND {random_expr} > {point.lies_before - 1}L)"
        for point in split_points
    ]
    return f"({' + '.join(threshold_indicators) or '0'})"
