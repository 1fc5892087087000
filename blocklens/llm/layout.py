"""Global row offsets, computed per range slice so that no single task processes every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.functions.sql import to_named_columns
from blocklens.operators.running_totals import SLICE_COLUMN, assign_range_slices


def add_global_offsets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `start`, the total `size` of all preceding rows, and `position`, the 0-based row number.

    `df` is scanned twice, so it should be materialized. Tied rows get consecutive positions.
    """
    sliced_df = assign_range_slices(df, order_by)
    global_window = f"OVER (ORDER BY {SLICE_COLUMN} ROWS UNBOUNDED PRECEDING)"
    local_window = f"OVER (PARTITION BY {SLICE_COLUMN} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    # One row per shuffle partition, regardless of input size.
    slice_offsets_df = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(*to_named_columns(size="sum(size)", n="count(*)"))
        .select(
            SLICE_COLUMN,
            *to_named_columns(size_before=f"sum(size) {global_window} - size"),
            *to_named_columns(rows_before=f"sum(n) {global_window} - n"),
        )
    )
    local_cols = to_named_columns(
        local_start=f"sum(size) {local_window} - size",
        local_position=f"count(*) {local_window} - 1",
    )
    global_cols = to_named_columns(
        start="size_before + local_start", position="rows_before + local_position"
    )
    joined_df = sliced_df.select("*", *local_cols).join(
        F.broadcast(slice_offsets_df), SLICE_COLUMN
    )
    return joined_df.select(*df.columns, *global_cols)
