"""Running totals over groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.functions.sql import Sql, to_named_columns
from blocklens.sources.scratch import materialize

SLICE_COLUMN = "slice"


def assign_range_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by `order` into roughly equal slices and add the partition ID as `slice`.

    Range boundaries are sampled, so the result is materialized to keep slices stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order: str, amount: str
) -> DataFrame:
    """Add `before`, the exclusive running sum of `amount` per group, and `total`, the group's sum.

    `group_cols` must not be null, and `order` must be unique within a group. Each window partition
    holds only one slice of a group, or one row per slice.
    """
    slice_keys = [*group_cols, SLICE_COLUMN]
    sliced_df = assign_range_slices(df, [*group_cols, order])
    offset_cols = to_named_columns(
        in_earlier_slices=_exclusive_running_sum(amount, group_cols, SLICE_COLUMN),
        total=f"sum({amount}) OVER (PARTITION BY {', '.join(group_cols)})",
    )
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*to_named_columns({amount: f"sum({amount})"}))
        .select(*slice_keys, *offset_cols)
    )
    return (
        sliced_df.select(
            "*",
            *to_named_columns(
                in_own_slice=_exclusive_running_sum(amount, slice_keys, order)
            ),
        )
        .join(offsets_df, slice_keys)
        .select(
            *df.columns,
            *to_named_columns(before="in_earlier_slices + in_own_slice"),
            "total",
        )
    )


def _exclusive_running_sum(
    amount: str, partition_cols: Sequence[str], order: str
) -> Sql:
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    return f"sum({amount}) OVER ({window}) - {amount}"
