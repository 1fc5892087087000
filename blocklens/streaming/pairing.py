"""Match rows from two streams with out-of-order, at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blocklens.config import GRAIN
from blocklens.functions.sql import to_named_columns, quoted
from blocklens.operators.joins import prefilter_for_join
from blocklens.operators.staging import union_all
from blocklens.sources.scratch import discard, materialize
from blocklens.sources.tables import BatchedTable


def complete_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Emit a row per block group and year seen in both streams, whenever either delivers that key.

    The result must be written in `update` mode. Unlike a stream-stream join, a single aggregation
    deduplicates redelivered rows before the shuffle and keeps one state row per key.
    """
    sides = [
        left.selectExpr("*", "true AS has_left"),
        right.selectExpr("*", "true AS has_right"),
    ]
    combined_df = union_all(sides)
    agg_exprs = {
        name: f"max({quoted(name)})"
        for name in combined_df.columns
        if name not in GRAIN
    }
    pairs_df = combined_df.groupBy(*GRAIN).agg(*to_named_columns(agg_exprs))
    return pairs_df.filter("has_left AND has_right").drop("has_left", "has_right")


def append_new_pairs(table: BatchedTable, pairs_df: DataFrame, batch_id: int) -> None:
    """Append the pairs whose keys were not already written by an earlier batch."""
    batch_df = materialize(pairs_df)
    existing_keys_df = table.read(pairs_df.schema, before=batch_id).select(*GRAIN)
    candidate_keys_df = prefilter_for_join(existing_keys_df, batch_df, GRAIN)
    table.append(batch_df.join(candidate_keys_df, list(GRAIN), "left_anti"), batch_id)
    discard(batch_df)
