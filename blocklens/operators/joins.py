"""Broadcast and salted joins for keys that may be heavily skewed, such as a county code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.functions.sql import Sql, to_named_columns

BROADCAST_LIMIT_BYTES = 16 * 2**20
ROWS_PER_SALT = 10_000
# Only this many of the most frequent keys are salted. Any other key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a materialized lookup: broadcast if its files are small, else salted."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join, salting each hot key with a hash of the `spread_by` columns.

    Key frequencies are counted first, so `df` is scanned twice. Each hot key gets a number of salts
    proportional to its row count, and its lookup rows are replicated once per salt. All other keys
    are joined without being split.
    """
    hot_keys_df = (
        df.groupBy(*on)
        .agg(*to_named_columns(salts=f"ceil(count(*) / {ROWS_PER_SALT})"))
        .filter("salts > 1")
        .orderBy(F.desc("salts"), *on)
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_expr: Sql) -> DataFrame:
        with_salt_counts_df = input_df.join(F.broadcast(hot_keys_df), list(on), "left")
        return with_salt_counts_df.select("*", *to_named_columns(salt=salt_expr)).drop(
            "salts"
        )

    salted_df = add_salt(df, f"pmod(xxhash64({', '.join(spread_by)}), nvl(salts, 1))")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0L, nvl(salts, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )


def prefilter_for_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """If `other_df` is small, semi-join on its keys so an inner join shuffles no unmatched rows."""
    if not fits_broadcast(other_df):
        return df
    return df.join(F.broadcast(other_df.select(*on).distinct()), list(on), "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast limit.

    The estimate is based on file sizes and is very large when the size is unknown.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= BROADCAST_LIMIT_BYTES
