"""Represent duplicate rows as a single row with a count.

A load can duplicate a block group's row any number of times, and joins multiply the duplicates. To
avoid shuffling them, the model aggregates them map-side into *counted* form: one row per key, with
a `copies` column. Joins multiply the counts, aggregations use them as weights, and rows are expanded
only where the output requires it. This prevents a skewed key from overloading a task.

This relies on the source's guarantee that rows with the same key are identical in every column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Observation

from blocklens.config import GRAIN
from blocklens.functions.sql import Sql, to_named_columns, quoted

COPIES_COL = "copies"
COPIES_PER_CHUNK = 10_000


def row_weight(rows: DataFrame) -> Sql:
    """Return an expression for each row's weight: `copies` in counted form, otherwise 1."""
    return COPIES_COL if COPIES_COL in rows.columns else "1L"


def collapse_duplicates(rows: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Convert `rows` to counted form. Input that is already counted is returned unchanged."""
    if COPIES_COL in rows.columns:
        return rows
    # Aggregating strings would force a sort. They are equal across duplicates, so group by them.
    keys = [
        *keys,
        *(
            name
            for name, dtype in rows.dtypes
            if dtype == "string" and name not in keys
        ),
    ]
    value_aggs = {
        column: f"max({quoted(column)})"
        for column in rows.columns
        if column not in keys
    }
    counted = rows.groupBy(*map(quoted, keys)).agg(
        *to_named_columns(value_aggs, copies="count(*)")
    )
    return counted.select(*map(quoted, rows.columns), COPIES_COL)


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Return one row per key from a counted or uncounted DataFrame."""
    return collapse_duplicates(rows, keys).drop(COPIES_COL)


def join_counted(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on block group and year in counted form, multiplying the duplicate counts.

    Collapsing duplicates leaves each side partitioned by the join key, so chained joins shuffle each
    table only once. Both sides grow with the data, so neither is broadcast.
    """
    left, right = collapse_duplicates(left), collapse_duplicates(right)
    columns = dict.fromkeys(
        name for name in left.columns + right.columns if name != COPIES_COL
    )
    joined = left.alias("l").join(right.alias("r").hint("merge"), list(GRAIN))
    return joined.selectExpr(
        *map(quoted, columns), f"l.{COPIES_COL} * r.{COPIES_COL} AS {COPIES_COL}"
    )


def extend_counted(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Left join the columns unique to `other` onto `rows`, returning counted form.

    Unmatched rows get nulls. `other` is deduplicated first, so the join does not fan out.
    """
    extra_cols = [
        quoted(column)
        for column in other.columns
        if column not in (*rows.columns, COPIES_COL)
    ]
    deduplicated = deduplicate_by_key(other.select(*GRAIN, *extra_cols))
    return collapse_duplicates(rows).join(
        deduplicated.hint("merge"), list(GRAIN), "left"
    )


def expand_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times. Uncounted input is returned unchanged."""
    return (
        explode_with_copy_number(rows).drop("copy_no")
        if COPIES_COL in rows.columns
        else rows
    )


def expand_in_parts(rows: DataFrame) -> Iterator[DataFrame]:
    """Expand a counted DataFrame in parts. The caller must write each before requesting the next.

    The first part has up to `COPIES_PER_CHUNK` copies of each row and needs no shuffle. If a higher
    count is observed while writing it, a second part distributes the rest across the cluster.
    """
    observation = Observation()
    first_chunk = (
        f"explode(sequence(1L, least({COPIES_COL}, {COPIES_PER_CHUNK}L))) AS copy_no"
    )
    observed_df = rows.observe(
        observation, *to_named_columns(most=f"max({COPIES_COL})")
    )
    yield observed_df.selectExpr("*", first_chunk).drop(COPIES_COL, "copy_no")
    if (observation.get.get("most") or 0) > COPIES_PER_CHUNK:
        remaining_df = rows.withColumn(COPIES_COL, rows[COPIES_COL] - COPIES_PER_CHUNK)
        yield expand_copies(remaining_df.filter(f"{COPIES_COL} > 0"))


def explode_with_copy_number(rows: DataFrame) -> DataFrame:
    """Repeat each row of a counted DataFrame `copies` times, adding a 1-based `copy_no`.

    To avoid skew, each row's copies are split into chunks and repartitioned before being exploded.
    """
    chunk_starts = f"sequence(1L, {COPIES_COL}, {COPIES_PER_CHUNK}L)"
    copy_numbers = f"sequence(chunk_start, least({COPIES_COL}, chunk_start + {COPIES_PER_CHUNK - 1}))"
    return (
        rows.selectExpr("*", f"explode({chunk_starts}) AS chunk_start")
        .repartition(*GRAIN, "chunk_start")
        .selectExpr("*", f"explode({copy_numbers}) AS copy_no")
        .drop(COPIES_COL, "chunk_start")
    )
