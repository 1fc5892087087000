"""Counts, totals, means and percentages, all represented as integer partial sums.

Integer sums are exact in any order and can be merged, so rollups and incremental batches are built
from partial sums without rescanning the rows. Division and rounding happen once, as the last step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from blocklens.config import RATE_DECIMALS, Rate
from blocklens.functions.exact import divide_rounded, to_scaled_int, to_wide_decimal
from blocklens.functions.sql import Sql, to_named_columns, quoted
from blocklens.operators.copies import row_weight


@dataclass(frozen=True)
class Total:
    """The sum of an integer expression, or `if_empty` when there are no non-null values."""

    value: Sql
    if_empty: Sql = "NULL"

    def addends(self, name: str) -> dict[str, Sql]:
        return {f"{name}_sum": self.value}

    def result(self, name: str) -> Sql:
        return f"coalesce({name}_sum, {self.if_empty})"


@dataclass(frozen=True)
class Ratio:
    """The ratio of two integer sums, rounded to `places` decimals."""

    numerator: Sql
    denominator: Sql
    places: int

    def addends(self, name: str) -> dict[str, Sql]:
        return {f"{name}_sum": self.numerator, f"{name}_base": self.denominator}

    def result(self, name: str) -> Sql:
        return divide_rounded(
            to_wide_decimal(f"{name}_sum"), f"{name}_base", self.places
        )


Measures = Mapping[str, Total | Ratio]

ROW_COUNT = Total("1", if_empty="0")


def count_where(condition: Sql) -> Total:
    """Return a measure that counts the rows matching `condition`."""
    return sum_where("1", condition)


def sum_where(value: Sql, condition: Sql) -> Total:
    """Return a measure that sums `value` over the matching rows, or is 0 if none match."""
    return Total(f"if({condition}, {value}, 0)", if_empty="0")


def percent_where(condition: Sql, places: int = 1) -> Ratio:
    """Return a measure for the percentage of rows matching `condition`."""
    return Ratio(f"if({condition}, 100, 0)", "1", places)


def mean(value: Sql, places: int, weight: Sql = "1") -> Ratio:
    """Return a measure for the weighted mean of the non-null values, rounded to `places` decimals.

    The values must have at most `places` decimals.
    """
    return Ratio(
        f"{to_scaled_int(value, places)} * {weight}",
        f"if(({value}) IS NULL, 0, {10**places} * {weight})",
        places,
    )


def pooled_rate(rate: Rate) -> Ratio:
    """Return a measure for the rate of summed counts, over rows where both counts are non-null."""
    return Ratio(
        f"if({rate.denominator} IS NULL, NULL, 100 * {rate.numerator})",
        f"if({rate.numerator} IS NULL, NULL, {rate.denominator})",
        RATE_DECIMALS,
    )


def partial_sum_expressions(measures: Measures) -> dict[str, Sql]:
    """Map each partial sum column that the measures need to its per-row expression."""
    return {
        column: expr
        for name, measure in measures.items()
        for column, expr in measure.addends(name).items()
    }


def aggregate_partial_sums(
    df: DataFrame, keys: Sequence[str | Column], measures: Measures
) -> DataFrame:
    """Compute partial sums per group of a counted or plain DataFrame, including duplicate rows."""
    weight = row_weight(df)
    sum_exprs = {
        name: f"sum(({expr}) * {weight})"
        for name, expr in partial_sum_expressions(measures).items()
    }
    return df.groupBy(*keys).agg(*to_named_columns(sum_exprs))


def merge_partial_sums(measures: Measures) -> list[Column]:
    """Return aggregate expressions that roll partial sums up to a coarser grain."""
    return to_named_columns(
        {column: f"sum({column})" for column in partial_sum_expressions(measures)}
    )


def final_measure_columns(measures: Measures) -> list[Column]:
    """Return columns that compute each measure's final value from its partial sums."""
    return to_named_columns(
        {name: measure.result(name) for name, measure in measures.items()}
    )


def finalize_measures(partial_sums_df: DataFrame, measures: Measures) -> DataFrame:
    """Replace the partial sum columns with the measures' final values."""
    partial_sum_exprs = partial_sum_expressions(measures)
    return partial_sums_df.select(
        *(quoted(c) for c in partial_sums_df.columns if c not in partial_sum_exprs),
        *final_measure_columns(measures),
    )


def summarize(
    df: DataFrame, keys: Sequence[str | Column], measures: Measures
) -> DataFrame:
    """Aggregate to one row per group, with the key columns followed by the measures."""
    return finalize_measures(aggregate_partial_sums(df, keys, measures), measures)
