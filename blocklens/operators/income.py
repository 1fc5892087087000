"""Income distribution metrics from the sixteen income brackets. Input rows are deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blocklens.config import (
    GRAIN,
    INCOME,
    INCOME_BRACKETS,
    BLOCK_GROUP_COL,
    YEAR_COL,
    IncomeBracket,
    get_bracket_columns,
)
from blocklens.functions.cells import find_estimate_columns
from blocklens.functions.exact import divide_rounded, to_wide_decimal
from blocklens.functions.geography import COUNTY_CODE
from blocklens.functions.sql import (
    Sql,
    explode_records,
    literal,
    to_named_columns,
    quoted,
)
from blocklens.operators.copies import deduplicate_by_key
from blocklens.operators.joins import join_lookup
from blocklens.operators.staging import filter_universe, stack_vintages, union_all
from blocklens.sources.census import Vintages
from blocklens.sources.scratch import materialize

# Assumed income for households in the open-ended top bracket.
TOP_BRACKET_INCOME = 250_000


def unpivot_estimates(vintages: Vintages) -> DataFrame:
    """Unpivot a subject's wide tables to one row per non-null estimate and its margin of error."""

    def unpivot(year: int, wide_df: DataFrame) -> DataFrame:
        cell_records = explode_records(
            {
                "series_prefix": literal(cell.series),
                "cell_no": cell.cell_no,
                "estimate": f"bigint({quoted(cell.column)})",
                "margin": f"bigint({quoted(cell.margin_column) if cell.margin_column else 'NULL'})",
            }
            for cell in find_estimate_columns(wide_df.columns)
        )
        return deduplicate_by_key(wide_df, [BLOCK_GROUP_COL]).select(
            BLOCK_GROUP_COL, *to_named_columns({YEAR_COL: str(year)}), cell_records
        )

    long_df = union_all(unpivot(year, wide_df) for year, wide_df in vintages.items())
    return long_df.filter("estimate IS NOT NULL")


def bracket_counts(income_vintages: Vintages) -> DataFrame:
    """Return bracket counts for rows with households, replacing null and negative counts with 0."""
    stacked_df = stack_vintages(
        income_vintages, [INCOME.universe, *get_bracket_columns()]
    )
    count_cols = to_named_columns(
        {column: f"greatest({column}, 0)" for column in get_bracket_columns()}
    )
    return filter_universe(stacked_df, INCOME.universe).select(*GRAIN, *count_cols)


def county_median_income(income_vintages: Vintages) -> DataFrame:
    """Interpolate each county's median household income from its pooled bracket counts."""
    county_counts_df = (
        deduplicate_by_key(bracket_counts(income_vintages))
        .groupBy(*to_named_columns(county_code=COUNTY_CODE), YEAR_COL)
        .agg(
            *to_named_columns(
                {column: f"sum({column})" for column in get_bracket_columns()}
            )
        )
    )
    bracket_records = explode_records(
        {
            "median_bracket": bracket.cell_no,
            "start": bracket.start,
            "width": (bracket.end or bracket.start) - bracket.start,
            "below": _households_below(bracket.start),
            "inside": bracket.cell,
        }
        for bracket in INCOME_BRACKETS
    )
    median_offset = divide_rounded(
        f"width * {to_wide_decimal('households - 2 * below')}", "2 * inside", places=0
    )
    return (
        county_counts_df.select(
            "county_code",
            YEAR_COL,
            *to_named_columns(households=_households_below()),
            bracket_records,
        )
        .filter("2 * below < households AND households <= 2 * (below + inside)")
        .select(
            "*", *to_named_columns(median_income=f"start + bigint({median_offset})")
        )
        .drop("start", "width", "below", "inside")
    )


def income_gini(income_vintages: Vintages) -> DataFrame:
    """Compute each block group's Gini coefficient, using bracket midpoints as household incomes.

    The gap between adjacent midpoints contributes to the income difference of exactly those pairs
    with one household on each side of it, so the pairs never need to be enumerated.
    """
    difference_terms = []
    for lower, upper in zip(INCOME_BRACKETS, INCOME_BRACKETS[1:]):
        count_below = _households_below(upper.start)
        midpoint_gap = _midpoint(upper) - _midpoint(lower)
        difference_terms.append(
            f"{midpoint_gap}D * {count_below} * (households - {count_below})"
        )
    total_income = " + ".join(f"{_midpoint(b)}D * {b.cell}" for b in INCOME_BRACKETS)
    gini = f"try_divide({' + '.join(difference_terms)}, households * ({total_income}))"
    return deduplicate_by_key(
        bracket_counts(income_vintages)
        .select("*", *to_named_columns(households=_households_below()))
        .select(*GRAIN, "households", *to_named_columns(gini=gini))
    )


def county_income_segregation(income_df: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Compute county segregation indexes for the first (lowest) income band against all others.

    `dissimilarity` is the share of low-income households that would have to move for every block
    group to match the county's mix (Duncan and Duncan, 1955). `isolation` is the low-income share
    of the average low-income household's block group. Negative band counts are treated as 0.
    """
    lowest_band, *other_bands = (f"greatest({band}, 0)" for band in bands)
    counts_df = income_df.select(
        *GRAIN, *to_named_columns(poor=lowest_band, other=" + ".join(other_bands))
    )
    block_groups_df = materialize(
        deduplicate_by_key(counts_df).select(
            "*", *to_named_columns(county_code=COUNTY_CODE)
        )
    )
    county_keys = ["county_code", YEAR_COL]
    total_aggs = to_named_columns(
        low_income_households="sum(poor)", other_households="sum(other)"
    )
    county_totals_df = materialize(
        block_groups_df.groupBy(*county_keys).agg(*total_aggs)
    )

    low_income_share = "try_divide(poor, low_income_households)"
    index_aggs = to_named_columns(
        cbg_count="count(*)",
        dissimilarity=f"sum(abs({low_income_share} - try_divide(other, other_households))) / 2",
        isolation=f"sum({low_income_share} * try_divide(poor, poor + other))",
    )
    joined_df = join_lookup(
        block_groups_df, county_totals_df, county_keys, spread_by=[BLOCK_GROUP_COL]
    )
    return joined_df.groupBy(*county_totals_df.columns).agg(*index_aggs)


def _households_below(income_limit: float = float("inf")) -> Sql:
    return f"({' + '.join(get_bracket_columns(0, income_limit)) or '0L'})"


def _midpoint(bracket: IncomeBracket) -> float:
    return (
        TOP_BRACKET_INCOME if bracket.end is None else (bracket.start + bracket.end) / 2
    )
