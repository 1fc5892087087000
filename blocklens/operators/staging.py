"""Stage the wide, coded, per-year census tables as named columns by block group and year."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from blocklens.config import (
    DEFAULT_MODEL,
    GRAIN,
    BLOCK_GROUP_COL,
    YEAR_COL,
    Model,
    Rate,
    Tiers,
    TopicSpec,
)
from blocklens.functions.cells import collapse_brackets, rename_cells
from blocklens.functions.exact import rate_pct
from blocklens.functions.geography import COUNTY_CODE, LOOKUP_COUNTY_CODE
from blocklens.functions.scoring import assign_tier
from blocklens.functions.sql import explode_records, to_named_columns, quoted
from blocklens.operators.copies import COPIES_COL, join_counted
from blocklens.operators.joins import join_lookup
from blocklens.sources.census import Vintages

LABOR_HOUSING_COLUMNS = (
    *GRAIN,
    "pop_16_and_over",
    "labor_force",
    "unemployed",
    "unemployment_rate_pct",
    "renter_hh_total",
    "rent_burdened_30_plus",
    "rent_severely_burdened",
    "rent_burden_rate_pct",
)
HEALTH_GEO_COLUMNS = (
    *GRAIN,
    "insurance_universe",
    "uninsured_working_age",
    "uninsured_rate_pct",
    "state",
    "county",
    "latitude",
    "longitude",
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tag_vintage(df: DataFrame, year: int, cells: Sequence[str]) -> DataFrame:
    """Select the block group key and `cells`, cast to bigint, and add the year as a column."""
    cast_exprs = (f"bigint({quoted(cell)}) AS {quoted(cell)}" for cell in cells)
    return df.selectExpr(BLOCK_GROUP_COL, f"{year:d} AS {YEAR_COL}", *cast_exprs)


def stack_vintages(vintages: Vintages, cells: Sequence[str]) -> DataFrame:
    """Union `cells` across vintages, keeping duplicates. Other columns may differ by vintage."""
    return union_all(tag_vintage(df, year, cells) for year, df in vintages.items())


def filter_universe(df: DataFrame, universe_col: str) -> DataFrame:
    """Keep rows whose universe count is non-null and positive."""
    return df.filter(f"{quoted(universe_col)} > 0")


def topic_rows(vintages: Vintages, topic: TopicSpec) -> DataFrame:
    """Return a topic's counts with readable names, keeping duplicates. Supports streaming input."""
    df = stack_vintages(vintages, topic.cells)
    if topic.universe:
        df = filter_universe(df, topic.universe)
    counts = rename_cells(topic.renamed) | collapse_brackets(topic.summed)
    return df.select(*GRAIN, *to_named_columns(counts))


def with_rates(df: DataFrame, *rates: Rate) -> DataFrame:
    """Add a rounded percentage column per rate."""
    percentages = {
        rate.name: rate_pct(rate.numerator, rate.denominator) for rate in rates
    }
    return df.select("*", *to_named_columns(percentages))


def with_income_tier(df: DataFrame, tiers: Tiers) -> DataFrame:
    """Add `income_tier` based on each row's median household income."""
    return df.select(
        "*", *to_named_columns(income_tier=assign_tier("median_hh_income", tiers))
    )


def topic_rates(vintages: Vintages, topic: TopicSpec) -> DataFrame:
    """Return a topic's counts and rate, keeping duplicates."""
    return with_rates(topic_rows(vintages, topic), topic.rate)


def replicate_per_year(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Replicate each row per year, so that the table is partitioned like the subject tables."""
    return df.select("*", explode_records({YEAR_COL: year} for year in years))


def attach_centroid(
    df: DataFrame, geography_df: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Add `latitude` and `longitude`, dropping block groups missing from `geography_df`.

    Duplicates are counted in `COPIES_COL`.
    """
    return join_counted(
        df,
        replicate_per_year(
            geography_df.select(BLOCK_GROUP_COL, "latitude", "longitude"), years
        ),
    )


def attach_county(df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Add `state` and `county`, dropping block groups with no match in the county lookup."""
    lookup_df = counties_df.selectExpr(
        f"{LOOKUP_COUNTY_CODE} AS county_code", "state", "county"
    )
    keyed_df = df.selectExpr("*", f"{COUNTY_CODE} AS county_code")
    return join_lookup(
        keyed_df, lookup_df, on=["county_code"], spread_by=[BLOCK_GROUP_COL]
    ).drop("county_code")


def income_brackets(income: Vintages, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Return households per income bracket and the tier. Keeps duplicates, so needs no shuffle."""
    return with_income_tier(topic_rows(income, model.income), model.tiers)


def join_subjects(
    labor: Vintages, housing: Vintages, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Inner join employment and rent counts on block group and year.

    Duplicates are counted in `COPIES_COL`.
    """
    return join_counted(
        topic_rows(labor, model.labor), topic_rows(housing, model.renters)
    )


def labor_housing(
    labor: Vintages, housing: Vintages, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return unemployment and rent burden rates, with duplicates counted in `COPIES_COL`."""
    rates_df = with_rates(
        join_subjects(labor, housing, model), model.labor.rate, model.renters.rate
    )
    return rates_df.selectExpr(*LABOR_HOUSING_COLUMNS, COPIES_COL)


def health_geo(
    insurance: Vintages,
    counties_df: DataFrame,
    geography_df: DataFrame,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return the uninsured rate, county and centroid, with duplicates counted in `COPIES_COL`."""
    geocoded_df = attach_centroid(
        topic_rows(insurance, model.insurance), geography_df, years=insurance
    )
    rates_df = with_rates(attach_county(geocoded_df, counties_df), model.insurance.rate)
    return rates_df.selectExpr(*HEALTH_GEO_COLUMNS, COPIES_COL)
