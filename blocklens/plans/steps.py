"""Individual pipeline steps, each run over the full tables.

Use these to inspect intermediate results when debugging a metric in a mart. They call the same
operators as the full pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import (
    DEFAULT_MODEL,
    GRAIN,
    TIER_AND_YEAR,
    YEAR_COL,
    Model,
    Rate,
    get_bracket_columns,
)
from blocklens.operators import checks, fact, staging
from blocklens.operators.copies import expand_copies
from blocklens.operators.measures import summarize
from blocklens.operators.summary import (
    OUTCOME_MEANS,
    SUMMARY_MEASURES,
    select_summary_measures,
)
from blocklens.plans.layers import Layers
from blocklens.sources.census import table_name

__all__ = [
    "scan_table",
    "preview",
    "tag_vintage",
    "stack_vintages",
    "filter_universe",
    "rename_cells",
    "sum_cells",
    "collapse_brackets",
    "assign_tier",
    "rate_pct",
    "unemployment_rate",
    "rent_burden",
    "uninsured_rate",
    "join_subjects",
    "attach_county",
    "attach_centroid",
    "filter_reliable",
    "join_topics",
    "composite_score",
    "risk_label",
    "row_count",
    "null_count",
    "distinct_count",
    "grouped_means",
    "grouped_totals",
    "conditional_counts",
    "conditional_share",
    "order_rows",
]


def scan_table(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Read a raw table unmodified. Defaults to the first year's income table."""
    name = table or table_name(model.income.subject, model.first_year)
    return Layers(spark, source, model).census.table(name)


def preview(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    size: int = 5,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return up to `size` rows of a raw table."""
    return checks.preview(scan_table(spark, source, table=table, model=model), size)


def tag_vintage(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Select the census columns of the latest income table and add its year as a column."""
    income_df = Layers(spark, source, model).census.topic(model.income)[model.last_year]
    return staging.tag_vintage(income_df, model.last_year, model.income.cells)


def stack_vintages(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Union the income tables for all years by column name."""
    vintages = Layers(spark, source, model).census.topic(model.income)
    return staging.stack_vintages(vintages, model.income.cells)


def filter_universe(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Filter the unioned income rows to those with at least one household."""
    unioned_df = stack_vintages(spark, source, model=model)
    return staging.filter_universe(unioned_df, model.income.universe)


def rename_cells(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Rename the employment columns from census codes to readable names."""
    return Layers(spark, source, model).topic_rows(model.labor.unfiltered)


def sum_cells(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Sum each row's 16 income brackets for reconciliation with its reported household total."""
    total_spec = replace(
        model.income.unfiltered, summed={"hh_in_brackets": get_bracket_columns()}
    )
    return Layers(spark, source, model).topic_rows(total_spec)


def collapse_brackets(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Collapse the 16 income brackets into four bands."""
    return Layers(spark, source, model).topic_rows(model.income.unfiltered)


def assign_tier(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Assign an income tier to each row based on median household income."""
    medians_df = collapse_brackets(spark, source, model=model).select(
        *GRAIN, "median_hh_income"
    )
    return staging.with_income_tier(medians_df, model.tiers)


def rate_pct(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute each income band's percentage of block group households, with exact rounding."""
    rates = [Rate(f"{band}_pct", band, "hh_total") for band in model.income.summed]
    rates_df = staging.with_rates(Layers(spark, source, model).income, *rates)
    return rates_df.select(*GRAIN, *(rate.name for rate in rates))


def unemployment_rate(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the unemployment rate for every employment row, before any joins."""
    return Layers(spark, source, model).topic_rates(model.labor.unfiltered)


def rent_burden(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the rent burden for every housing row, before any joins."""
    return Layers(spark, source, model).topic_rates(model.renters.unfiltered)


def uninsured_rate(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the uninsured rate for every insurance row, before any joins."""
    return Layers(spark, source, model).topic_rates(model.insurance.unfiltered)


def join_subjects(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Join each year's employment and housing counts on block group."""
    labor, housing = map(
        Layers(spark, source, model).census.topic, (model.labor, model.renters)
    )
    return expand_copies(staging.join_subjects(labor, housing, model))


def attach_county(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Add state and county names to the insurance rows that match the county lookup."""
    layers = Layers(spark, source, model)
    return staging.attach_county(
        layers.topic_rates(model.insurance.unfiltered), layers.counties
    )


def attach_centroid(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Add centroids to the insurance rows that match the geography table."""
    layers = Layers(spark, source, model)
    insurance_df = layers.topic_rows(model.insurance.unfiltered)
    return expand_copies(
        staging.attach_centroid(insurance_df, layers.geography, model.years)
    )


def filter_reliable(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Filter the staged income rows to those meeting the size and completeness rules for scoring."""
    return fact.filter_reliable(
        Layers(spark, source, model).income, model.min_households
    )


def join_topics(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Join the three staged topics on block group and year, without the reliability filter."""
    joined_df = fact.join_topics(*Layers(spark, source, model).staged)
    return staging.with_income_tier(expand_copies(joined_df), model.tiers)


def composite_score(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the three component rates and the composite score for each fact row."""
    return expand_copies(Layers(spark, source, model).fact).select(
        *GRAIN, *fact.OUTCOME_COLUMNS
    )


def risk_label(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the adversity score and risk label for each fact row."""
    fact_df = expand_copies(Layers(spark, source, model).fact)
    return fact_df.select(*GRAIN, "adversity_score", "risk_label")


def row_count(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count the rows in the fact table."""
    return checks.row_count(Layers(spark, source, model).fact)


def null_count(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count the staged income rows with a null median household income."""
    income_df = Layers(spark, source, model).income
    return checks.null_count(income_df, "median_hh_income", name="null_median_income")


def distinct_count(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count the distinct states in the staged health data."""
    return checks.distinct_count(Layers(spark, source, model).health, "state")


def grouped_means(
    spark: SparkSession,
    source: str,
    *,
    keys: Sequence[str] = TIER_AND_YEAR,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the summary means over the fact table, grouped by `keys`."""
    measures = select_summary_measures("avg_median_income", *OUTCOME_MEANS)
    return summarize(Layers(spark, source, model).fact, keys, measures)


def grouped_totals(
    spark: SparkSession,
    source: str,
    *,
    keys: Sequence[str] = TIER_AND_YEAR,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the summary row count and totals over the fact table, grouped by `keys`."""
    total_names = [name for name in SUMMARY_MEASURES if name.startswith("total_")]
    measures = select_summary_measures("cbg_count", *total_names)
    return summarize(Layers(spark, source, model).fact, keys, measures)


def conditional_counts(
    spark: SparkSession,
    source: str,
    *,
    keys: Sequence[str] = TIER_AND_YEAR,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Count high-risk and low-risk fact rows, grouped by `keys`."""
    measures = select_summary_measures("high_risk_cbg_count", "low_risk_cbg_count")
    return summarize(Layers(spark, source, model).fact, keys, measures)


def conditional_share(
    spark: SparkSession,
    source: str,
    *,
    keys: Sequence[str] = TIER_AND_YEAR,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the percentage of high-risk fact rows, grouped by `keys`."""
    return summarize(
        Layers(spark, source, model).fact,
        keys,
        select_summary_measures("high_risk_pct"),
    )


def order_rows(
    spark: SparkSession,
    source: str,
    *,
    keys: Sequence[str] = (YEAR_COL, "avg_adversity_score"),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Sort the summary by `keys` in ascending order."""
    return Layers(spark, source, model).summary.orderBy(*keys)
