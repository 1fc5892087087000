"""Read-only data quality checks, profiles and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, BLOCK_GROUP_COL, Model
from blocklens.functions.cells import SERIES_LENGTH
from blocklens.operators import audits, checks, profiling
from blocklens.operators.joins import prefilter_for_join
from blocklens.plans.layers import Layers
from blocklens.sources.census import SUBJECTS, table_name
from blocklens.sources.scratch import materialize

__all__ = [
    "qa_checks",
    "tier_distribution",
    "risk_split",
    "labor_housing_means",
    "uninsured_mean",
    "fact_preview",
    "load_audit",
    "vintage_row_counts",
    "column_profile",
    "series_profile",
    "required_cells_check",
    "vintage_cell_drift",
    "approx_area_counts",
    "dropped_rows_audit",
    "duplicate_key_audit",
    "unmatched_counties",
    "vintage_overlap",
]

# The census documents this cell for the Gini index, but not every release includes it.
GINI_CELL = "b19083e1"


def qa_checks(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Run the sanity checks for all layers and report which ones pass."""
    layers = Layers(spark, source, model).open_tables(*model.fact_topics)
    return checks.qa_checks(
        layers.income, layers.health, layers.fact, layers.summary, model
    )


def tier_distribution(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count block groups per income tier and year, before any join or reliability filter."""
    return checks.tier_distribution(Layers(spark, source, model).income)


def risk_split(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count high-risk and low-risk block groups per year."""
    return checks.risk_split(Layers(spark, source, model).fact)


def labor_housing_means(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the mean unemployment and rent-burden rates per year in the staged data."""
    return checks.labor_housing_means(Layers(spark, source, model).labor)


def uninsured_mean(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the mean uninsured rate per year in the staged data."""
    return checks.uninsured_mean(Layers(spark, source, model).health)


def fact_preview(
    spark: SparkSession, source: str, *, size: int = 5, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return a few fact table rows to spot-check that the columns are populated."""
    return checks.preview(Layers(spark, source, model).fact, size)


def load_audit(
    spark: SparkSession,
    source: str,
    *,
    patterns: Sequence[str] = ("%", "%CBG_FIPS%"),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Count the rows of tables whose names match the case-insensitive `LIKE` patterns."""
    census = Layers(spark, source, model).census
    return profiling.load_audit(census.tables(census.all_names()), patterns)


def vintage_row_counts(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count the rows of each year's raw income table."""
    census = Layers(spark, source, model).census
    return profiling.vintage_row_counts(census.vintages(model.income.subject))


def column_profile(
    spark: SparkSession, source: str, *, like: str = "%", model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Profile each subject table column's completeness and flag the columns used in rates."""
    census = Layers(spark, source, model).census
    rate_cells = (
        cell for topic in model.fact_topics if topic.rate for cell in topic.cells
    )
    rate_series = sorted({cell[:SERIES_LENGTH] for cell in rate_cells})
    return profiling.column_profile(
        census.tables(census.subject_names()), rate_series, like
    )


def series_profile(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Profile the completeness of each series in the subject tables."""
    census = Layers(spark, source, model).census
    return profiling.series_profile(census.tables(census.subject_names()))


def required_cells_check(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Check whether each documented cell exists in each year's table, and report its range."""
    cells_by_subject = {model.income.subject: {GINI_CELL}}
    for topic in model.topics:
        cells_by_subject.setdefault(topic.subject, set()).update(topic.cells)
    required_cells = {
        table_name(subject, year): sorted(cells)
        for subject, cells in cells_by_subject.items()
        for year in model.years
    }
    tables = Layers(spark, source, model).census.tables(list(required_cells))
    return profiling.required_cells_check(tables, required_cells)


def vintage_cell_drift(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compare every estimate column between the first and last year to detect shifted cells."""
    subjects = Layers(spark, source, model).census.subjects(SUBJECTS)
    return profiling.vintage_cell_drift(subjects, *model.compared_years)


def approx_area_counts(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Estimate the distinct block groups, tracts and counties of each raw table in one scan."""
    census = Layers(spark, source, model).census
    return profiling.approx_area_counts(census.tables(census.keyed_names()))


def dropped_rows_audit(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Identify the filter or join that dropped each income row missing from the fact table."""
    layers = Layers(spark, source, model).open_tables(*model.fact_topics)
    subjects = {
        topic.subject: layers.census.topic(topic) for topic in model.fact_topics
    }
    return audits.dropped_rows_audit(subjects, layers.counties, layers.geography, model)


def duplicate_key_audit(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Find duplicate block group keys and measure the join fan-out they cause in the fact table."""
    census = Layers(spark, source, model).census
    year_by_table = {
        table_name(subject, year): year for subject in SUBJECTS for year in model.years
    }
    duplicates_df = materialize(
        audits.find_duplicate_keys(census.tables(census.keyed_names()), year_by_table)
    )
    # Duplicate keys are usually few, in which case the fact table is built for only those keys.
    affected_layers = Layers(
        spark,
        source,
        model,
        lambda df: prefilter_for_join(df, duplicates_df, [BLOCK_GROUP_COL]),
    )
    return audits.duplicate_key_audit(duplicates_df, affected_layers.fact)


def unmatched_counties(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """List county codes missing from the lookup table, with the rows and population dropped."""
    layers = Layers(spark, source, model)
    return audits.unmatched_counties(
        layers.topic_rows(model.insurance), layers.counties
    )


def vintage_overlap(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count, per state, block groups common to the first and last year, and unmapped ones."""
    layers = Layers(spark, source, model)
    income = layers.census.vintages(model.income.subject)
    return audits.vintage_overlap(income, layers.geography, *model.compared_years)
