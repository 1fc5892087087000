"""Reporting jobs that produce the headline findings and chart tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, Model
from blocklens.operators import reporting
from blocklens.operators.summary import OUTCOME_MEANS
from blocklens.plans.layers import Layers
from blocklens.plans.marts import store_summary
from blocklens.session import in_parallel
from blocklens.sources.tables import Table
from blocklens.sources.warehouse import Warehouse

__all__ = [
    "findings_report",
    "summary_display",
    "baseline_table",
    "pivot_vintages",
    "outcomes_long",
    "vintage_change",
    "tier_disparity",
    "compare_measures",
    "coverage_summary",
]


def findings_report(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Write the report's chart tables to `reports` and return its headline findings."""
    warehouse = Warehouse.open(spark, target)
    layers = Layers(spark, source, model)
    fact = layers.stored_fact(warehouse)
    summary = layers.stored_summary
    if summary is None:
        summary = layers.in_years(store_summary(fact, warehouse))
    tables = {
        "pivot_vintages": reporting.pivot_vintages(summary, model.years),
        "outcomes_long": reporting.outcomes_long(summary, model.last_year),
        "baseline_table": reporting.baseline_table(summary, model.first_year),
    }
    in_parallel(
        spark,
        lambda name: Table(warehouse.reports / name).replace(tables[name]),
        tables,
    )
    return reporting.headline_findings(summary, layers.in_years(fact), model)


def summary_display(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Format the summary with short column names and income in dollars, lowest tier first."""
    return reporting.summary_display(Layers(spark, source, model).summary)


def baseline_table(
    spark: SparkSession,
    source: str,
    *,
    year: int | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Format one year's tier summary for publication. Defaults to the first year."""
    year = year or model.first_year
    return reporting.baseline_table(
        Layers(spark, source, model.for_years(year)).summary, year
    )


def pivot_vintages(
    spark: SparkSession,
    source: str,
    *,
    measures: Sequence[str] = reporting.CHARTED_MEASURES,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Pivot the summary to one row per tier and one column per measure and year."""
    return reporting.pivot_vintages(
        Layers(spark, source, model).summary, model.years, measures
    )


def outcomes_long(
    spark: SparkSession,
    source: str,
    *,
    year: int | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Unpivot one year's tier outcomes to long format for bar charts. Defaults to the last year."""
    year = year or model.last_year
    return reporting.outcomes_long(
        Layers(spark, source, model.for_years(year)).summary, year
    )


def vintage_change(
    spark: SparkSession,
    source: str,
    *,
    measures: Sequence[str] = reporting.TRACKED_MEASURES,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the year-over-year change in each summary measure, per tier and nationally."""
    return reporting.vintage_change(Layers(spark, source, model).summary, measures)


def tier_disparity(
    spark: SparkSession,
    source: str,
    *,
    measures: Sequence[str] = OUTCOME_MEANS,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compare the lowest and highest income tiers on each outcome, per year."""
    return reporting.tier_disparity(
        Layers(spark, source, model).summary, model.tiers, measures
    )


def compare_measures(
    spark: SparkSession,
    source: str,
    *,
    measures: Sequence[str] = reporting.COMPARED_MEASURES,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compare the selected summary measures between years and against the highest income tier."""
    summary = Layers(spark, source, model.for_years(*model.compared_years)).summary
    return reporting.compare_measures(summary, measures, model)


def coverage_summary(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Summarize fact table coverage: rows, states, years and the overall high-risk share."""
    return reporting.coverage_summary(Layers(spark, source, model).fact)
