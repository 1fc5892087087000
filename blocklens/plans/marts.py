"""Layer 3: the fact table and the marts aggregated from it. Each write is a full overwrite."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, Model
from blocklens.operators import checks, summary
from blocklens.plans.layers import CountedDataset, Layers, log_report
from blocklens.sources.warehouse import Warehouse

__all__ = [
    "scored_fact",
    "national_summary",
    "labor_by_tier",
    "housing_by_tier",
    "health_by_tier",
    "pooled_tier_rates",
]

log = logging.getLogger(__name__)


def scored_fact(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Build and write the fact table of scores and risk labels by reliable block group and year."""
    return store_checked_fact(
        Layers(spark, source, model), Warehouse.open(spark, target)
    ).rows


def store_checked_fact(layers: Layers, warehouse: Warehouse) -> CountedDataset:
    """Overwrite the warehouse's fact table and log its row counts by risk label and year."""
    stored_df = layers.store_fact(warehouse)
    risk_counts = log_report(
        "scored_fact by risk label and year", checks.risk_split(stored_df)
    )
    fact = CountedDataset(stored_df, sum(row.cbg_count for row in risk_counts))
    log.info("scored_fact has %d rows", fact.row_count)
    return fact


def national_summary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Aggregate the stored fact table to fourteen measures per income tier and year, and write them."""
    warehouse = Warehouse.open(spark, target)
    layers = Layers(spark, source, model)
    summary_df = store_summary(layers.stored_fact(warehouse), warehouse)
    return summary.sort_by_year_and_tier(layers.in_years(summary_df))


def store_summary(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate `fact`, overwrite the warehouse's summary, and return the stored rows."""
    return warehouse.summary.replace(summary.national_summary(fact))


def labor_by_tier(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Write the labor mart: unemployment by income tier and year."""
    return _store_topic_summary(
        "labor", Layers(spark, source, model), Warehouse.open(spark, target)
    )


def housing_by_tier(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Write the housing mart: rent burden by income tier and year."""
    return _store_topic_summary(
        "housing", Layers(spark, source, model), Warehouse.open(spark, target)
    )


def health_by_tier(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Write the health mart: uninsured rates by income tier and year."""
    return _store_topic_summary(
        "health", Layers(spark, source, model), Warehouse.open(spark, target)
    )


def _store_topic_summary(topic: str, layers: Layers, warehouse: Warehouse) -> DataFrame:
    return warehouse.mart(f"{topic}_by_tier").replace(
        summary.topic_by_tier(layers.fact, topic)
    )


def pooled_tier_rates(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute each tier's pooled person or household rates, to compare with block group means."""
    layers = Layers(spark, source, model).open_tables(*model.topics)
    rates = {
        "unemployment_pct": model.labor.rate,
        "rent_burden_pct": model.renters.rate,
        "uninsured_pct": model.insurance.rate,
        "poverty_pct": model.poverty.rate,
        "owner_burden_pct": model.owners.rate,
    }
    topic_dfs = [
        layers.topic_rows(topic)
        for topic in (model.insurance, model.poverty, model.owners)
    ]
    return summary.pooled_tier_rates(layers.fact, topic_dfs, rates)
