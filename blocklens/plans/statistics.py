"""Distribution, inequality and inferential statistics for income and adversity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, DEFAULT_SEED, Model
from blocklens.operators import (
    distributions,
    income,
    inequality,
    inference,
    sampling_error,
)
from blocklens.plans.layers import Layers

__all__ = [
    "household_band_exposure",
    "income_decile_outcomes",
    "income_gini",
    "income_outcome_regression",
    "approx_outcome_quantiles",
    "bootstrap_tier_intervals",
    "score_margins",
    "significant_changes",
    "outcome_concentration",
    "small_area_rates",
]


def household_band_exposure(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count households in high-risk block groups by income band."""
    fact_df = Layers(spark, source, model).fact
    return inference.household_band_exposure(fact_df, bands=list(model.income.summed))


def income_decile_outcomes(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Aggregate outcomes by block group income decile."""
    return distributions.income_decile_outcomes(Layers(spark, source, model).fact)


def income_gini(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Estimate each block group's Gini coefficient from its income brackets."""
    return income.income_gini(Layers(spark, source, model).census.topic(model.income))


def income_outcome_regression(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Regress each outcome on block group income, per year."""
    return inference.income_outcome_regression(Layers(spark, source, model).fact)


def approx_outcome_quantiles(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute nearest-rank percentiles of each outcome by tier and year."""
    return distributions.outcome_quantiles(Layers(spark, source, model).fact)


def bootstrap_tier_intervals(
    spark: SparkSession,
    source: str,
    *,
    resamples: int = 1000,
    seed: int = DEFAULT_SEED,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for tier mean scores, to separate real gaps from noise."""
    return inference.bootstrap_tier_intervals(
        Layers(spark, source, model).fact, resamples, seed
    )


def score_margins(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute each score's margin of error and flag whether its risk label is stable within it."""
    layers = Layers(spark, source, model).open_tables(*model.fact_topics)
    margin_dfs = []
    for topic in (model.labor, model.renters, model.insurance):
        vintages = layers.census.vintages(
            topic.subject, sampling_error.cells_with_margins(topic)
        )
        margin_dfs.append(sampling_error.rate_margins(vintages, topic))
    return sampling_error.score_margins(layers.fact, margin_dfs, model.scoring)


def significant_changes(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count the score changes between the first and last year that exceed sampling error."""
    scores_df = score_margins(spark, source, model=model)
    return sampling_error.significant_changes(scores_df, *model.compared_years)


def outcome_concentration(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Measure the concentration of each outcome among residents of lower-income block groups."""
    layers = Layers(spark, source, model)
    return inequality.outcome_concentration(
        layers.fact, layers.topic_rows(model.insurance), model
    )


def small_area_rates(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Stabilize the rates of small block groups by shrinking them toward the county rate."""
    layers = Layers(spark, source, model)
    return inequality.small_area_rates(layers.labor, layers.health, model)
