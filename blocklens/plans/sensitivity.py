"""Score decomposition and sensitivity analysis of the model parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, Model
from blocklens.operators import sensitivity
from blocklens.plans.layers import Layers

__all__ = [
    "score_drivers",
    "rescore_custom_weights",
    "weight_sensitivity",
    "risk_threshold_sweep",
    "reliability_cutoff_sweep",
]

# Unemployment, rent burden and uninsured rate weights for health policy analysis.
HEALTH_POLICY_WEIGHTS = (0.24, 0.24, 0.52)


def score_drivers(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Break down each block group's score by component and identify the largest contributor."""
    return sensitivity.score_breakdown(Layers(spark, source, model).fact, model.scoring)


def rescore_custom_weights(
    spark: SparkSession,
    source: str,
    *,
    custom_weights: Sequence[float] = HEALTH_POLICY_WEIGHTS,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Rescore the fact table with custom weights and show which risk labels change."""
    scoring = model.scoring.with_weights(custom_weights)
    return sensitivity.rescore(Layers(spark, source, model).fact, scoring)


def weight_sensitivity(
    spark: SparkSession,
    source: str,
    *,
    step_pct: int = 10,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Measure the sensitivity of each tier's high-risk count to the scoring weights."""
    fact_df = Layers(spark, source, model).fact
    return sensitivity.weight_sensitivity(fact_df, model.scoring, step_pct)


def risk_threshold_sweep(
    spark: SparkSession,
    source: str,
    *,
    thresholds: Sequence[int] = range(5, 101, 5),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Count high-risk block groups and households at each candidate threshold."""
    return sensitivity.risk_threshold_sweep(
        Layers(spark, source, model).fact, thresholds
    )


def reliability_cutoff_sweep(
    spark: SparkSession,
    source: str,
    *,
    cutoffs: Sequence[int] = (0, 25, 50, 100, 200, 500),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compare results across minimum household counts for the reliability filter."""
    min_cutoff_layers = Layers(
        spark, source, replace(model, min_households=min(cutoffs))
    )
    return sensitivity.reliability_cutoff_sweep(min_cutoff_layers.build_fact(), cutoffs)
