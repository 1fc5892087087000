"""Jobs that compare the same block groups between the model's first and last year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, Model
from blocklens.operators import change
from blocklens.plans.layers import Layers

__all__ = [
    "block_group_change",
    "tier_transitions",
    "high_risk_growth_breakdown",
    "tier_shock_effects",
]


def block_group_change(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the change in each block group's income, rates, score and risk label."""
    fact = Layers(spark, source, model).fact
    return change.block_group_change(fact, *model.compared_years)


def tier_transitions(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Count block group transitions between income tiers, with the change in their scores."""
    fact = Layers(spark, source, model).fact
    return change.tier_transitions(fact, *model.compared_years, model.tiers)


def high_risk_growth_breakdown(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Decompose the growth in high-risk block groups into label changes and coverage changes."""
    fact = Layers(spark, source, model).fact
    return change.high_risk_growth_breakdown(fact, *model.compared_years)


def tier_shock_effects(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Estimate each tier's difference-in-differences vs. the richest tier, with standard errors."""
    fact = Layers(spark, source, model).fact
    return change.tier_shock_effects(fact, *model.compared_years, model.tiers)
