"""Geographic analysis of adversity: drill-downs, rankings and maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, Model
from blocklens.operators import distributions, income, places
from blocklens.plans.layers import Layers

__all__ = [
    "geography_rollup",
    "state_tier_disparity",
    "tract_scores",
    "top_block_groups_by_county",
    "block_group_standing",
    "map_grid_summary",
    "urban_area_outcomes",
    "county_median_income",
    "county_income_segregation",
    "high_risk_regions",
    "spatial_autocorrelation",
]


def geography_rollup(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Roll up the summary measures at the national, state and county levels."""
    return places.geography_rollup(Layers(spark, source, model).fact)


def state_tier_disparity(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Rank states by the adversity gap between their lowest and highest income tiers."""
    return places.state_tier_disparity(Layers(spark, source, model).fact, model.tiers)


def tract_scores(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Score census tracts from pooled counts, so that small block groups are included."""
    return places.tract_scores(*Layers(spark, source, model).staged, model)


def top_block_groups_by_county(
    spark: SparkSession, source: str, *, size: int = 10, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the top `size` block groups by adversity for each county and year."""
    return places.top_block_groups_by_county(Layers(spark, source, model).fact, size)


def block_group_standing(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compare each block group with the nation, its income tier and its county."""
    return distributions.block_group_standing(Layers(spark, source, model).fact)


def map_grid_summary(
    spark: SparkSession,
    source: str,
    *,
    cells_per_degree: Sequence[int] = (1, 4, 16),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Aggregate the fact table onto map grids at several zoom levels."""
    return places.map_grid_summary(Layers(spark, source, model).fact, cells_per_degree)


def urban_area_outcomes(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compare outcomes between urban and rural areas."""
    layers = Layers(spark, source, model)
    return places.urban_area_outcomes(layers.fact, layers.geography, model.years)


def county_median_income(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Estimate each county's median income from pooled brackets, since medians are not additive."""
    return income.county_median_income(
        Layers(spark, source, model).census.topic(model.income)
    )


def county_income_segregation(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Measure the residential segregation of low-income households in each county."""
    income_df = Layers(spark, source, model).income
    return income.county_income_segregation(income_df, bands=list(model.income.summed))


def high_risk_regions(
    spark: SparkSession,
    source: str,
    *,
    link_km: float = 10.0,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Cluster nearby high-risk block groups into connected regions."""
    return places.high_risk_regions(Layers(spark, source, model).fact, link_km)


def spatial_autocorrelation(
    spark: SparkSession,
    source: str,
    *,
    neighbors: int = 8,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compare each score with its nearest neighbors' to find hot spots and spatial outliers."""
    return places.spatial_autocorrelation(Layers(spark, source, model).fact, neighbors)
