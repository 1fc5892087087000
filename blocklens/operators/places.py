"""Fact table aggregations by state, county, tract, urban area, map grid and connected region.

Geographic keys may be heavily skewed, so rows are reduced to partial sums on the map side and
coarser levels are rolled up from the sums of finer ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blocklens.config import (
    ALL_TIERS,
    DEFAULT_MODEL,
    GRAIN,
    BLOCK_GROUP_COL,
    SCORE_DECIMALS,
    TIER_AND_YEAR,
    YEAR_COL,
    Model,
    Tiers,
)
from blocklens.functions.exact import exact_ratio, to_scaled_int, to_wide_decimal
from blocklens.functions.geography import (
    COUNTY_CODE,
    EARTH_RADIUS_KM,
    HAS_VALID_COORDINATES,
    STATE_CODE,
    TRACT_CODE,
    to_cartesian,
)
from blocklens.functions.scoring import IS_HIGH_RISK, in_tier
from blocklens.functions.sql import explode_records, literal, to_named_columns
from blocklens.operators.copies import deduplicate_by_key, extend_counted
from blocklens.operators.fact import join_topics, with_score
from blocklens.operators.joins import join_lookup
from blocklens.operators.measures import (
    ROW_COUNT,
    Total,
    count_where,
    finalize_measures,
    mean,
    merge_partial_sums,
    aggregate_partial_sums,
    pooled_rate,
    summarize,
)
from blocklens.operators.neighbors import nearest_neighbors
from blocklens.operators.proximity import cluster_by_distance
from blocklens.operators.staging import replicate_per_year
from blocklens.operators.summary import (
    OUTCOME_MEANS,
    SUMMARY_MEASURES,
    select_summary_measures,
)
from blocklens.sources.scratch import materialize

_SIZE_AND_RISK_COLUMNS = ("cbg_count", "total_households", "high_risk_cbg_count")


def geography_rollup(fact_df: DataFrame) -> DataFrame:
    """Roll up the summary measures to nation, state and county level, by tier and overall."""
    area_code_by_level = {
        "nation": "'all'",
        "state": "state_code",
        "county": "county_code",
    }
    grouping_records = explode_records(
        {"geo_level": literal(level), "area_code": code, "tier": tier}
        for level, code in area_code_by_level.items()
        for tier in ("income_tier", literal(ALL_TIERS))
    )
    area_code_cols = to_named_columns(state_code=STATE_CODE, county_code=COUNTY_CODE)
    partial_sums_df = (
        aggregate_partial_sums(
            fact_df, [*area_code_cols, *TIER_AND_YEAR], SUMMARY_MEASURES
        )
        .select("*", grouping_records)
        .groupBy(
            "geo_level", "area_code", *to_named_columns(income_tier="tier"), YEAR_COL
        )
        .agg(*merge_partial_sums(SUMMARY_MEASURES))
    )
    return finalize_measures(partial_sums_df, SUMMARY_MEASURES)


def state_tier_disparity(
    fact_df: DataFrame, tiers: Tiers = DEFAULT_MODEL.tiers
) -> DataFrame:
    """Rank states per year by the ratio of the poorest tier's mean score to the richest tier's."""
    is_poorest = in_tier(tiers.poorest)
    is_richest = in_tier(tiers.richest)
    measures = {
        "tier1_count": count_where(is_poorest),
        "tier4_count": count_where(is_richest),
        "tier1_score": mean(f"if({is_poorest}, adversity_score, NULL)", SCORE_DECIMALS),
        "tier4_score": mean(f"if({is_richest}, adversity_score, NULL)", SCORE_DECIMALS),
    }
    rank_expr = f"rank() OVER (PARTITION BY {YEAR_COL} ORDER BY ratio DESC NULLS LAST)"
    return (
        summarize(fact_df.filter("state IS NOT NULL"), ["state", YEAR_COL], measures)
        .select("*", *to_named_columns(ratio=exact_ratio("tier1_score", "tier4_score")))
        .select(
            "*",
            *to_named_columns(disparity_rank=f"if(ratio IS NULL, NULL, {rank_expr})"),
        )
    )


def tract_scores(
    income_df: DataFrame,
    labor_df: DataFrame,
    health_df: DataFrame,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Score tracts from pooled counts, including block groups too small for the fact table."""
    rates = (model.labor.rate, model.renters.rate, model.insurance.rate)
    measures = {"cbg_count": ROW_COUNT, "hh_total": Total("hh_total")}
    measures |= {rate.name: pooled_rate(rate) for rate in rates}
    block_groups_df = deduplicate_by_key(join_topics(income_df, labor_df, health_df))
    tracts_df = summarize(
        block_groups_df, [*to_named_columns(tract_code=TRACT_CODE), YEAR_COL], measures
    )
    return with_score(
        tracts_df.filter(f"hh_total > {model.min_households}"), model.scoring
    )


def top_block_groups_by_county(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-scoring block groups per county and year, breaking ties by key.

    Spark also applies the `row_number` limit before the shuffle, so each task emits at most `top_n`
    rows per county and year.
    """
    window_spec = f"PARTITION BY county_code, {YEAR_COL} ORDER BY adversity_score DESC, {BLOCK_GROUP_COL}"
    detail_cols = (
        BLOCK_GROUP_COL,
        "state",
        "county",
        "income_tier",
        "hh_total",
        "adversity_score",
        "risk_label",
    )
    return (
        deduplicate_by_key(fact_df)
        .select("*", *to_named_columns(county_code=COUNTY_CODE))
        .select(
            "county_code",
            YEAR_COL,
            *to_named_columns(county_rank=f"row_number() OVER ({window_spec})"),
            *detail_cols,
        )
        .filter(f"county_rank <= {top_n:d}")
    )


def map_grid_summary(fact_df: DataFrame, cells_per_degree: Sequence[int]) -> DataFrame:
    """Aggregate rows with valid coordinates by year and grid cell, with one grid per zoom level."""
    measures = select_summary_measures(*_SIZE_AND_RISK_COLUMNS, "avg_adversity_score")
    zoom_levels = sorted(set(cells_per_degree))
    cell_exprs = {
        f"lat_{zoom}": f"int(floor(latitude * {zoom}))" for zoom in zoom_levels
    }
    cell_exprs |= {
        f"lon_{zoom}": f"int(floor(longitude * {zoom}))" for zoom in zoom_levels
    }
    zoom_records = explode_records(
        {"cells_per_degree": zoom, "lat_cell": f"lat_{zoom}", "lon_cell": f"lon_{zoom}"}
        for zoom in zoom_levels
    )
    partial_sums_df = (
        aggregate_partial_sums(
            fact_df.filter(HAS_VALID_COORDINATES),
            [*to_named_columns(cell_exprs), YEAR_COL],
            measures,
        )
        .select("*", zoom_records)
        .groupBy("cells_per_degree", "lat_cell", "lon_cell", YEAR_COL)
        .agg(*merge_partial_sums(measures))
    )
    return finalize_measures(partial_sums_df, measures)


def urban_area_outcomes(
    fact_df: DataFrame, geography_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Summarize size and outcomes by urban area and year, grouping all other rows as `rural`."""
    measures = select_summary_measures(*_SIZE_AND_RISK_COLUMNS, *OUTCOME_MEANS)
    urban_df = geography_df.select(BLOCK_GROUP_COL, "urban_area").filter(
        "urban_area IS NOT NULL"
    )
    enriched_df = extend_counted(fact_df, replicate_per_year(urban_df, years))
    return summarize(
        enriched_df,
        [*to_named_columns(urban_area="nvl(urban_area, 'rural')"), YEAR_COL],
        measures,
    )


def high_risk_regions(fact_df: DataFrame, link_km: float = 10.0) -> DataFrame:
    """Assign each high-risk block group to a region.

    A region is a connected component of one year's high-risk block groups, where two are linked if
    they are within `link_km` of each other.
    """
    high_risk_df = deduplicate_by_key(fact_df).filter(
        f"{IS_HIGH_RISK} AND {HAS_VALID_COORDINATES}"
    )
    points_df = high_risk_df.select(*GRAIN, "hh_total", "latitude", "longitude")
    clustered_df = cluster_by_distance(points_df, layer=YEAR_COL, limit_km=link_km)
    region_aggs = to_named_columns(
        region_id=f"min({BLOCK_GROUP_COL})",
        region_size="count(*)",
        region_households="sum(hh_total)",
    )
    regions_df = materialize(clustered_df.groupBy("cluster").agg(*region_aggs))
    joined_df = join_lookup(
        clustered_df.select(*GRAIN, "cluster"),
        regions_df,
        ["cluster"],
        [BLOCK_GROUP_COL],
    )
    return joined_df.drop("cluster")


def spatial_autocorrelation(fact_df: DataFrame, num_neighbors: int = 8) -> DataFrame:
    """Compute local Moran's I (Anselin, 1995) of each score against its nearest same-year neighbors.

    Neighbors are found by 3D chord distance, which gives the same order as great-circle distance.
    """
    id_expr = f"struct({BLOCK_GROUP_COL}, {to_scaled_int('adversity_score', SCORE_DECIMALS)} AS units)"
    point_cols = to_named_columns(
        to_cartesian(EARTH_RADIUS_KM), layer=YEAR_COL, id=id_expr
    )
    points_df = materialize(
        deduplicate_by_key(fact_df)
        .filter(HAS_VALID_COORDINATES)
        .select(*GRAIN, "adversity_score", *point_cols)
    )
    scaled_score = to_wide_decimal("id.units")
    yearly_stats_df = points_df.groupBy(YEAR_COL).agg(
        *to_named_columns(
            n="count(*)",
            total=f"sum({scaled_score})",
            squares=f"sum({scaled_score} * {scaled_score})",
        )
    )
    neighbor_cols = to_named_columns(
        k="nullif(size(neighbors), 0)",
        nearby="aggregate(neighbors, 0L, (so_far, other) -> so_far + other.id.units)",
    )
    # Deviations from the yearly mean are scaled to integers so that their signs are exact.
    score_deviation = f"({scaled_score} * n - total)"
    neighbor_deviation = f"({to_wide_decimal('nearby')} * n - total * k)"
    quadrant_labels = ", ".join(
        f"if({deviation} > 0, 'high', 'low')"
        for deviation in (score_deviation, neighbor_deviation)
    )
    moran_cols = to_named_columns(
        neighbor_score=f"nearby / (k * {10**SCORE_DECIMALS}D)",
        local_moran=f"try_divide(double({score_deviation}) * {neighbor_deviation} / k, n * squares - total * total)",
        pattern=f"if(k IS NULL, NULL, concat_ws('-', {quadrant_labels}))",
    )
    return (
        nearest_neighbors(points_df, num_neighbors, axes=("x", "y", "z"))
        .join(yearly_stats_df.hint("broadcast"), YEAR_COL)
        .select("*", *neighbor_cols)
        .select(*GRAIN, "adversity_score", *moran_cols)
    )
