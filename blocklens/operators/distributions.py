"""Ranks, deciles and quantiles.

None of these sorts the fact table. Rows are first counted per value and ranks are derived from
those counts, which is exact and shuffles only a small fraction of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blocklens.config import (
    ALL_TIERS,
    GRAIN,
    BLOCK_GROUP_COL,
    SCORE_DECIMALS,
    TIER_AND_YEAR,
    YEAR_COL,
)
from blocklens.functions.exact import exact_difference, rate_pct
from blocklens.functions.geography import COUNTY_CODE
from blocklens.functions.sql import explode_records, literal, to_named_columns
from blocklens.operators.copies import deduplicate_by_key
from blocklens.operators.fact import OUTCOME_COLUMNS
from blocklens.operators.joins import join_lookup
from blocklens.operators.measures import (
    count_where,
    mean,
    merge_partial_sums,
    aggregate_partial_sums,
    final_measure_columns,
    partial_sum_expressions,
    summarize,
)
from blocklens.operators.running_totals import running_totals
from blocklens.operators.summary import OUTCOME_MEANS, select_summary_measures
from blocklens.sources.scratch import materialize


def block_group_standing(fact: DataFrame) -> DataFrame:
    """Compare each block group's score with national, tier and county scores for the same year."""
    score_keys = [*TIER_AND_YEAR, "adversity_score"]
    df = materialize(
        deduplicate_by_key(fact).select(
            BLOCK_GROUP_COL, *score_keys, *to_named_columns(county_code=COUNTY_CODE)
        )
    )
    county_measures = {"county_avg_score": mean("adversity_score", SCORE_DECIMALS)}
    county_means = materialize(
        summarize(df, ["county_code", YEAR_COL], county_measures)
    )
    ranks = materialize(_compute_score_ranks(df))

    national_ranks = ranks.filter(f"income_tier = {literal(ALL_TIERS)}").select(
        YEAR_COL,
        "adversity_score",
        *to_named_columns(national_rank="rank", national_percentile="percentile"),
    )
    tier_ranks = ranks.select(
        *score_keys, *to_named_columns(tier_percentile="percentile")
    )
    df = join_lookup(
        df, national_ranks, [YEAR_COL, "adversity_score"], spread_by=[BLOCK_GROUP_COL]
    )
    df = join_lookup(df, tier_ranks, score_keys, spread_by=[BLOCK_GROUP_COL])
    df = join_lookup(
        df, county_means, ["county_code", YEAR_COL], spread_by=[BLOCK_GROUP_COL]
    )
    return df.select(
        *GRAIN,
        "income_tier",
        "adversity_score",
        "national_rank",
        "national_percentile",
        "tier_percentile",
        "county_avg_score",
        *to_named_columns(
            county_gap=exact_difference(
                "adversity_score", "county_avg_score", SCORE_DECIMALS
            )
        ),
    )


def _compute_score_ranks(df: DataFrame) -> DataFrame:
    """Compute each score's `rank` and `percentile` per year, within each tier and across all tiers."""
    tier_rollup = explode_records(
        {"income_tier": tier} for tier in ("income_tier", literal(ALL_TIERS))
    )
    counts = (
        df.select(tier_rollup, YEAR_COL, "adversity_score")
        .groupBy(*TIER_AND_YEAR, "adversity_score")
        .agg(*to_named_columns(tied="count(*)"))
    )
    rank_cols = to_named_columns(
        rank="1 + total - (before + tied)",
        percentile=rate_pct("before + tied", "total"),
    )
    cumulative_counts = running_totals(
        counts, TIER_AND_YEAR, order="adversity_score", amount="tied"
    )
    return cumulative_counts.select(*TIER_AND_YEAR, "adversity_score", *rank_cols)


def income_decile_outcomes(fact: DataFrame) -> DataFrame:
    """Aggregate outcomes by year and median income decile. Equal incomes share a decile."""
    count_measures = select_summary_measures("cbg_count")
    outcome_measures = select_summary_measures("high_risk_cbg_count", *OUTCOME_MEANS)
    measures = {**count_measures, **outcome_measures}
    (row_count,) = partial_sum_expressions(count_measures)
    income_bounds = {
        "min_income": "min(median_hh_income)",
        "max_income": "max(median_hh_income)",
    }
    by_income = aggregate_partial_sums(fact, [YEAR_COL, "median_hh_income"], measures)
    return (
        running_totals(
            by_income, [YEAR_COL], order="median_hh_income", amount=row_count
        )
        .groupBy(
            YEAR_COL, *to_named_columns(income_decile="int(1 + 10 * before DIV total)")
        )
        .agg(*to_named_columns(income_bounds), *merge_partial_sums(measures))
        .select(
            YEAR_COL,
            "income_decile",
            *final_measure_columns(count_measures),
            *income_bounds,
            *final_measure_columns(outcome_measures),
        )
    )


def outcome_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute each outcome's percentiles per tier and year, using the nearest-rank method."""
    group_cols = [*TIER_AND_YEAR, "outcome"]
    unpivoted = fact.select(
        "*",
        explode_records(
            {"outcome": literal(name), "value": name} for name in OUTCOME_COLUMNS
        ),
    )
    counts = summarize(
        unpivoted, [*group_cols, "value"], {"tied": count_where("value IS NOT NULL")}
    )
    quantiles = {
        f"p{p}": f"min(value) FILTER (WHERE 100 * (before + tied) >= {p:d} * total)"
        for p in percentiles
    }
    return (
        running_totals(counts, group_cols, order="value", amount="tied")
        .groupBy(*group_cols)
        .agg(*to_named_columns(value_count="max(total)", **quantiles))
    )
