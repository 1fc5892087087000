"""Aggregations of the fact table by income tier and year."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from blocklens.config import (
    RATE_DECIMALS,
    SCORE_DECIMALS,
    TIER_AND_YEAR,
    YEAR_COL,
    Rate,
)
from blocklens.functions.scoring import IS_HIGH_RISK, IS_LOW_RISK
from blocklens.operators.copies import deduplicate_by_key, extend_counted
from blocklens.operators.measures import (
    ROW_COUNT,
    Measures,
    Total,
    count_where,
    mean,
    pooled_rate,
    percent_where,
    summarize,
)

# Means are per block group, not population-weighted, and are computed from already rounded values.
SUMMARY_MEASURES: Measures = {
    "cbg_count": ROW_COUNT,
    "avg_median_income": mean("median_hh_income", places=0),
    "total_households": Total("hh_total"),
    "avg_unemployment_pct": mean("unemployment_rate_pct", RATE_DECIMALS),
    "total_unemployed": Total("unemployed"),
    "avg_rent_burden_pct": mean("rent_burden_rate_pct", RATE_DECIMALS),
    "total_rent_burdened_hh": Total("rent_burdened_30_plus"),
    "total_severely_burdened_hh": Total("rent_severely_burdened"),
    "avg_uninsured_pct": mean("uninsured_rate_pct", RATE_DECIMALS),
    "total_uninsured": Total("uninsured_working_age"),
    "high_risk_cbg_count": count_where(IS_HIGH_RISK),
    "low_risk_cbg_count": count_where(IS_LOW_RISK),
    "high_risk_pct": percent_where(IS_HIGH_RISK),
    "avg_adversity_score": mean("adversity_score", SCORE_DECIMALS),
}

OUTCOME_MEANS = (
    "avg_unemployment_pct",
    "avg_rent_burden_pct",
    "avg_uninsured_pct",
    "avg_adversity_score",
)

TOPIC_MEASURES = {
    "labor": ("avg_unemployment_pct", "total_unemployed"),
    "housing": (
        "avg_rent_burden_pct",
        "total_rent_burdened_hh",
        "total_severely_burdened_hh",
    ),
    "health": ("avg_uninsured_pct", "total_uninsured"),
}


def select_summary_measures(*names: str) -> Measures:
    """Look up summary measures by name, so that all reports share the same definitions."""
    return {name: SUMMARY_MEASURES[name] for name in names}


def national_summary(fact: DataFrame, keys: Sequence[str] = TIER_AND_YEAR) -> DataFrame:
    """Aggregate all summary measures by `keys`. The result is unordered."""
    return summarize(fact, keys, SUMMARY_MEASURES)


def sort_by_year_and_tier(summary_df: DataFrame) -> DataFrame:
    """Sort the summary by year, then from the poorest tier to the richest."""
    return summary_df.orderBy(YEAR_COL, "avg_median_income")


def topic_by_tier(fact: DataFrame, topic: str) -> DataFrame:
    """Aggregate the measures for one topic (`labor`, `housing` or `health`) by tier and year."""
    return summarize(
        fact,
        TIER_AND_YEAR,
        select_summary_measures("cbg_count", *TOPIC_MEASURES[topic]),
    )


def pooled_tier_rates(
    fact: DataFrame, topics: Sequence[DataFrame], rates: Mapping[str, Rate]
) -> DataFrame:
    """Compute rates from summed counts per tier and year. `topics` supply counts not in `fact`."""
    deduplicated_df = deduplicate_by_key(reduce(extend_counted, topics, fact))
    pooled_measures = {name: pooled_rate(rate) for name, rate in rates.items()}
    return summarize(
        deduplicated_df, TIER_AND_YEAR, {"cbg_count": ROW_COUNT, **pooled_measures}
    )
