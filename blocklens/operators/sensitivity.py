"""Sensitivity analysis for the score weights, the risk threshold and the reliability cutoff.

Each sweep scans the fact table once, regardless of how many settings it evaluates.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from blocklens.config import (
    DEFAULT_MODEL,
    GRAIN,
    SCORE_DECIMALS,
    TIER_AND_YEAR,
    Scoring,
)
from blocklens.functions.exact import rate_pct
from blocklens.functions.scoring import (
    IS_HIGH_RISK,
    component_points,
    score_with_weight_columns,
)
from blocklens.functions.sql import Sql, explode_records, case_when, to_named_columns
from blocklens.operators.copies import deduplicate_by_key
from blocklens.operators.fact import with_score
from blocklens.operators.measures import (
    count_where,
    finalize_measures,
    mean,
    merge_partial_sums,
    aggregate_partial_sums,
    summarize,
)
from blocklens.operators.summary import select_summary_measures


def rescore(fact_df: DataFrame, scoring: Scoring) -> DataFrame:
    """Compare each block group's score and label with those recomputed using `scoring`."""
    rescored_df = with_score(
        deduplicate_by_key(fact_df), scoring, "custom_score", "custom_label"
    )
    return rescored_df.select(
        *GRAIN,
        "adversity_score",
        "risk_label",
        "custom_score",
        "custom_label",
        *to_named_columns(label_changed="risk_label != custom_label"),
    )


def score_breakdown(
    fact_df: DataFrame,
    scoring: Scoring = DEFAULT_MODEL.scoring,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each block group's unrounded points per component and its largest contributor.

    `keep` lists additional fact table columns to include in the output.
    """
    points, denominator = component_points(scoring)
    max_points = f"array_max(array({', '.join(points.values())}))"
    driver_conditions = {
        "none": " AND ".join(f"{value} = 0" for value in points.values())
    }
    driver_conditions |= {
        name: f"{value} = {max_points}" for name, value in points.items()
    }
    return deduplicate_by_key(fact_df).select(
        *GRAIN,
        "adversity_score",
        *keep,
        *to_named_columns(
            {
                f"{name}_points": f"{value} / {denominator}D"
                for name, value in points.items()
            }
        ),
        *to_named_columns(
            main_driver=case_when(driver_conditions),
            missing_rates=" + ".join(
                f"int({c.rate} IS NULL)" for c in scoring.components
            ),
        ),
    )


def weight_sensitivity(
    fact_df: DataFrame, scoring: Scoring = DEFAULT_MODEL.scoring, step_pct: int = 10
) -> DataFrame:
    """Count high-risk block groups per tier and year for each combination of weights.

    Weights are positive multiples of `step_pct` that sum to 100.
    """
    weight_cols = [f"{component.name}_weight" for component in scoring.components]
    combinations = product(range(step_pct, 101, step_pct), repeat=len(weight_cols))
    weight_grid = explode_records(
        dict(zip(weight_cols, weights))
        for weights in combinations
        if sum(weights) == 100
    )
    trials_df = (
        fact_df.select("*", *to_named_columns(was_high=IS_HIGH_RISK))
        .select("*", weight_grid)
        .select(
            "*",
            *to_named_columns(
                trial_score=score_with_weight_columns(scoring, weight_cols)
            ),
        )
    )
    is_high_risk = f"trial_score >= {scoring.threshold}"
    measures = {
        "high_risk_cbg_count": count_where(is_high_risk),
        "relabelled_count": count_where(f"({is_high_risk}) != was_high"),
        "avg_adversity_score": mean("trial_score", SCORE_DECIMALS),
    }
    return summarize(trials_df, [*weight_cols, *TIER_AND_YEAR], measures)


def risk_threshold_sweep(fact_df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the block groups and households at or above each threshold, per tier and year."""
    score_bucket = _highest_matching_step("adversity_score >=", thresholds)
    buckets_df = summarize(
        fact_df,
        [*TIER_AND_YEAR, *to_named_columns(reached=score_bucket)],
        select_summary_measures("cbg_count", "total_households"),
    )
    high_risk_count = "sum(if(reached >= threshold, cbg_count, 0))"
    agg_cols = to_named_columns(
        high_risk_cbg_count=high_risk_count,
        high_risk_households="sum(if(reached >= threshold, total_households, 0))",
        high_risk_pct=rate_pct(high_risk_count, "sum(cbg_count)", places=1),
    )
    return (
        buckets_df.select(
            "*",
            explode_records(
                {"threshold": threshold} for threshold in sorted(set(thresholds))
            ),
        )
        .groupBy(*TIER_AND_YEAR, "threshold")
        .agg(*agg_cols)
    )


def reliability_cutoff_sweep(fact_df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Summarize each tier and year per household cutoff.

    `fact_df` must be built with the lowest cutoff.
    """
    measures = select_summary_measures(
        "cbg_count", "high_risk_cbg_count", "avg_adversity_score"
    )
    household_bucket = _highest_matching_step("hh_total >", cutoffs)
    sums_df = (
        aggregate_partial_sums(
            fact_df,
            [*TIER_AND_YEAR, *to_named_columns(passed=household_bucket)],
            measures,
        )
        .select(
            "*",
            explode_records(
                {"min_households": cutoff} for cutoff in sorted(set(cutoffs))
            ),
        )
        .filter("min_households <= passed")
        .groupBy("min_households", *TIER_AND_YEAR)
        .agg(*merge_partial_sums(measures))
    )
    return finalize_measures(sums_df, measures)


def _highest_matching_step(comparison: Sql, steps: Sequence[int]) -> Sql:
    """Build a CASE expression for the highest step where `<comparison> step` holds, else null."""
    branches = (
        f"WHEN {comparison} {step} THEN {step}" for step in sorted(steps, reverse=True)
    )
    return f"CASE {' '.join(branches)} END"
