"""Association between income and adversity, and confidence intervals for mean scores by tier."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from blocklens.config import SCORE_DECIMALS, TIER_AND_YEAR, YEAR_COL
from blocklens.functions.draws import seeded_random
from blocklens.functions.exact import to_scaled_int, to_wide_decimal
from blocklens.functions.scoring import IS_HIGH_RISK, LOG_MEDIAN_INCOME
from blocklens.functions.sql import explode_records, literal, to_named_columns
from blocklens.operators.copies import deduplicate_by_key
from blocklens.operators.fact import OUTCOME_COLUMNS
from blocklens.operators.measures import Ratio, Total, mean, summarize, sum_where

_RESAMPLING_SHARDS = 4


def household_band_exposure(fact_df: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Compute household counts and household-weighted adversity per year and income band."""
    score_keys = [YEAR_COL, "risk_label", "adversity_score"]
    totals_by_score_df = summarize(
        fact_df, score_keys, {band: Total(band) for band in bands}
    )
    band_records = explode_records(
        {"income_band": literal(band), "in_band": band} for band in bands
    )
    weight = to_wide_decimal("in_band")
    measures = {
        "households": Total("in_band"),
        "high_risk_households": sum_where("in_band", IS_HIGH_RISK),
        "high_risk_pct": Ratio(
            f"if({IS_HIGH_RISK}, 100 * {weight}, 0)", "in_band", places=2
        ),
        "weighted_adversity_score": mean("adversity_score", SCORE_DECIMALS, weight),
    }
    return summarize(
        totals_by_score_df.select(*score_keys, band_records),
        [YEAR_COL, "income_band"],
        measures,
    )


def income_outcome_regression(fact_df: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation of each outcome on log median income by year."""
    outcome_records = explode_records(
        {
            "outcome": literal(outcome),
            "x": f"if({outcome} IS NULL, NULL, log_income)",
            "y": f"if(log_income IS NULL, NULL, {outcome})",
        }
        for outcome in OUTCOME_COLUMNS
    )
    # Detect constant variables with min and max; a computed variance may not be exactly zero.
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    slope = f"if({x_varies}, try_divide(covar_pop(x, y), var_pop(x)), NULL)"
    correlation = f"try_divide({slope} * stddev_pop(x), stddev_pop(y))"
    regression_aggs = to_named_columns(
        row_count="count(y)",
        slope=slope,
        intercept=f"avg(y) - {slope} * avg(x)",
        correlation=f"if({y_varies}, {correlation}, NULL)",
    )
    return (
        deduplicate_by_key(fact_df)
        .select("*", *to_named_columns(log_income=LOG_MEDIAN_INCOME))
        .select(YEAR_COL, outcome_records)
        .groupBy(YEAR_COL, "outcome")
        .agg(*regression_aggs)
    )


def bootstrap_tier_intervals(
    fact_df: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute a 95% bootstrap percentile interval for the mean score of each tier and year.

    Uses the Poisson bootstrap, in which each resample gives every row a Poisson(1) weight. The n
    rows that share a score have a combined Poisson(n) weight, so resampling runs on the counts per
    score and its cost is independent of the row count.
    """
    score_scale = 10**SCORE_DECIMALS

    # Nested so that it is pickled by value and executors do not need this package installed.
    def resample_shard(shard_pdf: pd.DataFrame) -> pd.DataFrame:
        shard_pdf = shard_pdf.sort_values("score")
        rng = np.random.default_rng(shard_pdf["draw"].iloc[0])
        counts = shard_pdf["tied"].to_numpy()
        # Resample 0 is the original data.
        weights = np.vstack([counts, rng.poisson(counts, (num_resamples, len(counts)))])
        return pd.DataFrame(
            {
                **shard_pdf[list(TIER_AND_YEAR)].iloc[0],
                "resample": np.arange(num_resamples + 1),
                "size": weights.sum(axis=1),
                "score_sum": weights @ shard_pdf["score"].to_numpy(),
            }
        )

    shard_sums_df = (
        deduplicate_by_key(fact_df)
        .groupBy(
            *TIER_AND_YEAR,
            *to_named_columns(score=to_scaled_int("adversity_score", SCORE_DECIMALS)),
        )
        .agg(*to_named_columns(tied="count(*)"))
        .select(
            "*",
            *to_named_columns(
                draw=seeded_random(seed, "bootstrap", *TIER_AND_YEAR, "score")
            ),
        )
        .groupBy(
            *TIER_AND_YEAR, *to_named_columns(shard=f"draw % {_RESAMPLING_SHARDS}")
        )
        .applyInPandas(
            resample_shard,
            f"income_tier string, {YEAR_COL} int, resample int, size long, score_sum long",
        )
    )
    interval_aggs = to_named_columns(
        cbg_count="max(size) FILTER (WHERE resample = 0)",
        mean_score="max(mean) FILTER (WHERE resample = 0)",
        ci_low="percentile(mean, 0.025) FILTER (WHERE resample > 0)",
        ci_high="percentile(mean, 0.975) FILTER (WHERE resample > 0)",
    )
    return (
        shard_sums_df.groupBy(*TIER_AND_YEAR, "resample")
        .agg(
            *to_named_columns(
                size="sum(size)",
                mean=f"try_divide(sum(score_sum), {score_scale} * sum(size))",
            )
        )
        .groupBy(*TIER_AND_YEAR)
        .agg(*interval_aggs)
    )
