"""Serving table for the dashboard's block group detail view."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blocklens.config import GRAIN, BLOCK_GROUP_COL, Model
from blocklens.operators.change import block_group_change
from blocklens.operators.distributions import block_group_standing
from blocklens.operators.fact import OUTCOME_COLUMNS
from blocklens.operators.sensitivity import score_breakdown
from blocklens.operators.staging import replicate_per_year

_LOCATION_AND_INCOME_COLUMNS = (
    "state",
    "county",
    "latitude",
    "longitude",
    "median_hh_income",
    "income_tier",
)
DISPLAY_COLUMNS = (
    *GRAIN,
    *_LOCATION_AND_INCOME_COLUMNS,
    *OUTCOME_COLUMNS,
    "risk_label",
)


def build_block_group_view(
    fact: DataFrame, predictions: DataFrame, model: Model
) -> DataFrame:
    """Enrich each block group and year with percentile, main driver, score change and any prediction.

    `fact` is scanned several times, so it is best materialized in counted form. All joined tables
    grow with it, so none is broadcast.
    """
    changes = block_group_change(fact, *model.compared_years)
    detail_dfs = (
        block_group_standing(fact).select(*GRAIN, "national_percentile"),
        # A literal year would be optimized out of the join key, forcing two extra shuffles of all rows.
        replicate_per_year(
            changes.select(BLOCK_GROUP_COL, "score_change"), [model.last_year]
        ),
        predictions,
    )
    passthrough_cols = [
        name for name in DISPLAY_COLUMNS if name not in (*GRAIN, "adversity_score")
    ]
    df = score_breakdown(fact, model.scoring, keep=passthrough_cols).select(
        *DISPLAY_COLUMNS, "main_driver"
    )
    for detail_df in detail_dfs:
        df = df.join(detail_df.hint("merge"), list(GRAIN), "left")
    derived_cols = ("national_percentile", "main_driver", "score_change")
    return df.select(*DISPLAY_COLUMNS, *derived_cols, *predictions.drop(*GRAIN).columns)
