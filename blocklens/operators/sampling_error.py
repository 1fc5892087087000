"""Estimate the score's sampling error from the margins of error (MOE) published by the census.

The formulas are the Census Bureau's approximations for derived estimates ("Understanding and Using
American Community Survey Data", chapter 8). Like the published margins, the results are half the
width of a 90% confidence interval. Duplicate rows are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from blocklens.config import DEFAULT_MODEL, GRAIN, Scoring, TopicSpec
from blocklens.functions.cells import margin_cell, sum_cells
from blocklens.functions.scoring import IS_HIGH_RISK, to_risk_label
from blocklens.functions.sql import Sql, to_named_columns
from blocklens.operators.change import pivot_before_after
from blocklens.operators.copies import deduplicate_by_key, extend_counted
from blocklens.operators.measures import ROW_COUNT, count_where, summarize
from blocklens.operators.staging import stack_vintages
from blocklens.sources.census import Vintages


def cells_with_margins(topic: TopicSpec) -> list[str]:
    """Return the estimate and margin of error columns needed for a topic's rate."""
    estimates = [
        *topic.cells_of(topic.rate.numerator),
        *topic.cells_of(topic.rate.denominator),
    ]
    return [*estimates, *map(margin_cell, estimates)]


def rate_margins(vintages: Vintages, topic: TopicSpec) -> DataFrame:
    """Compute the margin of error of a topic's rate in percentage points, as `<rate>_margin`.

    The result is null if any input margin is null or negative (the sentinel for unknown).
    """
    numerator_cells, denominator_cells = (
        topic.cells_of(c) for c in (topic.rate.numerator, topic.rate.denominator)
    )
    proportion = (
        f"try_divide({sum_cells(numerator_cells)}, {sum_cells(denominator_cells)})"
    )
    numerator_term = _squared_margin(numerator_cells)
    denominator_term = f"pow({proportion}, 2) * {_squared_margin(denominator_cells)}"
    # Numerator and denominator errors are correlated, so the proportion formula subtracts the
    # terms. If the result would be negative, fall back to the ratio formula, which adds them.
    radicand = f"{numerator_term} + if({numerator_term} >= {denominator_term}, -1, 1) * {denominator_term}"
    margin = f"100 * try_divide(sqrt({radicand}), abs({sum_cells(denominator_cells)}))"
    df = stack_vintages(vintages, cells_with_margins(topic))
    return df.select(*GRAIN, *to_named_columns({f"{topic.rate.name}_margin": margin}))


def _squared_margin(cells: Sequence[str]) -> Sql:
    squares = (
        f"if({margin} < 0, NULL, pow({margin}, 2))"
        for margin in map(margin_cell, cells)
    )
    return f"({' + '.join(squares)})"


def score_margins(
    fact_df: DataFrame,
    margin_dfs: Sequence[DataFrame],
    scoring: Scoring = DEFAULT_MODEL.scoring,
) -> DataFrame:
    """Compute each score's margin of error and flag whether the risk threshold lies outside it.

    A null rate contributes to neither the score nor its margin.
    """
    squares = (
        f"if({c.rate} IS NULL, 0, pow({float(c.points_per_percent)!r}D * {c.rate}_margin, 2))"
        for c in scoring.components
    )
    margin = f"sqrt({' + '.join(squares)})"
    is_significant = f"abs(adversity_score - {scoring.threshold}) > score_margin"
    return (
        deduplicate_by_key(reduce(extend_counted, margin_dfs, fact_df))
        .select(
            *GRAIN,
            "adversity_score",
            "risk_label",
            *to_named_columns(score_margin=margin),
        )
        .select("*", *to_named_columns(label_is_firm=is_significant))
    )


def significant_changes(
    scores_df: DataFrame, before_year: int, after_year: int
) -> DataFrame:
    """Count block groups with a statistically significant score change, per label transition.

    `scores_df` is the output of `score_margins`.
    """
    values = {
        "high": IS_HIGH_RISK,
        "score": "adversity_score",
        "margin": "score_margin",
    }
    pivoted_df = pivot_before_after(scores_df, values, before_year, after_year)
    margin = "hypot(margin_before, margin_after)"
    counts = {
        "cbg_count": ROW_COUNT,
        "rose": count_where(f"score_after - score_before > {margin}"),
        "fell": count_where(f"score_before - score_after > {margin}"),
        "within_margin": count_where(f"abs(score_after - score_before) <= {margin}"),
        "margin_unknown": count_where(f"{margin} IS NULL"),
    }
    labels = {
        f"label_{before_year}": to_risk_label("high_before"),
        f"label_{after_year}": to_risk_label("high_after"),
    }
    return summarize(
        pivoted_df.dropna(subset=["high_before", "high_after"]),
        to_named_columns(labels),
        counts,
    )
