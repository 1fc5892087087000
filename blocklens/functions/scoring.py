"""Expressions for the income tier, adversity score and risk label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import lcm

from blocklens.config import (
    HIGH_RISK,
    LOW_RISK,
    RATE_DECIMALS,
    SCORE_DECIMALS,
    Scoring,
    Tiers,
)
from blocklens.functions.exact import (
    max_safe_numerator,
    divide_rounded,
    to_scaled_int,
    divide_rounded_wide,
    to_wide_decimal,
)
from blocklens.functions.sql import Sql, case_when, literal

IS_HIGH_RISK = f"risk_label = {literal(HIGH_RISK)}"
IS_LOW_RISK = f"risk_label = {literal(LOW_RISK)}"
LOG_MEDIAN_INCOME = "if(median_hh_income < 0, NULL, log1p(median_hh_income))"


def assign_tier(median_income: Sql, tiers: Tiers) -> Sql:
    """Return the tier for a median income. A null median falls through to the highest tier."""
    cases = {
        tier: f"{median_income} < {bound}"
        for tier, bound in zip(tiers.labels, tiers.bounds)
    }
    return case_when(cases, otherwise=tiers.richest)


def in_tier(tier: str) -> Sql:
    """Return a predicate that matches rows with the given tier label."""
    return f"income_tier = {literal(tier)}"


def component_points(scoring: Scoring) -> tuple[dict[str, Sql], int]:
    """Return each component's points as an integer numerator, and their common denominator.

    A null rate contributes 0 points.
    """
    factors, denominator = _integer_factors(scoring)
    points = {
        c.name: f"{factors[c.rate]}L * {_to_wide_scaled_int(c.rate)}"
        for c in scoring.components
    }
    return points, denominator


def composite_score(scoring: Scoring) -> Sql:
    """Compute the weighted sum of the row's already rounded rates. It is not capped at 100."""
    factors, denominator = _integer_factors(scoring)
    factor_exprs = {rate: f"{factor}L" for rate, factor in factors.items()}
    return _weighted_score(factor_exprs, sum(map(abs, factors.values())), denominator)


def score_with_weight_columns(scoring: Scoring, weights_pct: Sequence[Sql]) -> Sql:
    """Compute the score with per-row weights, given as one integer percentage per component."""
    scale_lcm = lcm(*(c.scale for c in scoring.components))
    factors = {
        c.rate: f"{scale_lcm // c.scale}L * {weight}"
        for c, weight in zip(scoring.components, weights_pct, strict=True)
    }
    return _weighted_score(
        factors, 100 * scale_lcm * len(factors), scale_lcm * 10**RATE_DECIMALS
    )


def _integer_factors(scoring: Scoring) -> tuple[dict[str, int], int]:
    """Return each rate's points per 0.01% as an integer numerator, and the common denominator."""
    denominator_lcm = lcm(
        *(c.points_per_percent.denominator for c in scoring.components)
    )
    factors = {
        c.rate: int(c.points_per_percent * denominator_lcm) for c in scoring.components
    }
    return factors, denominator_lcm * 10**RATE_DECIMALS


def _weighted_score(
    factors: Mapping[str, Sql], max_factor_sum: int, denominator: int
) -> Sql:
    """Compute the score in 64 bits, falling back to decimals for rates that could overflow.

    `max_factor_sum` is an upper bound on the sum of the factors' absolute values.
    """
    long_sum = " + ".join(
        f"{factor} * nvl({to_scaled_int(rate, RATE_DECIMALS)}, 0L)"
        for rate, factor in factors.items()
    )
    wide_sum = " + ".join(
        f"{factor} * {_to_wide_scaled_int(rate)}" for rate, factor in factors.items()
    )
    limit = (
        max_safe_numerator(SCORE_DECIMALS)
        // max(max_factor_sum, 1)
        // 10**RATE_DECIMALS
    )
    may_overflow = " OR ".join(f"abs({rate}) >= {limit}D" for rate in factors)
    return (
        f"if({may_overflow}, {divide_rounded_wide(wide_sum, f'{denominator}L', SCORE_DECIMALS)},"
        f" {divide_rounded(long_sum, f'{denominator}L', SCORE_DECIMALS)})"
    )


def _to_wide_scaled_int(rate: Sql) -> Sql:
    return to_wide_decimal(f"rint(coalesce({rate}, 0D) * {10**RATE_DECIMALS})")


def risk_label(score: Sql, threshold: float) -> Sql:
    """Label an already rounded score. Scores at or above the threshold are high risk."""
    return to_risk_label(f"{score} >= {threshold}")


def to_risk_label(is_high_risk: Sql) -> Sql:
    """Convert a boolean expression to a high-risk or low-risk label."""
    return case_when({HIGH_RISK: is_high_risk}, otherwise=LOW_RISK)
