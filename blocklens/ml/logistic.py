"""Unregularised logistic regression for high risk, with three interpretable coefficients."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from itertools import permutations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from blocklens.functions.scoring import IS_HIGH_RISK
from blocklens.functions.sql import to_named_columns
from blocklens.ml.features import FEATURES, LABEL, feature_vector

Vector = tuple[Fraction, Fraction]

_INITIAL_DIRECTIONS = [(1, 0), (0, 1), (1, 1), (1, -1)]


def fit_logistic(examples_df: DataFrame) -> dict[str, float] | None:
    """Return the maximum-likelihood `intercept` and slopes, or None if no finite maximum exists."""
    if not labels_overlap(examples_df):
        return None
    regression = LogisticRegression(
        regParam=0.0, maxIter=200, tol=1e-14, family="binomial"
    )
    model = regression.fit(
        examples_df.select(feature_vector(), *to_named_columns(label=LABEL))
    )
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }


def predict_logistic(coefficients: dict[str, float] | None, df: DataFrame) -> DataFrame:
    """Add `high_risk_probability`, which is null if there are no coefficients."""
    probability_expr = "double(NULL)"
    if coefficients:
        linear_terms = " + ".join(
            f"{coefficients[name]!r}D * {name}" for name in FEATURES
        )
        probability_expr = (
            f"1 / (1 + exp(-({coefficients['intercept']!r}D + {linear_terms})))"
        )
    return df.select("*", *to_named_columns(high_risk_probability=probability_expr))


def labels_overlap(examples_df: DataFrame) -> bool:
    """Check that both classes are present, with no complete or quasi-complete separation.

    The likelihood has a finite maximum if and only if this holds (Albert and Anderson, Biometrika
    1984). Only each class's convex hull matters, so this collects a few extreme points, tests their
    separating directions against all rows, and adds any new extreme points. One scan is usually
    enough.
    """
    high_points: set[Vector] = set()
    low_points: set[Vector] = set()
    directions = _INITIAL_DIRECTIONS
    while directions:
        high_extremes, low_extremes = _find_extreme_points(examples_df, directions)
        if not (high_extremes and low_extremes):
            return False
        if high_extremes <= high_points and low_extremes <= low_points:
            # A line that passes through every point does not separate the classes.
            return all(
                len({_dot(d, point) for point in high_points | low_points}) == 1
                for d in directions
            )
        high_points, low_points = high_points | high_extremes, low_points | low_extremes
        # Four directions per scan are enough to make progress; collinear points have at most four.
        directions = sorted(_find_separating_directions(high_points, low_points))[:4]
    return True


def _find_extreme_points(
    examples_df: DataFrame, directions: Iterable[Vector]
) -> tuple[set[Vector], ...]:
    """Return the high-risk and low-risk points with the min and max projection per direction."""
    x, y = FEATURES
    extremes_expr = ", ".join(
        f"{agg_func}(struct({float(dx)!r}D * {x} + {float(dy)!r}D * {y} AS along, {x}, {y}))"
        for dx, dy in directions
        for agg_func in ("min", "max")
    )
    extremes_df = examples_df.groupBy(*to_named_columns(high=IS_HIGH_RISK)).agg(
        *to_named_columns(ends=f"array({extremes_expr})")
    )
    extremes_by_label = dict(extremes_df.collect())
    return tuple(
        {
            (Fraction(point[x]), Fraction(point[y]))
            for point in extremes_by_label.get(is_high, [])
        }
        for is_high in (True, False)
    )


def _find_separating_directions(
    high_points: set[Vector], low_points: set[Vector]
) -> list[Vector]:
    """Return the directions in which no low-risk point projects beyond any high-risk point.

    Candidates are parallel or perpendicular to the line through each pair of points.
    """
    candidates = set()
    for (x1, y1), (x2, y2) in permutations(high_points | low_points, 2):
        l1_norm = abs(x2 - x1) + abs(y2 - y1)
        dx, dy = (x2 - x1) / l1_norm, (y2 - y1) / l1_norm
        candidates |= {(dx, dy), (-dy, dx)}
    return [
        d
        for d in candidates
        if max(_dot(d, p) for p in low_points) <= min(_dot(d, p) for p in high_points)
    ]


def _dot(direction: Vector, point: Vector) -> Fraction:
    return direction[0] * point[0] + direction[1] * point[1]
