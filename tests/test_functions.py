"""Tests for scalar expressions, checked against exact arithmetic in Python."""

import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blocklens.config import DEFAULT_MODEL, Model, Scoring, Tiers
from blocklens.functions import formatting, geography
from blocklens.functions.cells import EstimateColumn, find_estimate_columns, sum_cells
from blocklens.functions.draws import uniform
from blocklens.functions.exact import (
    change_pct,
    exact_difference,
    divide_rounded,
    rate_pct,
    exact_ratio,
    to_wide_decimal,
)
from blocklens.functions.scoring import assign_tier, composite_score
from blocklens.functions.sql import literal, to_named_columns, quoted
from tests.census_data import EDGE_CASE_NAMES
from tests.support import make_df, collect_tuples

RATES_SCHEMA = "unemployment_rate_pct double, rent_burden_rate_pct double, uninsured_rate_pct double"


def reference_round(value: Fraction, places: int) -> float:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (units if value >= 0 else -units) / 10**places


def evaluate(df, expression):
    return [
        value
        for (value,) in collect_tuples(
            df.select(*to_named_columns(value=expression)), ordered=True
        )
    ]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (rate_pct("23", "160"), 14.38),
        (rate_pct("-23", "160"), -14.38),
        (rate_pct("23", "-160"), -14.38),
        (rate_pct("5", "0"), None),
        (rate_pct("bigint(NULL)", "3"), None),
        (rate_pct("2147483647", "1"), 214748364700.0),
        (
            divide_rounded(
                to_wide_decimal("9000000000000000001L"), "2000000000000L", 2
            ),
            4_500_000.0,
        ),
        (exact_difference("0.3D", "0.1D", 1), 0.2),
        (exact_ratio("1.15D", "1.0D"), 1.2),
        (change_pct("6448", "4115"), 56.7),
        (sum_cells(["NULL", "2", "NULL"]), 2),
        (formatting.format_dollars("19016D"), "$19,016"),
        (formatting.format_dollars("1234567D"), "$1,234,567"),
        (formatting.format_dollars("0D"), "$0"),
        (formatting.format_dollars("double(NULL)"), None),
        (formatting.format_percent("1207.5D"), "1207.50%"),
        (formatting.format_percent("double(NULL)"), None),
        (formatting.format_multiplier("3D"), "3.0x"),
        (formatting.format_signed_percent("-3D"), "-3%"),
        (formatting.format_signed_percent(change_pct("999", "1000", places=0)), "+0%"),
    ],
)
def test_expression_value(spark, expression, expected):
    assert evaluate(spark.range(1), expression) == [expected]


def test_rate_pct_rounds_exactly_for_small_inputs(spark):
    pairs = [
        (n, d)
        for n in range(-60, 200)
        for d in (*range(-8, 0), *range(1, 170), 800, 4000)
    ]
    actual = evaluate(make_df(spark, "n long, d long", pairs), rate_pct("n", "d"))
    assert actual == [reference_round(Fraction(100 * n, d), 2) for n, d in pairs]


hundredths = st.none() | st.integers(-5000, 10**7)


@given(
    st.lists(st.tuples(hundredths, hundredths, hundredths), min_size=200, max_size=300),
    st.tuples(*[st.integers(0, 1000)] * 3),
)
def test_score_matches_exactly_rounded_weighted_sum(spark, rates, per_mille):
    scoring = Scoring().with_weights([weight / 1000 for weight in per_mille])
    df = make_df(
        spark,
        RATES_SCHEMA,
        [[None if r is None else r / 100 for r in row] for row in rates],
    )
    exact_scores = (
        sum(
            Fraction((r or 0) * w, 1000 * scale)
            for r, w, scale in zip(row, per_mille, (30, 80, 50))
        )
        for row in rates
    )
    assert evaluate(df, composite_score(scoring)) == [
        reference_round(score, 1) for score in exact_scores
    ]


def test_tier_lower_bounds_are_inclusive_and_null_maps_to_top_tier(spark):
    medians = [-1, 24_999, 25_000, 49_999, 50_000, 99_999, 100_000, None]
    tiers = evaluate(
        make_df(spark, "m long", zip(medians)), assign_tier("m", DEFAULT_MODEL.tiers)
    )
    assert [tier[5] for tier in tiers] == list("11223344")


def test_lookup_county_code_pads_only_state_fips(spark):
    codes = [("1", "001"), ("36", "61"), ("123", "001")]
    df = make_df(spark, "state_fips string, county_fips string", codes)
    assert evaluate(df, geography.LOOKUP_COUNTY_CODE) == ["01001", "3661", "12001"]
    assert evaluate(df, geography.PADDED_LOOKUP_COUNTY_CODE) == [
        "01001",
        "36061",
        "12001",
    ]


def test_special_characters_round_trip_in_literals_and_identifiers(spark):
    texts = [name for name in EDGE_CASE_NAMES if name] + ["it's", "a`b", "a.b", "100%"]
    df = spark.range(1).select(
        *to_named_columns({text: literal(text) for text in texts})
    )
    assert df.selectExpr(*map(quoted, texts)).first().asDict() == dict(
        zip(texts, texts)
    )


def test_estimate_columns_are_paired_with_margins_when_present():
    assert find_estimate_columns(
        ["census_block_group", "b19001m12", "b19001e12", "b19013e1", "note"]
    ) == [
        EstimateColumn("b19001e12", "b19001", 12, "b19001m12"),
        EstimateColumn("b19013e1", "b19013", 1, None),
    ]


def test_draws_are_uniform_and_independent_across_seeds_and_streams(spark):
    draws = to_named_columns(
        a=uniform(1, "a", "id"), b=uniform(1, "b", "id"), c=uniform(2, "a", "id")
    )
    agg_exprs = (
        "min(a)",
        "max(a)",
        "avg(a)",
        "corr(a, b)",
        "corr(a, c)",
        "corr(a, id)",
    )
    actual = spark.range(100_000).select("id", *draws).selectExpr(*agg_exprs).first()
    assert actual == pytest.approx((0, 1, 0.5, 0, 0, 0), abs=0.01)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Tiers(bounds=(2, 1, 3)),
        lambda: Tiers(bounds=(1,)),
        lambda: Model(years=()),
        lambda: Model(years=(2020, 2019)),
        lambda: Model(years=(2020,)).compared_years,
        lambda: Scoring().with_weights([1.0]),
        lambda: Scoring().with_weights([1 / 3] * 3),
    ],
)
def test_invalid_config_raises_value_error(build):
    with pytest.raises(ValueError):
        build()
