"""Tests for report tables, using a hand-written summary with nulls and missing years."""

import pytest

from blocklens.config import DEFAULT_MODEL
from blocklens.operators import reporting
from tests.support import make_df, collect_tuples

POOREST = DEFAULT_MODEL.tiers.poorest
RICHEST = DEFAULT_MODEL.tiers.richest


@pytest.fixture(scope="module")
def summary(spark):
    schema = """income_tier string, acs_year int, cbg_count long, high_risk_cbg_count long,
        avg_median_income double, avg_unemployment_pct double, avg_rent_burden_pct double,
        avg_uninsured_pct double, avg_adversity_score double"""
    rows = [
        (POOREST, 2019, 900, 390, 18_500.0, 12.15, 40.0, 6.0, 36.0),
        (RICHEST, 2019, 4000, 10, 141_250.0, 3.0, None, 0.0, 12.0),
        (POOREST, 2020, 950, 386, 19_000.0, 12.05, 40.0, 6.5, 35.1),
        (POOREST, 2022, 990, 100, 21_000.0, 9.0, 38.0, 5.0, 30.0),
    ]
    return make_df(spark, schema, rows)


def test_disparity_ratio_rounds_half_up_and_is_null_for_zero_or_null_divisor(summary):
    ratios_df = (
        reporting.tier_disparity(summary)
        .filter("acs_year = 2019")
        .select("measure", "ratio")
    )
    assert dict(collect_tuples(ratios_df)) == {
        "avg_unemployment_pct": 4.1,
        "avg_rent_burden_pct": None,
        "avg_uninsured_pct": None,
        "avg_adversity_score": 3.0,
    }


def test_baseline_formats_values_and_preserves_nulls(summary):
    assert collect_tuples(reporting.baseline_table(summary, 2019), ordered=True) == [
        (POOREST, "$18,500", "12.15%", "40.00%", "6.00%", 36.0),
        (RICHEST, "$141,250", "3.00%", None, "0.00%", 12.0),
    ]


def test_vintage_change_compares_only_consecutive_years(summary):
    changes_df = reporting.vintage_change(summary).filter(f"income_tier = '{POOREST}'")
    assert [
        row[2:]
        for row in collect_tuples(changes_df.filter("measure = 'avg_unemployment_pct'"))
    ] == [
        (2019, 12.15, None, None, None),
        (2020, 12.05, 12.15, -0.1, -0.8),
        (2022, 9.0, None, None, None),
    ]


def test_pivot_returns_nulls_for_missing_tier_year(summary):
    richest_row = collect_tuples(reporting.pivot_vintages(summary, [2019, 2020]))[1]
    assert richest_row == (
        RICHEST,
        141_250,
        3.0,
        None,
        None,
        None,
        0.0,
        None,
        12.0,
        None,
        4000,
        None,
    )


def test_headline_findings_are_formatted_for_display(spark, summary):
    fact_df = make_df(
        spark,
        "state string, acs_year int, risk_label string",
        [("AA", 2019, "Low Risk")],
    )
    findings = {
        row[0]: row[1:]
        for row in collect_tuples(reporting.headline_findings(summary, fact_df))
    }
    assert findings["adversity_2019"] == (36.0, 12.0, "3.0x")
    assert findings["adversity_2020"] == (35.1, None, None)
    assert findings["high_risk_growth"] == (386, 400, "-4%")
    assert findings["state_count"] == (1, None, None)
