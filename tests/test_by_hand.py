"""Test statistics for six block groups against manually calculated values."""

import math

import pytest
from pytest import approx

from blocklens.cli import JOBS
from tests.census_data import BRACKETS, Census
from tests.support import collect_tuples

A = "010010000011"
B = "010010000012"
C = "010010000021"
SMALL = "010010000022"
D = "020010000011"
E = "020010000012"
NEW = "020010000013"
POOR, RICH = 19_999, 199_999
TIER_1 = "Tier 1: Under $25k"
TIER_4 = "Tier 4: $100k+"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write census data where A to E score 50, 33, 17, 0 and 50 in 2019. The fact table excludes SMALL."""
    census = Census()
    census.county("AA", "01", "001", "Alpha")
    census.county("BB", "02", "001", "Beta")
    for key, latitude in {A: 30.01, B: 30.3, C: None, SMALL: 30.0}.items():
        census.place(key, latitude, -90.01)
    for key in (D, E, NEW):
        census.place(key, -0.01, 0.0)

    def add_block_group(
        key, year, median_income, unemployed, rent_burdened, uninsured, **overrides
    ):
        cells = dict.fromkeys(BRACKETS) | dict.fromkeys(
            ["b23025e2", "b25070e1", "b27010e1"], 100
        )
        cells |= {
            "b19013e1": median_income,
            "b23025e5": unemployed,
            "b25070e9": rent_burdened,
            "b25070e10": 0,
        }
        census.block_group(
            key, year, **cells | overrides, b27010e17=uninsured, b27010e33=0
        )

    add_block_group(A, 2019, POOR, 15, 40, 25, b19001e2=1, b19001e17=1)
    add_block_group(B, 2019, POOR, 15, 40, 0, b19001e4=4)
    add_block_group(C, 2019, RICH, None, 0, 25, b19001e2=1, b19001e3=-5)
    add_block_group(SMALL, 2019, None, 10, 0, 0, b19001e1=40)
    add_block_group(D, 2019, RICH, 0, 0, 0, b19001e17=3)
    add_block_group(E, 2019, POOR, 15, 40, 25, b19001e2=3)
    add_block_group(A, 2020, POOR, 15, 40, 25)
    add_block_group(B, 2020, POOR, 40, 40, 0)
    add_block_group(D, 2020, RICH, 0, 0, 0, b23025m5=None)
    add_block_group(NEW, 2020, POOR, 15, 40, 25)
    return census.write(tmp_path_factory.mktemp("by_hand"))


EXPECTED_ROWS = {
    "income_gini": [
        (A, 2019, 2, approx(2 * 245 / (2 * 2 * 255))),
        (B, 2019, 4, 0),
        (C, 2019, 1, 0),
        (SMALL, 2019, 0, None),
        (D, 2019, 3, 0),
        (E, 2019, 3, 0),
    ],
    "county_median_income": [
        ("01001", 2019, 7, 4, 16_875),
        ("02001", 2019, 6, 2, 10_000),
    ],
    "county_income_segregation": [
        ("01001", 2019, 5, 1, 4, approx(0.8), approx(0.9)),
        ("02001", 2019, 3, 3, 2, 1, 1),
    ],
    "tract_scores": [
        ("01001000001", 2019, 2, 320, 15, 40, 12.5, 41.5, "Low Risk"),
        ("01001000002", 2019, 2, 200, 10, 0, 12.5, 19.5, "Low Risk"),
        ("02001000001", 2019, 2, 320, 7.5, 20, 12.5, 25, "Low Risk"),
    ],
    "block_group_standing": [
        (A, 2019, TIER_1, 50, 1, 100, 100, 33.3, 16.7),
        (B, 2019, TIER_1, 33, 3, 60, 33.33, 33.3, -0.3),
        (C, 2019, TIER_4, 17, 4, 40, 100, 33.3, -16.3),
        (D, 2019, TIER_4, 0, 5, 20, 50, 25, -25),
        (E, 2019, TIER_1, 50, 1, 100, 100, 25, 25),
    ],
    "income_decile_outcomes": [
        (2019, 1, 3, POOR, POOR, 2, 15, 40, 16.67, 44.3),
        (2019, 7, 2, RICH, RICH, 0, 0, 0, 12.5, 8.5),
    ],
    "score_drivers": [
        (A, 2019, 50, 16.5, 16.5, 17, "uninsured", 0),
        (B, 2019, 33, 16.5, 16.5, 0, "unemployment", 0),
        (C, 2019, 17, 0, 0, 17, "uninsured", 1),
        (D, 2019, 0, 0, 0, 0, "none", 0),
        (E, 2019, 50, 16.5, 16.5, 17, "uninsured", 0),
    ],
    "state_tier_disparity": [
        ("AA", 2019, 2, 1, 41.5, 17, 2.4, 1),
        ("BB", 2019, 1, 1, 50, 0, None, None),
    ],
    "map_grid_summary": [
        (1, -1, 0, 2019, 2, 320, 1, 25),
        (1, 30, -91, 2019, 2, 320, 1, 41.5),
        (4, -1, 0, 2019, 2, 320, 1, 25),
        (4, 120, -361, 2019, 1, 160, 1, 50),
        (4, 121, -361, 2019, 1, 160, 0, 33),
        (16, -1, 0, 2019, 2, 320, 1, 25),
        (16, 480, -1441, 2019, 1, 160, 1, 50),
        (16, 484, -1441, 2019, 1, 160, 0, 33),
    ],
    "weight_sensitivity": [
        (10, 10, 80, TIER_1, 2019, 2, 0, 36.7),
        (10, 10, 80, TIER_1, 2020, 2, 1, 39.4),
        (10, 10, 80, TIER_4, 2019, 0, 0, 20),
        (10, 10, 80, TIER_4, 2020, 0, 0, 0),
    ],
    "high_risk_growth_breakdown": [
        ("01", 1, 2, 1, 1, 0, 0, 0),
        ("02", 1, 1, 0, 0, 0, 1, 1),
        ("all", 2, 3, 1, 1, 0, 1, 1),
    ],
    "income_outcome_regression": [
        (2019, "unemployment_rate_pct", 4)
        + tuple(map(approx, (-15 / math.log(10), 15 * math.log10(200_000), -1)))
    ],
    "significant_changes": [
        ("High Risk", "High Risk", 1, 0, 0, 1, 0),
        ("Low Risk", "High Risk", 1, 1, 0, 0, 0),
        ("Low Risk", "Low Risk", 1, 0, 0, 0, 1),
    ],
    "compare_measures": [
        ("avg_adversity_score", TIER_1, 44.3, 53.5, 9.2, 20.8, 5.2, None),
        ("avg_adversity_score", TIER_4, 8.5, 0, -8.5, -100, 1, None),
    ],
    "outcome_concentration": [
        ("all", 2019, "rent", 5, 120, 500, -0.4),
        ("all", 2019, "unemployment", 4, 45, 400, -0.25),
        ("all", 2019, "uninsured", 5, 75, 500, -0.0667),
    ],
    "small_area_rates": [
        (D, 2019, "rent", 0, 20, approx(0.95), approx(1)),
        (E, 2019, "rent", 40, 20, approx(0.95), approx(39)),
    ],
    "tier_shock_effects": [
        (TIER_1, "score_change", 2, 1, 13.75, 13.75, 0),
        (TIER_4, "score_change", 1, 1, 0, None, None),
    ],
    "spatial_autocorrelation": [
        (key, 2019, score, approx((133 - score) / 3), approx(moran / 416.6875), pattern)
        for key, score, moran, pattern in [
            (A, 50, -(16.75**2) / 3, "high-low"),
            (B, 33, -(0.25**2) / 3, "low-high"),
            (D, 0, -(33.25**2) / 3, "low-high"),
            (E, 50, -(16.75**2) / 3, "high-low"),
        ]
    ],
}
# Per-job row filters that override the default of acs_year = 2019.
CASE_FILTERS = {
    "weight_sensitivity": "uninsured_weight = 80",
    "high_risk_growth_breakdown": "true",
    "income_outcome_regression": "acs_year = 2019 AND outcome = 'unemployment_rate_pct'",
    "significant_changes": "true",
    "compare_measures": "measure = 'avg_adversity_score'",
    "outcome_concentration": "acs_year = 2019 AND area_code = 'all'",
    "small_area_rates": "acs_year = 2019 AND outcome = 'rent' AND census_block_group > '02'",
    "tier_shock_effects": "outcome = 'score_change'",
}


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_matches_manually_calculated_values(spark, source, job):
    result_df = JOBS[job](spark, source).filter(
        CASE_FILTERS.get(job, "acs_year = 2019")
    )
    assert collect_tuples(result_df) == EXPECTED_ROWS[job]
