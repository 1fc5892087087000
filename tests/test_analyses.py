"""Test spatial, shock and dashboard tables against brute-force results from the fact table."""

import numpy as np
import pytest

from blocklens.cli import JOBS
from tests.support import run_spec, collect_tuples

KEY = "census_block_group"
GRAIN = [KEY, "acs_year"]


@pytest.fixture(scope="module")
def fact(awkward):
    return (
        run_spec("scored_fact", awkward)
        .to_pandas()
        .drop_duplicates(GRAIN)
        .sort_values(GRAIN)
    )


def test_spatial_autocorrelation_uses_great_circle_nearest_neighbors(
    spark, awkward, fact
):
    result_pdf = (
        JOBS["spatial_autocorrelation"](spark, awkward).toPandas().sort_values(GRAIN)
    )
    geocoded_pdf = fact[
        fact.latitude.between(-90, 90) & fact.longitude.between(-180, 180)
    ]
    for year, year_pdf in geocoded_pdf.groupby("acs_year"):
        lat, lon = (
            np.radians(year_pdf[[axis]].to_numpy())
            for axis in ("latitude", "longitude")
        )
        lon_term = np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
        haversines = (
            np.sin((lat - lat.T) / 2) ** 2 + lon_term + 9 * np.eye(len(year_pdf))
        )
        scores = year_pdf.adversity_score.to_numpy()
        neighbor_means = scores[haversines.argsort(kind="stable")[:, :8]].mean(axis=1)
        moran = (
            (scores - scores.mean()) * (neighbor_means - scores.mean()) / scores.var()
        )
        actual_pdf = result_pdf[result_pdf.acs_year == year]
        assert actual_pdf.neighbor_score.to_numpy() == pytest.approx(neighbor_means)
        assert actual_pdf.local_moran.to_numpy() == pytest.approx(moran)


def test_effect_standard_errors_are_clustered_by_county(spark, awkward, fact):
    changes_pdf = run_spec("block_group_change", awkward).to_pandas()
    changes_pdf = changes_pdf.merge(fact[fact.acs_year == 2019][[KEY, "income_tier"]])

    def compute_mean_and_county_influence(tier, outcome):
        tier_pdf = changes_pdf[changes_pdf.income_tier == tier].dropna(subset=outcome)
        deviations = tier_pdf[outcome] - tier_pdf[outcome].mean()
        return tier_pdf[outcome].mean(), deviations.groupby(
            tier_pdf[KEY].str[:5]
        ).sum() / len(tier_pdf)

    effects = (
        JOBS["tier_shock_effects"](spark, awkward).where("effect IS NOT NULL").collect()
    )
    assert len(effects) == 12
    for row in effects:
        mean, influence = compute_mean_and_county_influence(
            row.income_tier, row.outcome
        )
        control_mean, control_influence = compute_mean_and_county_influence(
            "Tier 4: $100k+", row.outcome
        )
        std_error = np.linalg.norm(influence.sub(control_influence, fill_value=0))
        assert (row.effect, row.std_error) == pytest.approx(
            (mean - control_mean, std_error)
        )


def test_reports_accept_any_summary_measure(spark, golden):
    def run_report(job):
        return JOBS[job](spark, golden, measures=["total_households"])

    assert run_report("pivot_vintages").columns[2:] == [
        f"total_households_{y}" for y in (2019, 2020)
    ]
    overall_df = run_report("vintage_change").where(
        "income_tier = 'All tiers' AND acs_year = 2020"
    )
    assert collect_tuples(overall_df.select("value", "previous_value")) == [(320, 841)]
    assert collect_tuples(run_report("tier_disparity"))[0] == (
        2019,
        "total_households",
        160,
        160,
        1,
    )
    with pytest.raises(ValueError, match="happiness"):
        JOBS["compare_measures"](spark, golden, measures=["happiness"])
