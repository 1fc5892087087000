"""Tests that rates and scores stay exact for extreme cell values."""

import pytest

from blocklens.plans import marts, sensitivity
from tests.census_data import Census
from tests.support import collect_tuples


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fact_handles_extreme_values_without_overflow(spark, configure, tmp_path, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    census = Census()
    census.county("AA", "01", "001", "Alpha")
    counts = [(2 * 10**11, 1), (23 * 10**15, 160 * 10**15), (-(2**63), 1)]
    for i, (unemployed, labor_force) in enumerate(counts):
        census.block_group(f"01001000000{i}", b23025e5=unemployed, b23025e2=labor_force)
        census.place(f"01001000000{i}")
    source = census.write(tmp_path)

    fact = marts.scored_fact(spark, source)
    assert collect_tuples(
        fact.select("unemployment_rate_pct", "adversity_score", "risk_label")
    ) == [
        (-100.0 * 2**63, pytest.approx(-110.0 * 2**63, rel=1e-15), "Low Risk"),
        (14.38, 49.3, "Low Risk"),
        (2e13, 22_000_000_000_033.5, "High Risk"),
    ]
    drivers = sensitivity.score_drivers(spark, source).filter("adversity_score > 100")
    points = drivers.select("unemployment_points", "main_driver")
    assert collect_tuples(points) == [(2.2e13, "unemployment")]
