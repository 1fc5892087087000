"""Tests that projection and lookup steps preserve rows with a zero or null census universe."""

import pytest

from blocklens.plans import steps
from tests.census_data import Census
from tests.support import collect_tuples

LOWEST_INCOME_TIER = "Tier 1: Under $25k"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    census = Census()
    census.county("AA", "01", "001", "Alpha")
    for index, universe in enumerate([200, 0, None]):
        geoid = f"01001000000{index}"
        census.block_group(
            geoid, b19001e1=universe, b23025e1=universe, b27010e1=universe
        )
        census.place(geoid)
    return census.write(tmp_path_factory.mktemp("universes"))


@pytest.mark.parametrize(
    ("step", "column", "expected"),
    [
        (steps.rename_cells, "pop_16_and_over", [200, 0, None]),
        (steps.sum_cells, "hh_in_brackets", [160] * 3),
        (steps.collapse_brackets, "hh_25k_to_50k", [50] * 3),
        (steps.assign_tier, "income_tier", [LOWEST_INCOME_TIER] * 3),
        (steps.unemployment_rate, "unemployment_rate_pct", [15.0] * 3),
        (steps.uninsured_rate, "uninsured_rate_pct", [25.0, None, None]),
        (steps.attach_county, "county", ["Alpha"] * 3),
        (steps.attach_centroid, "latitude", [30.0] * 3),
        (steps.filter_universe, "b19001e1", [200]),
        (steps.join_topics, "income_tier", [LOWEST_INCOME_TIER]),
    ],
)
def test_only_filtering_steps_drop_zero_or_null_universe(
    spark, source, step, column, expected
):
    rows = collect_tuples(step(spark, source).select("census_block_group", column))
    assert [value for _, value in rows] == expected
