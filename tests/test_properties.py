"""Property-based tests for invariants that hold across model layers for any census input."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from blocklens.config import DEFAULT_MODEL
from blocklens.operators.fact import OUTCOME_COLUMNS, with_score
from blocklens.plans.layers import Layers
from tests.census_data import BRACKETS, DEFAULT_CELL_VALUES, Census
from tests.support import make_df, collect_tuples

counts = st.none() | st.integers(-10, 300) | st.integers(0, 200_000)
cells = st.dictionaries(
    st.sampled_from([c for row in DEFAULT_CELL_VALUES.values() for c in row]), counts
)
grains = st.tuples(st.integers(0, 30), st.sampled_from(DEFAULT_MODEL.years))


@given(st.dictionaries(grains, cells, min_size=15))
def test_bands_counts_and_grain_reconcile_across_layers(
    spark, tmp_path_factory, block_groups
):
    census = Census()
    census.county("AA", "1", "001", "Alpha")
    for group_id in {group_id for group_id, _ in block_groups}:
        census.place(f"01001{group_id:07}")
    for (group_id, year), overrides in block_groups.items():
        census.block_group(f"01001{group_id:07}", year, **overrides)
    layers = Layers(spark, census.write(tmp_path_factory.mktemp("drawn")))

    for row in layers.income.collect():
        raw = (
            DEFAULT_CELL_VALUES["b19"]
            | block_groups[int(row.census_block_group[5:]), row.acs_year]
        )
        band_total = sum(row[band] for band in DEFAULT_MODEL.income.summed)
        assert band_total == sum(raw[cell] or 0 for cell in BRACKETS)

    fact = layers.fact.collect()
    summary = layers.summary.collect()
    assert all(row.copies == 1 for row in fact)
    assert len({row[:2] for row in fact}) == len(fact)
    expected_counts = Counter((row.income_tier, row.acs_year) for row in fact)
    assert {row[:2]: row.cbg_count for row in summary} == expected_counts
    assert all(
        row.high_risk_cbg_count + row.low_risk_cbg_count == row.cbg_count
        for row in summary
    )


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(1, 40)), min_size=300))
def test_score_is_non_decreasing_in_each_rate(spark, increments):
    hundredths, rows = [0, 0, 0], []
    for rate_index, increment in increments:
        hundredths[rate_index] += increment
        rows.append([value / 100 for value in hundredths])
    rates = make_df(
        spark, ", ".join(f"{name} double" for name in OUTCOME_COLUMNS[:3]), rows
    )
    scores = with_score(rates, DEFAULT_MODEL.scoring).select("adversity_score")
    assert collect_tuples(scores, ordered=True) == collect_tuples(scores)
