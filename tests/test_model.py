"""Tests for the staging views and marts, checked against hand-computed results."""

import logging
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from blocklens.config import DEFAULT_MODEL, Scoring, Tiers
from blocklens.errors import MissingCellsError
from blocklens.operators import fact as fact_operators
from blocklens.plans import marts, quality, staging, statistics
from tests.census_data import BRACKETS, Census, golden_census
from tests.support import run_spec, collect_tuples

TIER_1, TIER_2, TIER_3, TIER_4 = DEFAULT_MODEL.tiers.labels
SCORED_COLUMNS = (
    "census_block_group",
    "acs_year",
    "income_tier",
    *fact_operators.OUTCOME_COLUMNS,
    "risk_label",
)


def test_fact_applies_boundary_null_and_intermediate_rounding_rules(spark, golden):
    assert collect_tuples(marts.scored_fact(spark, golden).select(*SCORED_COLUMNS)) == [
        ("010010000001", 2019, TIER_1, 15.0, 40.0, 25.0, 50.0, "High Risk"),
        ("010010000001", 2020, TIER_1, 45.41, 0.0, 0.0, 50.0, "High Risk"),
        ("010010000002", 2019, TIER_2, 14.38, 25.0, 5.0, 29.5, "Low Risk"),
        ("010010000002", 2020, TIER_1, 45.4, 0.0, 0.0, 49.9, "Low Risk"),
        ("010010000003", 2019, TIER_2, None, None, 5.0, 3.4, "Low Risk"),
        ("360610000004", 2019, TIER_3, None, 25.0, 2.0, 11.7, "Low Risk"),
        ("360610000005", 2019, TIER_3, 3.33, 0.0, 0.0, 3.7, "Low Risk"),
        ("360610000006", 2019, TIER_4, 100.0, 100.0, 100.0, 219.3, "High Risk"),
    ]


def test_summary_averages_rounded_values_and_skips_nulls(spark, golden):
    assert collect_tuples(marts.national_summary(spark, golden), ordered=True) == [
        (
            TIER_1,
            2019,
            1,
            24999,
            160,
            15.0,
            15,
            40.0,
            40,
            30,
            25.0,
            50,
            1,
            0,
            100.0,
            50.0,
        ),
        (
            TIER_2,
            2019,
            2,
            37500,
            211,
            14.38,
            23,
            25.0,
            50,
            30,
            5.0,
            55,
            0,
            2,
            0.0,
            16.5,
        ),
        (TIER_3, 2019, 2, 75000, 310, 3.33, 10, 12.5, 20, 20, 1.0, 8, 0, 2, 0.0, 7.7),
        (
            TIER_4,
            2019,
            1,
            100000,
            160,
            100.0,
            100,
            100.0,
            10,
            5,
            100.0,
            100,
            1,
            0,
            100.0,
            219.3,
        ),
        (TIER_1, 2020, 2, 20001, 320, 45.41, 9081, 0.0, 0, 0, 0.0, 0, 1, 1, 50.0, 50.0),
    ]


@pytest.mark.parametrize(
    ("job", "rows", "reported"),
    [
        (staging.income_brackets, 15, "has 1 null medians"),
        (
            staging.labor_housing,
            14,
            "acs_year=2020, cbg_count=2, avg_unemployment=45.41",
        ),
        (staging.health_geo, 13, "covers 2 states"),
    ],
)
def test_staging_registers_temp_view_and_logs_stats(
    spark, golden, caplog, job, rows, reported
):
    with caplog.at_level(logging.INFO, logger="blocklens"):
        job(spark, golden)
    assert spark.catalog.getTable(job.__name__).isTemporary
    assert spark.table(job.__name__).count() == rows
    assert f"has {rows} rows" in caplog.text
    assert reported in caplog.text


def test_views_can_be_queried_by_name(spark, golden):
    statement = "SELECT income_tier FROM income_brackets WHERE median_hh_income IS NULL"
    assert collect_tuples(staging.query_views(spark, golden, statement=statement)) == [
        (TIER_4,)
    ]


def test_audit_reports_reason_for_each_dropped_row(spark, golden):
    dropped = collect_tuples(quality.dropped_rows_audit(spark, golden))
    assert {key[-2:]: reason for key, _, reason, _ in dropped} == {
        "09": "no_median",
        "10": "few_households",
        "11": "no_households",
        "12": "no_labor",
        "13": "no_housing",
        "14": "no_insurance",
        "15": "no_county",
        "16": "no_centroid",
    }


@pytest.fixture
def one_block_group():
    census = Census()
    census.county("AA", "1", "001", "Alpha")
    census.place("010010000001")
    census.block_group("010010000001", **dict(zip(BRACKETS, range(1, 17))))
    return census


def test_sixteen_brackets_aggregate_into_four_bands(spark, one_block_group, tmp_path):
    row = staging.income_brackets(spark, one_block_group.write(tmp_path)).first()
    assert row[4:8] == (10, 35, 33, 58)


def test_duplicates_fan_out_through_all_joins(spark, one_block_group, tmp_path):
    copies = {
        "b19_2019": 2,
        "b23_2019": 3,
        "b25_2019": 5,
        "b27_2019": 7,
        "geographic_data": 101,
    }
    for table, count in copies.items():
        one_block_group.rows[f"cbg_{table}"] *= count
    fact = marts.scored_fact(spark, one_block_group.write(tmp_path))
    assert (fact.count(), fact.distinct().count()) == (2 * 3 * 5 * 7 * 101, 1)


def test_score_margin_combines_all_three_rate_margins(spark, one_block_group, tmp_path):
    row = statistics.score_margins(spark, one_block_group.write(tmp_path)).first()
    unemployment = (4**2 - 0.15**2 * 9**2) * 1.1**2
    rent = (3**2 + 4**2 - 0.4**2 * 8**2) * 0.4125**2
    uninsured = (6**2 + 8**2 - 0.25**2 * 20**2) * (0.68 / 2) ** 2
    assert row.score_margin == pytest.approx((unemployment + rent + uninsured) ** 0.5)
    assert row.label_is_firm is False


def test_extreme_counts_do_not_lose_precision(spark, one_block_group, tmp_path):
    one_block_group.rows["cbg_b23_2019"][0] |= {"b23025e2": 138, "b23025e5": 10**12 + 1}
    one_block_group.rows["cbg_b19_2019"][0] |= {"b19001e2": 10**12}
    source = one_block_group.write(tmp_path)
    row = marts.scored_fact(spark, source).first()
    assert (row.unemployment_rate_pct, row.adversity_score) == (
        724637681160.14,
        797101449309.7,
    )
    exposure = statistics.household_band_exposure(spark, source)
    assert {band.weighted_adversity_score for band in exposure.collect()} == {
        row.adversity_score
    }


def test_fact_built_from_staging_views_matches_spec(spark, awkward):
    views = (staging.income_brackets, staging.labor_housing, staging.health_geo)
    fact = fact_operators.scored_fact(*(view(spark, awkward) for view in views))
    expanded = [row[:-1] for row in collect_tuples(fact) for _ in range(row[-1])]
    assert expanded == collect_tuples(run_spec("scored_fact", awkward))


def test_weights_tiers_threshold_and_cells_are_configurable(spark, golden):
    only_severe = {
        **DEFAULT_MODEL.renters.summed,
        "rent_burdened_30_plus": ["b25070e10"],
    }
    model = replace(
        DEFAULT_MODEL.for_years(2019),
        scoring=Scoring(threshold=37.5).with_weights([0, 1, 0]),
        tiers=Tiers(bounds=(30_000,), labels=("Poorer", "Richer")),
        min_households=49,
        renters=replace(DEFAULT_MODEL.renters, summed=only_severe),
    )
    fact = marts.scored_fact(spark, golden, model=model).filter("hh_total = 50")
    assert collect_tuples(fact.select(*SCORED_COLUMNS)) == [
        ("010010000010", 2019, "Poorer", 15.0, 30.0, 25.0, 37.5, "High Risk")
    ]


def test_source_column_names_are_case_insensitive(spark, golden, tmp_path):
    census = golden_census()
    for name in census.schemas:
        table = census.table(name)
        uppercased = table.rename_columns(
            [column.upper() for column in table.column_names]
        )
        pq.write_table(uppercased, tmp_path / f"{name}.parquet")
    fact = marts.scored_fact(spark, str(tmp_path))
    assert fact.columns == fact_operators.FACT_SCHEMA.names
    assert collect_tuples(fact) == collect_tuples(run_spec("scored_fact", golden))


def test_missing_column_error_names_table_and_column(spark, tmp_path):
    census = golden_census()
    del census.schemas["cbg_b25_2020"]["b25070e9"]
    with pytest.raises(MissingCellsError, match="cbg_b25_2020.*b25070e9"):
        staging.labor_housing(spark, census.write(tmp_path))
