"""Tests for quality checks and statistics that have no exact SQL reference result."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from blocklens.operators import checks, profiling
from blocklens.operators.inference import bootstrap_tier_intervals
from blocklens.plans import quality, statistics, steps
from blocklens.specs import spec_sql
from tests.support import make_df, run_sql, run_spec, collect_tuples


@pytest.mark.parametrize(
    ("job", "whole"),
    [(quality.fact_preview, "scored_fact"), (steps.preview, "scan_table")],
)
def test_preview_returns_five_rows_from_full_result(spark, awkward, empty, job, whole):
    preview_rows = collect_tuples(job(spark, awkward))
    assert len(preview_rows) == 5
    assert Counter(preview_rows) <= Counter(collect_tuples(run_spec(whole, awkward)))
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize(("copies", "shown"), [(3, 3), (10**12, 5)])
def test_preview_includes_duplicates_up_to_limit(spark, copies, shown):
    counted_df = make_df(spark, "name string, copies long", [("a", copies)])
    assert collect_tuples(checks.preview(counted_df)) == [("a",)] * shown


@pytest.mark.parametrize("tables", ["large", "awkward", "empty"])
def test_approx_area_counts_are_within_tolerance(spark, request, tables):
    source = request.getfixturevalue(tables)
    estimates = collect_tuples(quality.approx_area_counts(spark, source))
    assert len(estimates) == 11
    for table, row_count, *approx_counts in estimates:
        count_exprs = ", ".join(
            f"count(DISTINCT census_block_group[:{n}])" for n in (99, 11, 5)
        )
        ((total_rows, *exact_counts),) = collect_tuples(
            run_sql(source, f"SELECT count(*), {count_exprs} FROM {table}")
        )
        assert row_count == total_rows
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_approx_area_counts_ignore_duplicates_and_partitioning(spark):
    keys = spark.range(60_000, numPartitions=1).selectExpr(
        "string(id * 7) AS census_block_group"
    )
    tables = {"once": keys, "twice": keys.union(keys).repartition(5)}
    original, duplicated = collect_tuples(profiling.approx_area_counts(tables))
    assert original[2:] == duplicated[2:]


def test_column_pattern_is_case_sensitive(spark, golden):
    matching = quality.column_profile(spark, golden, like="b25070e%").select(
        "column_name"
    )
    assert set(collect_tuples(matching)) == {
        ("b25070e1",),
        ("b25070e9",),
        ("b25070e10",),
    }
    assert quality.column_profile(spark, golden, like="B25070%").count() == 0


def test_profiling_handles_wide_tables(spark):
    wide_df = spark.createDataFrame(
        pa.table({f"b25001e{n}": [n, None] for n in range(1000)})
    )
    assert collect_tuples(profiling.table_null_counts({"wide": wide_df})) == [
        ("wide", 2, 1000, 1000)
    ]
    assert collect_tuples(profiling.series_profile({"wide": wide_df})) == [
        ("wide", "b25001", 1000, 1000)
    ]


def test_bootstrap_matches_normal_approximation_on_large_groups(spark, large):
    expected = run_sql(
        large,
        f"""SELECT income_tier, acs_year, count(*), avg(adversity_score), stddev(adversity_score)
            FROM (SELECT DISTINCT * FROM ({spec_sql("scored_fact")})) GROUP BY ALL""",
    )
    intervals = collect_tuples(statistics.bootstrap_tier_intervals(spark, large))
    for actual, (*group, size, mean, stddev) in zip(
        intervals, collect_tuples(expected), strict=True
    ):
        std_error = stddev / math.sqrt(size)
        assert actual[:4] == (*group, size, pytest.approx(mean))
        assert actual[4:] == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=std_error / 2
        )


def test_bootstrap_is_deterministic_and_within_score_range(spark):
    rows = [("k", 2019, "single", 0.3)]
    rows += [(f"k{n}", 2019, "constant", 0.7) for n in range(3)]
    rows += [(f"k{n}", 2020, "spread", n / 10) for n in range(200)] * 2
    schema = "census_block_group string, acs_year int, income_tier string, adversity_score double"

    def compute_intervals(ordered_rows, seed):
        return collect_tuples(
            bootstrap_tier_intervals(make_df(spark, schema, ordered_rows), 400, seed)
        )

    constant, single, spread = compute_intervals(rows, seed=1)
    assert constant == ("constant", 2019, 3, 0.7, 0.7, 0.7)
    assert single == ("single", 2019, 1, 0.3, 0.3, 0.3)
    assert spread[2:4] == (200, 9.95)
    assert 0 < spread[4] < 9.95 < spread[5] < 19.9
    assert compute_intervals(rows[::-1], seed=1)[2] == spread
    assert compute_intervals(rows, seed=2)[2] != spread
    assert compute_intervals([], seed=1) == []
