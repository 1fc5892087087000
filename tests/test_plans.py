"""Tests for physical plan structure and for correctness under the plans used for large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from blocklens.cli import JOBS
from blocklens.operators.copies import (
    COPIES_PER_CHUNK,
    expand_in_parts,
    explode_with_copy_number,
)
from blocklens.plans.layers import Layers
from blocklens.sources.filesystem import Location
from blocklens.sources.tables import Table
from tests.census_data import dirty_census
from tests.support import executed_plan, make_df, collect_tuples

COUNTED_SCHEMA = "census_block_group string, acs_year int, copies long"


def test_fact_shuffles_each_table_once_and_broadcasts_only_county_lookup(spark, sample):
    plan = executed_plan(Layers(spark, sample).fact)
    assert plan.count("Exchange hashpartitioning") == 5
    assert plan.count("partial_count(1)") == 5
    assert plan.count("BroadcastExchange") == 1
    assert plan.count("FileScan") == 10
    assert not re.search("Python|Cartesian|NestedLoop|SortAggregate", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    plan = executed_plan(JOBS["labor_housing_means"](spark, sample))
    assert "GreaterThan(b23025e1,0)" in plan
    scanned_cols = set(re.findall(r"(b\d{5}[em]\d+):bigint", plan))
    assert scanned_cols == {
        "b23025e1",
        "b23025e2",
        "b23025e5",
        "b25070e1",
        "b25070e9",
        "b25070e10",
    }


def test_single_year_report_does_not_scan_other_years(spark, sample):
    assert "_2020.parquet" in executed_plan(JOBS["pivot_vintages"](spark, sample))
    assert "_2020.parquet" not in executed_plan(JOBS["baseline_table"](spark, sample))


def test_top_block_groups_applies_window_group_limit_before_shuffle(spark, sample):
    plan = executed_plan(JOBS["top_block_groups_by_county"](spark, sample))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_oversized_lookup_uses_salted_join_instead_of_broadcast(
    spark, sample, as_on_a_cluster
):
    plan = executed_plan(Layers(spark, sample).fact)
    assert re.search(r"SortMergeJoin \[county_code#\d+, salt#", plan)
    broadcast_inputs = re.findall(
        r"BroadcastExchange .*\n(?:\W*Filter .*\n)?\W*(\w+)", plan
    )
    assert set(broadcast_inputs) == {"TakeOrderedAndProject"}


def test_explode_distributes_copies_of_one_row_across_partitions(
    spark, as_on_a_cluster
):
    exploded_df = explode_with_copy_number(
        make_df(spark, COUNTED_SCHEMA, [("a", 2019, 1_000_001)])
    )
    sizes = [
        size
        for _, size in exploded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == exploded_df.select("copy_no").distinct().count() == 1_000_001
    assert max(sizes) < 250_000


def test_writing_fact_adds_no_shuffle(spark, sample):
    first_part = next(expand_in_parts(Layers(spark, sample).fact))
    assert executed_plan(first_part).count("Exchange hashpartitioning") == 5


@pytest.mark.parametrize("beyond", [0, 1, 2 * COPIES_PER_CHUNK + 1])
def test_writes_all_copies_beyond_first_chunk(spark, tmp_path, beyond):
    counted_rows = [
        ("a", 2019, COPIES_PER_CHUNK + beyond),
        ("b", 2019, 1),
        ("b", 2020, 3),
    ]
    parts = expand_in_parts(make_df(spark, COUNTED_SCHEMA, counted_rows))
    written_df = Table(Location(spark, str(tmp_path / "fact"))).replace_in_parts(
        parts, ["acs_year"]
    )
    assert (
        collect_tuples(written_df.groupBy(*written_df.columns).count()) == counted_rows
    )


def test_interrupted_multipart_write_leaves_table_incomplete(spark, tmp_path):
    def fail_after_first_part():
        yield spark.range(3)
        raise InterruptedError

    table = Table(Location(spark, str(tmp_path / "fact")))
    table.replace(spark.range(5))
    with pytest.raises(InterruptedError):
        table.replace_in_parts(fail_after_first_part())
    assert not table.is_complete()
    assert table.replace_in_parts([spark.range(3), spark.range(4)]).count() == 7


@pytest.mark.parametrize("job", ["oversample_minority", "bootstrap_tier_intervals"])
def test_random_sampling_is_deterministic_after_executor_loss(spark, sample, job):
    result = JOBS[job](spark, sample)
    before = sorted(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == before


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write skewed tables where one hot block group key accounts for a third of each table."""
    census = dirty_census(seed=11)
    for name, rows in census.rows.items():
        if name != "cbg_fips_codes":
            rows += [rows[0]] * (len(rows) // 2)
    return census.write(tmp_path_factory.mktemp("skewed"))
