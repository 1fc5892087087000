"""Tests for warehouse refreshes: reruns, failure recovery, incremental loads and upserts."""

from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blocklens.cli import JOBS
from blocklens.config import DEFAULT_MODEL
from blocklens.errors import (
    IncompleteTableError,
    MissingCellsError,
    SettingsMismatchError,
    UnsafeTargetError,
)
from blocklens.operators import summary
from blocklens.operators.change import PROFILE_COLUMNS, upsert_profile
from blocklens.plans import catalog, marts, refresh, staging
from blocklens.plans.layers import Layers
from blocklens.sources.census import source_table_names
from tests.census_data import golden_census
from tests.support import (
    assert_frames_equal,
    executed_plan,
    make_df,
    run_spec,
    collect_tuples,
)


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*"))


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("warehouse"))
    refresh.full_refresh(spark, awkward, target=target)
    return target


@pytest.mark.parametrize(
    "job",
    ["block_group_change", "tier_transitions", "urban_area_outcomes", "model_features"],
)
def test_string_aggregations_avoid_sort_aggregate(spark, awkward, refreshed, job):
    for source in (awkward, refreshed):
        assert "SortAggregate" not in executed_plan(JOBS[job](spark, source))


def test_jobs_read_stored_marts_from_warehouse(spark, refreshed):
    for job, mart in [
        ("risk_split", "scored_fact"),
        ("tier_disparity", "national_summary"),
    ]:
        files = JOBS[job](spark, refreshed).inputFiles()
        assert files and all(f"/marts/{mart}/" in file for file in files)


def test_settings_mismatch_bypasses_stored_marts_and_rejects_loads(
    spark, awkward, refreshed
):
    model = replace(
        DEFAULT_MODEL, scoring=DEFAULT_MODEL.scoring.with_weights([0, 0, 1])
    )
    display_job = JOBS["summary_display"]
    reweighted = collect_tuples(display_job(spark, refreshed, model=model))
    assert reweighted == collect_tuples(display_job(spark, awkward, model=model))
    assert reweighted != collect_tuples(display_job(spark, refreshed))
    with pytest.raises(SettingsMismatchError):
        refresh.load_vintage(spark, awkward, target=refreshed, model=model)


@pytest.mark.parametrize("restage", [refresh.full_refresh])
def test_restaging_inputs_invalidates_marts(
    spark, golden, awkward, tmp_path, monkeypatch, restage
):
    def interrupt(*_):
        raise InterruptedError

    refresh.full_refresh(spark, golden, target=str(tmp_path))
    monkeypatch.setattr(Layers, "store_joins", interrupt)
    with suppress(InterruptedError):
        restage(spark, awkward, target=str(tmp_path))
    assert_frames_equal(
        JOBS["qa_checks"](spark, str(tmp_path)), run_spec("qa_checks", awkward)
    )


def test_incomplete_summary_fails_qa_check(spark, golden, tmp_path, monkeypatch):
    def summarize_2019_only(fact_df):
        return original_summarize(fact_df.filter("acs_year = 2019"))

    original_summarize = summary.national_summary
    monkeypatch.setattr(summary, "national_summary", summarize_2019_only)
    refresh.full_refresh(spark, golden, target=str(tmp_path))
    warehouse_checks_df = JOBS["qa_checks"](spark, str(tmp_path))
    monkeypatch.setattr("blocklens.plans.layers.national_summary", summarize_2019_only)
    for checks_df in (warehouse_checks_df, JOBS["qa_checks"](spark, golden)):
        assert ("summary_cbg_total", 6, 8, False) in collect_tuples(checks_df)


def test_catalog_objects_persist_after_source_database_is_dropped(
    spark, awkward, tmp_path
):
    spark.sql("CREATE DATABASE shared")
    for name, published_name in source_table_names([2019, 2020], map_year=2020).items():
        spark.catalog.createTable(
            f"shared.`{published_name}`", f"{awkward}/{name}.parquet"
        )
    for _ in range(2):
        inventory_df = catalog.refresh_catalog(spark, "shared", target=str(tmp_path))
    spark.sql("DROP DATABASE shared CASCADE")

    assert inventory_df.count() == 17
    for row in inventory_df.filter("source_name IS NULL").collect():
        expected = run_spec(row.object_name, awkward)
        catalog_df = spark.table(f"{row.area}.{row.object_name}")
        assert_frames_equal(catalog_df.select(expected.schema.names), expected)
        assert row.object_type == {"staging": "view", "marts": "table"}[row.area]
        assert (row.row_count, row.column_count) == expected.shape
        assert row.null_cells == sum(column.null_count for column in expected.columns)


def test_rebuilds_only_years_with_changed_rows(spark, tmp_path):
    census = golden_census()
    target = str(tmp_path / "warehouse")

    def run_refresh():
        source = census.write(tmp_path / "source")
        change_stats = collect_tuples(
            refresh.refresh_changed_years(spark, source, target=target)
        )
        assert_frames_equal(
            Layers(spark, target).stored_summary, run_spec("national_summary", source)
        )
        return change_stats

    assert run_refresh() == [(2019, True, 6, 2, 6, 0), (2020, True, 2, 1, 2, 0)]
    census.rows["cbg_b19_2019"].reverse()
    census.rows["cbg_b23_2020"][0]["b23025e5"] = None
    assert run_refresh() == [(2019, False, 6, 2, 0, 0), (2020, True, 2, 0, 1, 1)]


def test_refresh_reads_corrected_table_from_separate_path(spark, golden, tmp_path):
    def run_refresh(source):
        return collect_tuples(
            refresh.refresh_changed_years(spark, source, target=target)
        )

    census = golden_census()
    target = str(tmp_path / "warehouse")
    census.rows["cbg_b23_2020"][0]["b23025e5"] = None
    census.rows["cbg_b23_2020"] += [census.rows["cbg_b23_2020"][0]] * 2
    corrected = census.write(tmp_path / "corrected")
    paths = {path.stem: str(path) for path in Path(golden).glob("*.parquet")}

    assert run_refresh(golden) == [(2019, True, 6, 2, 6, 0), (2020, True, 2, 1, 2, 0)]
    paths["cbg_b23_2020"] = f"{corrected}/cbg_b23_2020.parquet"
    assert run_refresh(paths) == [(2019, False, 6, 2, 0, 0), (2020, True, 4, 0, 3, 1)]
    assert_frames_equal(
        Layers(spark, target).stored_summary, run_spec("national_summary", corrected)
    )


def test_rejects_target_directory_with_unmanaged_content(spark, golden, tmp_path):
    (tmp_path / "marts").mkdir()
    with pytest.raises(UnsafeTargetError):
        marts.scored_fact(spark, golden, target=str(tmp_path))
    assert list(tmp_path.rglob("*")) == [tmp_path / "marts"]


def test_interrupted_refresh_resumes_without_source_files(
    spark, golden, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    source = golden_census().write(tmp_path / "source")
    target = str(tmp_path / "warehouse")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(marts, "store_checked_fact", interrupt)
        refresh.full_refresh(spark, source, target=target)
    assert list_data_files(f"{target}/marts") == []

    for table_path in Path(source).iterdir():
        table_path.unlink()
    inventory_df = refresh.full_refresh(spark, source, target=target)
    assert_frames_equal(inventory_df, run_spec("full_refresh", golden))
    assert_frames_equal(Layers(spark, target).fact, run_spec("scored_fact", golden))


def test_refresh_restages_only_changed_or_incomplete_tables(spark, tmp_path):
    census = golden_census()
    source = census.write(tmp_path / "source")
    target = tmp_path / "warehouse"
    refresh.full_refresh(spark, source, target=str(target))
    files_before = {
        path.stem: list_data_files(path) for path in (target / "staging").iterdir()
    }

    census.rows["cbg_b19_2020"] *= 2
    pq.write_table(census.table("cbg_b19_2020"), f"{source}/cbg_b19_2020.parquet")
    files_before["cbg_b23_2019"][0].unlink()
    (target / "staging" / "cbg_b25_2019.parquet" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError, match="cbg_b25_2019"):
        staging.owner_burden(spark, str(target))
    inventory_df = refresh.full_refresh(spark, source, target=str(target))

    assert_frames_equal(inventory_df, run_spec("full_refresh", source))
    files_after = {
        path.stem: list_data_files(path) for path in (target / "staging").iterdir()
    }
    restaged = {name for name in files_after if files_after[name] != files_before[name]}
    assert restaged == {"cbg_b19_2020", "cbg_b23_2019", "cbg_b25_2019"}


def test_missing_column_fails_refresh_before_any_write(spark, refreshed, tmp_path):
    census = golden_census()
    del census.schemas["cbg_b27_2019"]["b27010e33"]
    files_before = list_data_files(refreshed)
    with pytest.raises(MissingCellsError, match="cbg_b27_2019.*b27010e33"):
        refresh.full_refresh(spark, census.write(tmp_path), target=refreshed)
    assert list_data_files(refreshed) == files_before


def test_loads_new_year_without_reprocessing_other_years(spark, golden, tmp_path):
    target = str(tmp_path / "warehouse")
    refresh.full_refresh(spark, golden, target=target)
    files_before = list_data_files(f"{target}/marts/scored_fact")

    source_dir = tmp_path / "delivery"
    source_dir.mkdir()
    for path in Path(golden).iterdir():
        if "2019" not in path.name:
            pq.write_table(
                pq.read_table(path), source_dir / path.name.replace("2020", "2021")
            )
    year_stats_df = refresh.load_vintage(
        spark, str(source_dir), year=2021, target=target
    )

    assert collect_tuples(year_stats_df) == [
        (2019, 6, 2, 841),
        (2020, 2, 1, 320),
        (2021, 2, 1, 320),
    ]
    assert set(files_before) < set(list_data_files(f"{target}/marts/scored_fact"))
    layers = Layers(spark, target, DEFAULT_MODEL.for_years(2021))
    assert layers.stored_summary is None
    assert collect_tuples(layers.summary.select("acs_year", "cbg_count")) == [(2021, 2)]


def test_appends_with_retries_produce_complete_fact_table(spark, awkward, tmp_path):
    refresh.append_vintage(
        spark, awkward, loads=[2020, 2019, 2020], target=str(tmp_path)
    )
    assert_frames_equal(
        Layers(spark, str(tmp_path)).fact, run_spec("scored_fact", awkward)
    )


def test_profile_upsert_handles_out_of_order_years_across_runs(
    spark, awkward, tmp_path
):
    for years in ([2020], [2019, 2020]):
        profile_df = refresh.upsert_current_profile(
            spark, awkward, deliveries=years, target=str(tmp_path)
        )
    assert_frames_equal(profile_df, run_spec("upsert_current_profile", awkward))


def test_profile_upsert_overwrites_values_only_for_newer_year(spark):
    def make_batch(year, value):
        columns = ", ".join(f"{name} string" for name in PROFILE_COLUMNS)
        row = ("k", year, *[value] * len(PROFILE_COLUMNS))
        return make_df(
            spark, f"census_block_group string, acs_year int, {columns}", [row] * 2
        )

    profile_df, snapshots = None, []
    for year, value in [
        (2020, "first"),
        (2020, "same year"),
        (2019, "older"),
        (2021, None),
    ]:
        profile_df = upsert_profile(profile_df, make_batch(year, value))
        snapshots += collect_tuples(
            profile_df.select("first_year", "acs_year", "state")
        )
    assert snapshots == [(2020, 2020, "first")] * 2 + [
        (2019, 2020, "first"),
        (2019, 2021, None),
    ]
