"""Tests for table storage, exports and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blocklens.errors import ExportError, IncompleteTableError
from blocklens.plans.exports import export_dev_sample, export_fact
from blocklens.sources import exports
from blocklens.sources.filesystem import Location
from blocklens.sources.scratch import discard, materialize, get_checkpoint_dir
from blocklens.sources.tables import BatchedTable, Table, VersionedTable
from tests.census_data import EDGE_CASE_NAMES
from tests.support import assert_frames_equal, make_df, run_spec, collect_tuples


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error partway through a write."""
    return spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")


def test_read_rejects_partially_written_table(spark, location, failing):
    table = Table(location)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing)
    with pytest.raises(IncompleteTableError):
        table.read()


def test_replace_drops_old_partitions_despite_dynamic_overwrite_mode(
    spark, location, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = Table(location)
    table.replace(make_df(spark, "year int, id long", [(1, 1)]), ["year"])
    assert collect_tuples(
        table.replace(make_df(spark, "year int, id long", [(2, 2)]), ["year"])
    ) == [(2, 2)]


def test_replace_partition_is_atomic(spark, location, failing):
    def make_batch(*rows):
        return make_df(spark, "id long, year int", rows)

    table = Table(location)
    table.replace_partition(make_batch((1, 2019)), "year", 2019)
    table.replace_partition(make_batch((2, 2020), (3, 2019)), "year", 2020)
    with pytest.raises(Exception, match="stopped"):
        table.replace_partition(failing.selectExpr("id", "2020 AS year"), "year", 2020)
    assert collect_tuples(table.read()) == [(1, 2019), (2, 2020)]
    assert collect_tuples(table.replace_partition(make_batch(), "year", 2019)) == [
        (2, 2020)
    ]


def test_replace_partition_rejects_partially_written_table(spark, location):
    df = make_df(spark, "id long, year int", [(1, 2019), (2, 2020)])
    Table(location).replace(df, ["year"])
    Path(location.path, "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        Table(location).replace_partition(df, "year", 2020)


def test_failed_commit_leaves_versioned_table_unchanged(spark, location, failing):
    table = VersionedTable(location)
    assert table.version() is None
    table.commit(spark.range(1))
    table.commit(table.read().selectExpr("id + 1 AS id"))
    with pytest.raises(Exception, match="stopped"):
        table.commit(failing)
    assert (table.version(), collect_tuples(table.read())) == (1, [(1,)])
    assert collect_tuples(table.commit(table.read().selectExpr("id + 1 AS id"))) == [
        (2,)
    ]
    with pytest.raises(ValueError, match="already at version 2"):
        table.commit(spark.range(1), version=1)


def test_batched_table_ignores_duplicate_and_uncommitted_batches(spark, location):
    table = BatchedTable(location)
    schema = spark.range(1).schema
    assert table.read(schema).count() == 0
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    Table(location / "batch=2").replace(spark.range(2, 3))
    assert collect_tuples(table.read(schema)) == [(0,), (1,)]


def make_stub_session(master, conf):
    """Build a minimal SparkSession stub for resolving the checkpoint directory."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark).uri).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(checkpoint_dir) for file in files
    )


def test_only_scratch_tables_can_be_discarded(spark, location):
    scratch_df = materialize(spark.range(3))
    stored_df = Table(location).replace(spark.range(3))
    scratch_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
    discard(scratch_df)
    with pytest.raises(KeyError):
        discard(stored_df)
    assert not scratch_dir.exists() and stored_df.count() == 3


def test_checkpoint_dir_uses_configured_path():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session).path == "hdfs:///shared"


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    session = make_stub_session("local[8]", {})
    assert Path(get_checkpoint_dir(session).path).is_dir()
    assert get_checkpoint_dir(session).path == get_checkpoint_dir(session).path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, {}))


# Synthetic strings, biased toward characters that need special handling in CSV.
texts = st.none() | st.text(alphabet=" ,\"\\\r\n\t#'Nnul\0\ufeffé郡😀") | st.text()


@given(
    st.lists(
        st.tuples(texts, st.none() | st.floats(), texts), min_size=150, max_size=200
    )
)
def test_csv_round_trip_preserves_strings_and_doubles(spark, location, rows):
    rows = rows + [(name, None, name) for name in EDGE_CASE_NAMES]
    original_df = make_df(spark, "first string, number double, last string", rows)
    assert collect_tuples(exports.export_rows(original_df, location)) == collect_tuples(
        original_df
    )


def test_read_export_fails_on_malformed_record(spark, location):
    schema = exports.export_rows(spark.range(3), location).schema
    # Inject a deliberately malformed record.
    Path(location.path, "extra.csv").write_text("id\nnot a number\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        exports.read_export(location, schema).collect()


def test_export_fails_when_read_back_is_missing_rows(spark, location, monkeypatch):
    original_read = exports.read_export
    monkeypatch.setattr(
        exports, "read_export", lambda *args: original_read(*args).filter("id > 0")
    )
    with pytest.raises(ExportError):
        exports.export_rows(spark.range(3), location)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_export_overwrites_previous_export(
    spark, awkward, golden, tmp_path, file_format
):
    for source in (awkward, golden):
        exported_df = export_fact(
            spark, source, file_format=file_format, target=str(tmp_path)
        )
    assert_frames_equal(exported_df, run_spec("scored_fact", golden))


def test_dev_sample_keeps_whole_block_groups_and_is_deterministic_per_seed(
    spark, sample
):
    sampled_rows = collect_tuples(export_dev_sample(spark, sample))
    fact_rows = list(dict.fromkeys(collect_tuples(run_spec("scored_fact", sample))))
    sampled_keys = {row[0] for row in sampled_rows}
    assert sampled_rows == [row for row in fact_rows if row[0] in sampled_keys]
    expected_count = 0.05 * len({row[0] for row in fact_rows})
    assert abs(len(sampled_keys) - expected_count) < 4 * expected_count**0.5
    for state in {row[2] for row in fact_rows}:
        state_keys = {row[0] for row in fact_rows if row[2] == state}
        assert (
            abs(len(state_keys & sampled_keys) - 0.05 * len(state_keys))
            <= 5 * (0.05 * len(state_keys)) ** 0.5 + 2
        )
    assert collect_tuples(export_dev_sample(spark, sample)) == sampled_rows
    assert collect_tuples(export_dev_sample(spark, sample, seed=1)) != sampled_rows
