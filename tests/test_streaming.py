"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blocklens.config import DEFAULT_MODEL
from blocklens.errors import SettingsMismatchError
from blocklens.session import STATE_STORE_SETTINGS
from blocklens.sources.tables import Table
from blocklens.streaming import jobs
from tests.census_data import dirty_census
from tests.support import assert_frames_equal, run_spec

STREAMED_SUBJECTS = {
    "stream_scored_fact": ["b19"],
    "stream_national_summary": ["b19"],
    "stream_labor_housing": ["b23", "b25"],
}


class IncrementalSource:
    """A file source that delivers the given subjects' rows in three randomly split batches."""

    def __init__(self, source_dir: Path, subjects):
        self.source = str(source_dir)
        self._census = dirty_census(size=300)
        self._parts = {}
        rng = random.Random(5)
        source_dir.mkdir()
        for name, rows in self._census.rows.items():
            if name[4:7] in subjects:
                (source_dir / f"{name}.parquet").mkdir()
                rng.shuffle(rows)
                self._parts[name] = [rows[part_index::3] for part_index in range(3)]
            else:
                pq.write_table(self._census.table(name), source_dir / f"{name}.parquet")

    def deliver(self, part_index: int, days_old: int = 0):
        for name, parts in self._parts.items():
            temp_path = Path(self.source, f"{name}.parquet", "_arriving")
            pq.write_table(self._census.table(name, parts[part_index]), temp_path)
            os.utime(temp_path, (time.time() - days_old * 86_400,) * 2)
            temp_path.rename(temp_path.with_name(f"part-{part_index}.parquet"))


def delete_last_commit(target: Path):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = next(target.glob("streams/*/commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in commits_dir.iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def test_deduplicates_redelivered_rows_without_broadcast(
    spark, tmp_path, as_on_a_cluster
):
    feed = IncrementalSource(tmp_path / "in", ["b23", "b25"])
    target = str(tmp_path / "out")
    feed.deliver(0)
    expected = run_spec("stream_labor_housing", feed.source)
    assert_frames_equal(
        jobs.stream_labor_housing(spark, feed.source, target=target), expected
    )
    for file in list(Path(feed.source).glob("*/part-0.parquet")):
        file.with_name("again.parquet").write_bytes(file.read_bytes())
    assert_frames_equal(
        jobs.stream_labor_housing(spark, feed.source, target=target), expected
    )


@pytest.mark.parametrize("name", STREAMED_SUBJECTS)
def test_rejects_restart_with_changed_settings(spark, golden, tmp_path, name):
    job = getattr(jobs, name)
    job(spark, golden, target=str(tmp_path))
    changed_model = replace(DEFAULT_MODEL, labor=DEFAULT_MODEL.labor.unfiltered)
    with pytest.raises(SettingsMismatchError):
        job(spark, golden, target=str(tmp_path), model=changed_model)


def test_state_store_defaults_to_rocksdb(spark, golden, tmp_path, configure):
    configure(STATE_STORE_SETTINGS)
    for key in STATE_STORE_SETTINGS:
        spark.conf.unset(key)
    jobs.stream_labor_housing(spark, golden, target=str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in next(tmp_path.glob("streams/*/offsets/0")).read_text()
    )
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_SETTINGS)
