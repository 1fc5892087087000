"""Intermediate results, materialized in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from blocklens.sources.filesystem import Location, TemporaryFolder

_SINGLE_MACHINE = re.compile(r"local(\[.*\])?")

_scratch_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not _SINGLE_MACHINE.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blocklens-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads from it.

    This truncates the lineage and gives downstream joins accurate size statistics. The table is
    kept until `discard` is called or the application exits.
    """
    spark = rows.sparkSession
    temp_dir = get_checkpoint_dir(spark).temporary_child("blocklens-rows")
    rows.write.parquet(temp_dir.path, mode="append")
    materialized_df = spark.read.schema(rows.schema).parquet(temp_dir.path)
    _scratch_folders[materialized_df] = temp_dir
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        _scratch_folders.pop(df).remove()
