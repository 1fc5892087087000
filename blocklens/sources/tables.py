"""Parquet tables with writes that are safe to retry after a failure."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blocklens.errors import IncompleteTableError, SettingsMismatchError
from blocklens.functions.sql import quoted
from blocklens.sources.filesystem import Location

_SUCCESS_MARKER = "_SUCCESS"
_REPLACE_IN_PROGRESS = "being replaced"
_VERSION_FILE = "_VERSION"
_BATCH_MANIFEST_FILE = "_BATCHES"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@dataclass(frozen=True)
class Table:
    """A table that supports full and single-partition overwrites.

    A success marker is written after the data. It marks the table as complete and records the
    `settings` used to build it.
    """

    location: Location

    @property
    def _marker(self) -> Location:
        return self.location / _SUCCESS_MARKER

    def settings(self) -> str | None:
        """Return the settings the table was built with, or None if it is incomplete."""
        text = self._marker.read_text()
        return None if text == _REPLACE_IN_PROGRESS else text

    def is_complete(self) -> bool:
        return self.settings() is not None

    def is_newer_than(self, other: Table) -> bool:
        """Return True if both tables are complete and this one was completed after `other`."""
        if not (self.is_complete() and other.is_complete()):
            return False
        return self._marker.modified_at() > other._marker.modified_at()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. Passing `schema` also restores the position of partition columns."""
        if not self.is_complete():
            raise IncompleteTableError(f"No finished table at {self.location.path}")
        reader = self.location.spark.read
        if schema is None:
            return reader.parquet(self.location.path)
        df = reader.schema(schema).parquet(self.location.path)
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), settings: str = ""
    ) -> DataFrame:
        """Overwrite the table with `df` and return the persisted data."""
        return self.replace_in_parts([df], partition_by, settings)

    def replace_in_parts(
        self,
        dfs: Iterable[DataFrame],
        partition_by: Sequence[str] = (),
        settings: str = "",
    ) -> DataFrame:
        """Like `replace`, but write one or more DataFrames in sequence and commit after the last."""
        if self.is_complete():
            # Invalidate the marker first: Spark deletes old files in arbitrary order, so it could
            # remain after some of the data is gone.
            self._marker.write_text(_REPLACE_IN_PROGRESS)
        for part_index, df in enumerate(dfs):
            writer = df.write.options(
                partitionOverwriteMode="static", **_NO_SUCCESS_MARKER_OPTIONS
            )
            mode = "append" if part_index else "overwrite"
            writer.parquet(
                self.location.path, mode=mode, partitionBy=list(partition_by)
            )
        self._marker.write_text(settings)
        return self.read(df.schema)

    def replace_partition(
        self, df: DataFrame, column: str, value: int, settings: str = ""
    ) -> DataFrame:
        """Overwrite partition `column = value` with matching rows of `df` and return the full table.

        New files are committed only after all of them are written, so an earlier failure leaves
        the partition unchanged.
        """
        partition_dir = f"{column}={value}"
        if any(
            "=" in name and name != partition_dir
            for name in self.location.child_names()
        ):
            if not self.is_complete():
                raise IncompleteTableError(
                    f"{self.location.path} is half written; rebuild it"
                )
            # A crash while rewriting the marker leaves it empty, which must not block a retry.
            if self.settings() not in (settings, ""):
                raise SettingsMismatchError(
                    f"{self.location.path} was built with {self.settings()}"
                )
        write_metrics = Observation()
        partition_df = df.filter(F.col(column) == value).observe(
            write_metrics, F.count("*").alias("rows")
        )
        writer = partition_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location.path, mode="overwrite", partitionBy=column)
        if not write_metrics.get.get("rows"):
            # Dynamic partition overwrite skips partitions with no new rows, so clear it explicitly.
            Table(self.location / partition_dir).replace(df.drop(column).limit(0))
        self._marker.write_text(settings)
        return self.read(df.schema)


@dataclass(frozen=True)
class VersionedTable:
    """A double-buffered table whose next version can be computed from the current one.

    Writes alternate between two directories, and the version number is written last. The current
    version is never modified during a write, and a partially written version is never read.
    """

    location: Location

    def version(self) -> int | None:
        """Return the current version number, or None before the first commit."""
        current_version, _ = self._slots_by_age()[-1]
        return current_version if current_version >= 0 else None

    def read(self, schema: StructType | None = None) -> DataFrame:
        current_version, slot = self._slots_by_age()[-1]
        if current_version < 0:
            raise IncompleteTableError(f"No finished table at {self.location.path}")
        return Table(slot).read(schema)

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit `df` as `version`, which defaults to the next version number."""
        (_, inactive_slot), (current_version, _) = self._slots_by_age()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            raise ValueError(
                f"{self.location.path} is already at version {current_version}"
            )
        committed_df = Table(inactive_slot).replace(df)
        (inactive_slot / _VERSION_FILE).write_text(str(version))
        return committed_df

    def _slots_by_age(self) -> list[tuple[int, Location]]:
        slots = (self.location / "slot_a", self.location / "slot_b")
        versioned_slots = [
            (int((slot / _VERSION_FILE).read_text() or -1), slot) for slot in slots
        ]
        return sorted(versioned_slots, key=lambda entry: entry[0])


@dataclass(frozen=True)
class BatchedTable:
    """An append-only table of batches numbered from 0. Appends are idempotent per batch ID.

    A single manifest, updated after each batch is written, stores the number of committed batches.
    """

    location: Location

    def append(self, df: DataFrame, batch_id: int) -> None:
        manifest = self.location / _BATCH_MANIFEST_FILE
        if batch_id >= int(manifest.read_text() or 0):
            Table(self.location / f"batch={batch_id}").replace(df)
            manifest.write_text(str(batch_id + 1))

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those preceding the in-progress batch ID `before`."""
        if before is None:
            manifest_text = (self.location / _BATCH_MANIFEST_FILE).read_text()
            if manifest_text == "":
                raise IncompleteTableError(
                    f"A batch is being added to {self.location.path}"
                )
            before = int(manifest_text or 0)
        reader = self.location.spark.read.schema(
            StructType(list(schema)).add("batch", "long")
        )
        paths = [self.location.path] if before else []
        return reader.parquet(*paths).filter(f"batch < {before}").drop("batch")
