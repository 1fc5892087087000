"""Directory layout of the warehouse where jobs write their output."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from blocklens.config import YEAR_COL
from blocklens.errors import UnsafeTargetError
from blocklens.sources.filesystem import Location
from blocklens.sources.scratch import get_checkpoint_dir
from blocklens.sources.tables import Table

log = logging.getLogger(__name__)

_WAREHOUSE_MARKER = "_WAREHOUSE"
_LINEAGE_FILE = "_BUILT_FROM"


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one subdirectory per output type.

    A warehouse can only be initialized in a new or empty directory, so overwriting a table never
    touches files that these jobs did not write.
    """

    root: Location

    @classmethod
    def open(cls, spark: SparkSession, target: str | None) -> Warehouse:
        """Open or create the warehouse at `target` (default: a new one in the checkpoint dir)."""
        if target:
            root = Location(spark, str(target))
        else:
            root = get_checkpoint_dir(spark) / f"blocklens-warehouse-{uuid.uuid4().hex}"
        warehouse = cls(root)
        if not warehouse.exists():
            if root.child_names():
                raise UnsafeTargetError(f"{root.path} is neither empty nor a warehouse")
            (root / _WAREHOUSE_MARKER).write_text("")
        warehouse.staging.make_folder()
        warehouse.marts.make_folder()
        log.info("Writing to the warehouse at %s", root.path)
        return warehouse

    def exists(self) -> bool:
        return (self.root / _WAREHOUSE_MARKER).exists()

    @property
    def staging(self) -> Location:
        """Unchanged copies of the source tables."""
        return self.root / "staging"

    @property
    def marts(self) -> Location:
        return self.root / "marts"

    @property
    def accepted(self) -> Location:
        """Source rows that passed validation."""
        return self.root / "accepted"

    @property
    def quarantine(self) -> Location:
        """Source rows that failed validation."""
        return self.root / "quarantine"

    @property
    def reports(self) -> Location:
        return self.root / "reports"

    @property
    def exports(self) -> Location:
        return self.root / "exports"

    @property
    def models(self) -> Location:
        return self.root / "models"

    @property
    def streams(self) -> Location:
        """Checkpoints and state for each streaming query."""
        return self.root / "streams"

    def mart(self, name: str) -> Table:
        return Table(self.marts / name)

    @property
    def fact(self) -> Table:
        return self.mart("scored_fact")

    @property
    def summary(self) -> Table:
        return self.mart("national_summary")

    def staged_versions(self, names: Iterable[str]) -> dict[str, str | None]:
        """Return each staged table's unique version, or None if it is missing or incomplete."""
        return {
            name: Table(self.staging / f"{name}.parquet").settings() for name in names
        }

    def record_build(self, year: int, inputs: Mapping[str, object]) -> None:
        """Write the lineage file for a fact year partition. It is deleted with the partition."""
        (self.fact.location / f"{YEAR_COL}={year}" / _LINEAGE_FILE).write_text(
            json.dumps(inputs)
        )

    def was_built_from(self, year: int, inputs: Mapping[str, object]) -> bool:
        """Return whether the year's fact partition is complete and its lineage matches `inputs`."""
        lineage = (
            self.fact.location / f"{YEAR_COL}={year}" / _LINEAGE_FILE
        ).read_text()
        try:
            return (
                inputs.items() <= json.loads(lineage or "").items()
                and self.fact.is_complete()
            )
        except json.JSONDecodeError:
            return False

    def save_figures(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log the metrics and write them to `reports/<name>.json`."""
        text = json.dumps(metrics, indent=2)
        log.info("%s: %s", name, text)
        (self.reports / f"{name}.json").write_text(text)
