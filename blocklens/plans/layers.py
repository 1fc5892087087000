"""Access to the raw, staging and mart layers of a source. Every job starts from these layers."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from blocklens.config import DEFAULT_MODEL, YEAR_COL, Model, TopicSpec
from blocklens.operators import staging
from blocklens.operators.copies import expand_copies, expand_in_parts
from blocklens.operators.fact import FACT_SCHEMA, scored_fact
from blocklens.operators.summary import national_summary
from blocklens.session import in_parallel
from blocklens.sources.census import (
    COUNTIES_TABLE,
    GEOGRAPHY_TABLE,
    CensusTables,
    PathMappedTables,
    BlockGroupFilter,
    StagedTables,
    table_name,
)
from blocklens.sources.filesystem import Location
from blocklens.sources.scratch import materialize
from blocklens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class CountedDataset(NamedTuple):
    """A table or view, with the row count computed by its checks."""

    rows: DataFrame
    row_count: int


class Layers:
    """Lazily built DataFrames for the raw tables, staging layer and marts.

    Data is limited to the model's years and to the block group keys that pass the `narrow` filter.
    Joined DataFrames represent duplicate rows with a count; see `blocklens.operators.copies`. The
    source is a directory of tables, a warehouse, or a mapping of table names to paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Mapping[str, str],
        model: Model = DEFAULT_MODEL,
        narrow: BlockGroupFilter | None = None,
    ):
        self.model = model
        self._narrow = narrow
        if isinstance(source, Mapping):
            self.census = PathMappedTables(spark, source, model.years, narrow)
            return
        self._source = Warehouse(Location(spark, str(source)))
        if self._source.exists():
            self.census = StagedTables(
                spark, self._source.staging.path, model.years, narrow
            )
        else:
            self.census = CensusTables(spark, source, model.years, narrow)

    def open_tables(self, *topics: TopicSpec) -> Layers:
        """Open the topic, county and geography tables in one batch, which is faster than serially."""
        subject_tables = self.census.subject_names(topic.subject for topic in topics)
        self.census.tables([*subject_tables, COUNTIES_TABLE, GEOGRAPHY_TABLE])
        return self

    @property
    def counties(self) -> DataFrame:
        return self.census.table(COUNTIES_TABLE)

    @property
    def geography(self) -> DataFrame:
        return self.census.table(GEOGRAPHY_TABLE)

    def topic_rows(self, topic: TopicSpec) -> DataFrame:
        return staging.topic_rows(self.census.topic(topic), topic)

    def topic_rates(self, topic: TopicSpec) -> DataFrame:
        return staging.topic_rates(self.census.topic(topic), topic)

    @cached_property
    def income(self) -> DataFrame:
        return staging.income_brackets(self.census.topic(self.model.income), self.model)

    @cached_property
    def labor(self) -> DataFrame:
        labor, housing = map(self.census.topic, (self.model.labor, self.model.renters))
        return staging.labor_housing(labor, housing, self.model)

    @cached_property
    def health(self) -> DataFrame:
        insurance = self.open_tables(self.model.insurance).census.topic(
            self.model.insurance
        )
        return staging.health_geo(insurance, self.counties, self.geography, self.model)

    @property
    def staged(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The staged income, labor and health DataFrames."""
        self.open_tables(*self.model.fact_topics)
        return self.income, self.labor, self.health

    def store_joins(self) -> None:
        """Materialize the labor and health DataFrames for callers that read them more than once."""
        joined_dfs = (self.labor, self.health)
        self.labor, self.health = in_parallel(
            self.census.spark, materialize, joined_dfs
        ).values()

    def build_fact(self) -> DataFrame:
        """Build the fact table from the staged DataFrames, ignoring any stored version."""
        return scored_fact(*self.staged, self.model)

    @cached_property
    def fact(self) -> DataFrame:
        """The stored fact table if it is up to date for all model years, otherwise a new build."""
        if not self._has_stored_fact:
            return self.build_fact()
        stored_df = self.in_years(self._source.fact.read(FACT_SCHEMA))
        return self._narrow(stored_df) if self._narrow else stored_df

    @cached_property
    def stored_summary(self) -> DataFrame | None:
        """The source's stored summary, or None if it is missing or stale, or `narrow` is set."""
        if not self._has_stored_fact or self._narrow:
            return None
        summary = self._source.summary
        return (
            self.in_years(summary.read())
            if summary.is_newer_than(self._source.fact)
            else None
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The stored summary if it is up to date, otherwise one aggregated from the fact table."""
        return (
            national_summary(self.fact)
            if self.stored_summary is None
            else self.stored_summary
        )

    def store_fact(self, warehouse: Warehouse) -> DataFrame:
        """Build the fact table, overwrite it in the warehouse, and return the stored rows."""
        parts = expand_in_parts(self.build_fact())
        inputs_by_year = {
            year: self.inputs_of(year, warehouse) for year in self.model.years
        }
        stored_df = warehouse.fact.replace_in_parts(
            parts, [YEAR_COL], self.model.fact_settings()
        )
        for year, inputs in inputs_by_year.items():
            warehouse.record_build(year, inputs | {"source": self.census.origin})
        return stored_df

    def store_year(self, warehouse: Warehouse, **metadata: object) -> DataFrame:
        """Overwrite the fact partition for the model's only year, and return all stored years."""
        (year,) = self.model.years
        df = expand_copies(self.build_fact())
        inputs = self.inputs_of(year, warehouse)
        stored_df = warehouse.fact.replace_partition(
            df, YEAR_COL, year, self.model.fact_settings()
        )
        warehouse.record_build(year, inputs | {"source": self.census.origin} | metadata)
        return stored_df

    def input_names(self, year: int) -> list[str]:
        """Return the names of the input tables for one year of the fact table."""
        subject_tables = (
            table_name(topic.subject, year) for topic in self.model.fact_topics
        )
        return [*subject_tables, COUNTIES_TABLE, GEOGRAPHY_TABLE]

    def inputs_of(self, year: int, warehouse: Warehouse) -> dict[str, object]:
        """Return the settings and staged table versions used to detect a stale year partition."""
        staged_versions = warehouse.staged_versions(self.input_names(year))
        return {"settings": self.model.fact_settings(), "staged": staged_versions}

    def stored_fact(self, warehouse: Warehouse) -> DataFrame:
        """Read all years of the source's fact table, or build it in `warehouse` if missing or stale."""
        if self._has_stored_fact:
            return self._source.fact.read(FACT_SCHEMA)
        return self.store_fact(warehouse)

    def in_years(self, mart: DataFrame) -> DataFrame:
        """Filter a stored mart to the model's years."""
        return mart.filter(mart[YEAR_COL].isin(*self.model.years))

    @cached_property
    def _has_stored_fact(self) -> bool:
        if not isinstance(self.census, StagedTables):
            return False
        stale_years = [
            year
            for year in self.model.years
            if not self._source.was_built_from(year, self.inputs_of(year, self._source))
        ]
        if stale_years:
            log.warning(
                "No current fact for %s; building it from the staged tables",
                stale_years,
            )
        return not stale_years


def log_report(
    title: str, metrics_df: DataFrame, hide: Collection[str] = ()
) -> list[Row]:
    """Collect a small aggregate to the driver, log it under `title`, and return its rows."""
    rows = metrics_df.collect()
    lines = sorted(
        ", ".join(
            f"{name}={value}"
            for name, value in row.asDict().items()
            if name not in hide
        )
        for row in rows
    )
    log.info("%s:\n  %s", title, "\n  ".join(lines) or "no rows")
    return rows
