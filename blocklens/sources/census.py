"""Readers for the raw census tables: five subjects per year, a county lookup and geography."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import BLOCK_GROUP_COL, TopicSpec
from blocklens.errors import MissingCellsError
from blocklens.functions.sql import quoted
from blocklens.session import in_parallel
from blocklens.sources.filesystem import Location
from blocklens.sources.tables import Table

SUBJECTS = ("b17", "b19", "b23", "b25", "b27")
COUNTIES_TABLE = "cbg_fips_codes"
GEOGRAPHY_TABLE = "cbg_geographic_data"

Vintages = Mapping[int, DataFrame]
BlockGroupFilter = Callable[[DataFrame], DataFrame]


def table_name(subject: str, year: int) -> str:
    return f"cbg_{subject}_{year}"


def source_table_names(years: Iterable[int], map_year: int) -> dict[str, str]:
    """Map each local table name to its name in the shared source database."""
    names = {
        table_name(s, year): f"{year}_CBG_{s.upper()}"
        for year in years
        for s in SUBJECTS
    }
    return names | {
        name: f"{map_year}_METADATA_{name.upper()}"
        for name in (COUNTIES_TABLE, GEOGRAPHY_TABLE)
    }


def require_cells(name: str, df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingCellsError` if `df` lacks any of `columns`. Case-insensitive, like Spark."""
    existing = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in existing]
    if missing:
        raise MissingCellsError(
            f"Table {name} lacks the needed cells: {', '.join(missing)}"
        )


class CensusTables:
    """Reader for a directory with one `<name>.parquet` file or subdirectory per table.

    `narrow` filters on the block group key and is applied on read to every table with that key.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        years: Sequence[int],
        narrow: BlockGroupFilter | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, str(base_dir))
        self.years = tuple(years)
        self._narrow = narrow
        self._opened: dict[str, DataFrame] = {}

    @property
    def origin(self) -> str:
        """The source URI, recorded as provenance for derived tables."""
        return self.folder.uri

    def subject_names(self, subjects: Iterable[str] = SUBJECTS) -> list[str]:
        return [
            table_name(subject, year) for subject in subjects for year in self.years
        ]

    def keyed_names(self) -> list[str]:
        """Return the names of the tables keyed by block group."""
        return [*self.subject_names(), GEOGRAPHY_TABLE]

    def all_names(self) -> list[str]:
        return [*self.subject_names(), COUNTIES_TABLE, GEOGRAPHY_TABLE]

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._read(self.location(name))
            if self._narrow and name != COUNTIES_TABLE:
                df = self._narrow(df)
            self._opened[name] = df
        return self._opened[name]

    def tables(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load tables by name, running file listing and schema inference in parallel."""
        in_parallel(self.spark, self.table, set(names) - set(self._opened))
        return {name: self._opened[name] for name in names}

    def vintages(
        self, subject: str, columns: Sequence[str] = ()
    ) -> dict[int, DataFrame]:
        """Return a subject's tables by year, after validating that each has `columns`."""
        tables = self.tables(self.subject_names([subject]))
        for name, df in tables.items():
            require_cells(name, df, [BLOCK_GROUP_COL, *columns])
        return dict(zip(self.years, tables.values()))

    def subjects(self, subjects: Sequence[str]) -> dict[str, Vintages]:
        """Return the tables for `subjects`, keyed by subject and then year."""
        self.tables(self.subject_names(subjects))
        return {subject: self.vintages(subject) for subject in subjects}

    def topic(self, topic: TopicSpec) -> dict[int, DataFrame]:
        """Return a topic's source tables by year."""
        return self.vintages(topic.subject, topic.cells)

    def check_cells(self, *topics: TopicSpec) -> None:
        """Validate each topic's required columns, skipping tables with no data files."""
        required_columns: dict[str, list[str]] = {}
        for topic in topics:
            for name in filter(self._has_files, self.subject_names([topic.subject])):
                required_columns.setdefault(name, [BLOCK_GROUP_COL]).extend(topic.cells)
        for name, df in self.tables(list(required_columns)).items():
            require_cells(name, df, required_columns[name])

    def topic_streams(
        self, topic: TopicSpec, options: Mapping[str, str]
    ) -> dict[int, DataFrame]:
        """Return a file stream per year, with the schema limited to the key and topic columns."""
        self.check_cells(topic)
        schema = ", ".join(
            [
                f"{BLOCK_GROUP_COL} string",
                *(f"{quoted(col)} bigint" for col in topic.cells),
            ]
        )
        # The default maxFileAge would skip files more than a week older than the newest one.
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge="36500d", **options
        )
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder.path.rstrip("/"))
        return {
            year: reader.parquet(
                f"{escaped_dir}/{{{table_name(topic.subject, year)}.parquet}}"
            )
            for year in self.years
        }

    def _read(self, location: Location) -> DataFrame:
        return self.spark.read.parquet(location.path)

    def _has_files(self, name: str) -> bool:
        return any(
            not child.startswith(("_", "."))
            for child in self.location(name).child_names()
        )


class PathMappedTables(CensusTables):
    """Census tables with an explicit path per table. Supports batch reads but not streaming."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        years: Sequence[int],
        narrow: BlockGroupFilter | None = None,
    ):
        super().__init__(spark, "", years, narrow)
        self._paths = dict(paths)

    @property
    def origin(self) -> str:
        return ", ".join(self.location(name).uri for name in sorted(self._paths))

    def location(self, name: str) -> Location:
        return Location(self.spark, str(self._paths[name]))


class StagedTables(CensusTables):
    """Census tables in the warehouse staging area. Reading a partially written table fails."""

    def _read(self, location: Location) -> DataFrame:
        return Table(location).read()
