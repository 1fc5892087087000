"""Profile raw tables: row counts, column statistics and completeness.

Each table is aggregated to a single row in one scan, so no table is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from blocklens.config import BLOCK_GROUP_COL
from blocklens.functions.cells import SERIES_LENGTH, find_estimate_columns
from blocklens.functions.exact import divide_rounded, rate_pct, to_wide_decimal
from blocklens.functions.geography import COUNTY_CODE, TRACT_CODE
from blocklens.functions.sql import (
    Sql,
    explode_records,
    case_when,
    literal,
    to_named_columns,
    quoted,
)
from blocklens.operators.staging import union_all
from blocklens.sources.census import Vintages

Tables = Mapping[str, DataFrame]

# A sketch of 2**14 hashes is exact up to that many values, with a standard error of 0.8% beyond.
SKETCH_LG_CONFIG_K = 14


def table_sizes(tables: Tables) -> DataFrame:
    """Return the `row_count` and `column_count` of each table."""
    return union_all(
        df.agg(*to_named_columns(_size_expressions(name, df)))
        for name, df in tables.items()
    )


def table_null_counts(tables: Tables) -> DataFrame:
    """Return each table's size and `null_cells`, its total null count across all columns."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        counts = ", ".join(f"count({quoted(column)})" for column in df.columns)
        non_null_count = f"aggregate(array({counts}), 0L, (total, n) -> total + n)"
        null_count = f"count(*) * {len(df.columns)} - {non_null_count}"
        return df.agg(
            *to_named_columns(_size_expressions(name, df), null_cells=null_count)
        )

    return union_all(count_nulls(name, df) for name, df in tables.items())


def _size_expressions(table_name: str, df: DataFrame) -> dict[str, Sql]:
    return {
        "table_name": literal(table_name),
        "row_count": "count(*)",
        "column_count": str(len(df.columns)),
    }


def load_audit(tables: Tables, patterns: Sequence[str]) -> DataFrame:
    """Return each table's row count once per matching `LIKE` name pattern, ignoring case."""
    exploded_patterns = explode_records(
        {"name_pattern": literal(pattern)} for pattern in patterns
    )
    # Catalyst evaluates this first filter at planning time, so unmatched tables are not scanned.
    matches_any = " OR ".join(
        f"table_name ILIKE {literal(pattern)}" for pattern in patterns
    )
    return (
        table_sizes(tables)
        .filter(matches_any)
        .select(exploded_patterns, "table_name", "row_count")
        .filter("table_name ILIKE name_pattern")
    )


def vintage_row_counts(vintages: Vintages) -> DataFrame:
    """Return the row count of each vintage, with the year as a string."""
    tables_by_year = {str(year): df for year, df in vintages.items()}
    return table_sizes(tables_by_year).selectExpr(
        "row_count", "table_name AS survey_year"
    )


def column_statistics(
    df: DataFrame, columns: Sequence[str], statistics: Mapping[str, Sql], **labels: Sql
) -> DataFrame:
    """Return one row per column with the `labels` and its name, ordinal position and statistics.

    Each statistic is an aggregate expression with a `{column}` placeholder. Columns missing from
    `df` get a null position and null statistics.
    """
    positions = {
        column: position for position, column in enumerate(df.columns, start=1)
    }

    def build_record(column: str) -> dict[str, Sql]:
        record = {
            **labels,
            "column_name": literal(column),
            "ordinal_position": f"int({positions.get(column, 'NULL')})",
        }
        for name, template in statistics.items():
            is_present = column in positions
            record[name] = (
                template.format(column=quoted(column)) if is_present else "NULL"
            )
        return record

    return df.agg(
        *to_named_columns(row_count="count(*)"),
        explode_records(map(build_record, columns)),
    )


def non_null_counts(tables: Tables, like: str = "%") -> DataFrame:
    """Return the position and non-null count of columns matching `like`, reading only those."""
    name_regex = re.compile(
        re.escape(like).replace("%", ".*").replace("_", "."), re.DOTALL
    )
    statistics = {"non_null_count": "count({column})"}
    profiles = [
        column_statistics(df, columns, statistics, table_name=literal(name))
        for name, df in tables.items()
        if (columns := list(filter(name_regex.fullmatch, df.columns)))
    ]
    return (
        union_all(profiles).drop("row_count")
        if profiles
        else non_null_counts(tables).limit(0)
    )


def column_profile(
    tables: Tables, rate_series: Sequence[str], like: str = "%"
) -> DataFrame:
    """Return non-null counts for columns matching `like`, flagging those in `rate_series`."""
    series_literals = ", ".join(map(literal, rate_series))
    return (
        non_null_counts(tables, like)
        .select(
            "*",
            *to_named_columns(
                in_rate_series=f"left(column_name, {SERIES_LENGTH}) IN ({series_literals})"
            ),
        )
        .orderBy("table_name", "ordinal_position")
    )


def series_profile(tables: Tables) -> DataFrame:
    """Return the column count and non-null count per table and series."""
    return (
        non_null_counts(tables)
        .filter(f"lower(column_name) != {literal(BLOCK_GROUP_COL)}")
        .groupBy(
            "table_name",
            *to_named_columns(series_prefix=f"left(column_name, {SERIES_LENGTH})"),
        )
        .agg(
            *to_named_columns(
                column_count="int(count(*))", non_null_count="sum(non_null_count)"
            )
        )
        .orderBy("table_name", "series_prefix")
    )


def required_cells_check(
    tables: Tables, required_cells: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report the presence, null count, minimum and maximum of each table's required cells."""
    statistics = {
        "null_count": "count(*) - count({column})",
        "min_value": "min({column})",
        "max_value": "max({column})",
    }
    stats_df = union_all(
        column_statistics(tables[name], cells, statistics, table_name=literal(name))
        for name, cells in required_cells.items()
    )
    return stats_df.select(
        "table_name",
        "column_name",
        *to_named_columns(is_present="ordinal_position IS NOT NULL"),
        *to_named_columns({name: f"bigint({name})" for name in statistics}),
    )


def vintage_cell_drift(
    subjects: Mapping[str, Vintages], before_year: int, after_year: int
) -> DataFrame:
    """Compare each estimate column's presence, null percentage and mean between two years."""
    statistics = {
        "filled": "count({column})",
        "total": f"sum({to_wide_decimal('{column}')})",
    }
    stats_df = union_all(
        column_statistics(
            df, columns, statistics, subject=literal(subject), vintage=str(year)
        )
        for subject, vintages in subjects.items()
        for year, df in vintages.items()
        if year in (before_year, after_year)
        if (
            columns := [
                estimate.column for estimate in find_estimate_columns(df.columns)
            ]
        )
    )
    metrics = {
        "null_pct": rate_pct("row_count - filled", "row_count"),
        "mean": divide_rounded("total", "filled", places=2),
    }
    metrics_by_year = {
        f"{name}_{year}": f"max({metric}) FILTER (WHERE vintage = {year})"
        for name, metric in metrics.items()
        for year in (before_year, after_year)
    }
    status = case_when(
        {"kept": "count(*) = 2", "added": f"max(vintage) = {after_year}"}, "removed"
    )
    return stats_df.groupBy("subject", "column_name").agg(
        *to_named_columns(status=status, **metrics_by_year)
    )


def approx_area_counts(tables: Tables) -> DataFrame:
    """Return exact row counts and approximate distinct block group, tract and county counts.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect estimates.
    """
    area_codes = {
        "block_groups": BLOCK_GROUP_COL,
        "tracts": TRACT_CODE,
        "counties": COUNTY_CODE,
    }
    estimates = {
        area: f"theta_sketch_estimate(theta_sketch_agg(xxhash64({code}), {SKETCH_LG_CONFIG_K}))"
        for area, code in area_codes.items()
    }
    return union_all(
        df.agg(
            *to_named_columns(
                table_name=literal(name), row_count="count(*)", **estimates
            )
        )
        for name, df in tables.items()
    )
