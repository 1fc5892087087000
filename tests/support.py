"""Helpers for comparing results with each other and with their reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blocklens.specs import spec_sql

# Unrounded columns are compared with a floating-point tolerance. All others must match exactly.
UNROUNDED_COLUMNS = {
    "auc",
    "correlation",
    "dissimilarity",
    "gini",
    "intercept",
    "isolation",
    "log_median_income",
    "score_margin",
    "slope",
}


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the census tables in `source_dir`."""
    with duckdb.connect() as db:
        for path in Path(source_dir).glob("cbg_*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            db.read_parquet(str(files)).create_view(path.stem)
        return db.sql(sql).to_arrow_table()


def run_spec(job: str, source_dir: str) -> pa.Table:
    """Run the job's reference SQL and return the expected result."""
    return run_sql(source_dir, spec_sql(job))


def collect_tuples(df: DataFrame | pa.Table, ordered: bool = False) -> list[tuple]:
    """Collect rows as tuples, sorted unless `ordered`. NaN becomes "NaN" so it compares equal."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    rows = [
        tuple(
            "NaN" if isinstance(v, float) and math.isnan(v) else v for v in row.values()
        )
        for row in table.to_pylist()
    ]
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [(type(value).__name__, 0 if value is None else value) for value in row]


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that both frames have the same column names, types and rows."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    approx_mask = [name in UNROUNDED_COLUMNS for name in expected.schema.names]
    for actual_row, expected_row in zip(
        collect_tuples(actual, ordered), collect_tuples(expected, ordered)
    ):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-9) if is_approx else v
                for v, is_approx in zip(expected_row, approx_mask)
            )
            assert actual_row == tuple(approx_row)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
