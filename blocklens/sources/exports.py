"""File exports with round-trip validation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from blocklens.errors import ExportError
from blocklens.functions.exact import to_wide_decimal
from blocklens.functions.sql import to_named_columns, quoted
from blocklens.sources.filesystem import Location

# Multiline CSV files are not splittable (one task per file), so cap the file size.
CSV_ROWS_PER_FILE = 1_000_000

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, "maxRecordsPerFile": CSV_ROWS_PER_FILE},
    "parquet": {},
}
# Nulls are written as empty fields and empty strings as "". The reader parses any field equal to
# nullValue as null, even if quoted, so use a random sentinel that won't appear in the data.
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    },
    "parquet": {},
}


def read_export(
    export_dir: Location, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read an export, failing on malformed rows or a header that doesn't match `schema`."""
    reader = export_dir.spark.read.schema(schema).options(**_READ_OPTIONS[file_format])
    return reader.load(export_dir.path, format=file_format)


def export_rows(
    df: DataFrame, export_dir: Location, file_format: str = "csv"
) -> DataFrame:
    """Overwrite the export in `export_dir` with `df` and return the data read back from it.

    The row count and checksum observed during the write are validated against the output files.
    """
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"Cannot export as {file_format!r}; choose from {list(_WRITE_OPTIONS)}"
        )
    row_hash = f"xxhash64({', '.join(map(quoted, df.columns))})"
    metric_cols = to_named_columns(
        row_count="count(*)", checksum=f"sum({to_wide_decimal(row_hash)})"
    )

    write_metrics = Observation()
    writer = df.observe(write_metrics, *metric_cols).write.options(
        **_WRITE_OPTIONS[file_format]
    )
    writer.save(export_dir.path, format=file_format, mode="overwrite")

    exported_df = read_export(export_dir, df.schema, file_format)
    read_metrics = exported_df.agg(*metric_cols).first().asDict()
    if read_metrics != write_metrics.get:
        raise ExportError(
            f"Wrote {write_metrics.get} to {export_dir.path}, but read back {read_metrics}"
        )
    return exported_df
