"""Shared helpers for the corpus operators: tokenization, row keys and passthrough columns."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.functions.sql import Sql, literal, quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so the row key combines the id (nulls last) with a text hash.
ROW_KEY = {"id_key": f"nvl(doc_id, {2**63 - 1}L)", "text_key": "xxhash64(doc_id, text)"}

_PASSTHROUGH_COL = "other_columns"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from any folder that Spark can access."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def split_words(text: Sql) -> Sql:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return f"regexp_extract_all(nvl({text}, ''), {literal(WORD_PATTERN)}, 0)"


def split_lines(text: Sql) -> Sql:
    """Split text on line feeds. Null text yields a single empty line."""
    return f"split(nvl({text}, ''), '\\n')"


def has_word(text: Sql) -> Sql:
    """Return a predicate that checks whether the text has a non-whitespace character."""
    return f"({text} RLIKE {literal(WORD_PATTERN)})"


def let(body: Sql, /, **bindings: Sql) -> Sql:
    """Wrap `body` in named bindings, each evaluated once and visible to later bindings.

    Spark may inline a column expression wherever it is referenced, even inside a loop over an
    array. It never inlines a lambda argument.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def pack_passthrough_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Select `required_cols` and pack all other columns into a struct to avoid name collisions."""
    passthrough_cols = [
        F.col(quoted(name)) for name in df.columns if name.lower() not in required_cols
    ]
    return df.select(
        *required_cols, F.struct(*passthrough_cols).alias(_PASSTHROUGH_COL)
    )


def unpack_passthrough_columns(
    df: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Restore the columns of `original_df` after `pack_passthrough_columns`.

    `added_cols` are appended and replace any original columns of the same name.
    """
    packed_names = df.schema[_PASSTHROUGH_COL].dataType.names
    columns = [
        (
            F.col(_PASSTHROUGH_COL)[name].alias(name)
            if name in packed_names
            else F.col(quoted(name))
        )
        for name in original_df.columns
        if name.lower() not in added_cols
    ]
    return df.select(*columns, *added_cols)


def slice_by_size(sizes: pa.Array, target_size: int) -> list[slice]:
    """Split rows into contiguous slices totaling about `target_size` each, to limit task memory."""
    _, starts = np.unique(
        np.cumsum(sizes.fill_null(0).to_numpy()) // target_size, return_index=True
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
