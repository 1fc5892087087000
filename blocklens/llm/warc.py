"""Read and write web pages as WARC archives with payload deduplication.

All I/O goes through Spark's built-in reader and writer, so archives can be stored on any file
system that Spark supports, and failed or retried tasks leave no partial output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blocklens.functions.sql import Sql, to_named_columns
from blocklens.llm.warc_format import (
    Capture,
    Record,
    gzip_member,
    read_records,
    write_record,
)
from blocklens.operators.joins import join_lookup
from blocklens.session import in_parallel
from blocklens.sources.filesystem import Location
from blocklens.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.gz"
_RECORDS_PER_BATCH = 512

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
        "archive": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Sql = "NULL",
    min_revisit_bytes: int = 1000,
    records_per_archive: int = 2_000,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest
    `page_id` becomes a response record and the others become revisit records. Rows tied for the
    largest id are all responses, and null ids sort lowest. `captured_at` is a SQL expression for
    the capture time; null values default to the Unix epoch.

    Null `html` is written as an empty payload. An empty URL is treated as null, and spaces and
    control characters in URLs are percent-encoded. Other columns are ignored. Empty input produces
    one empty archive.
    """
    utc_expr = (
        f"convert_timezone('UTC', nvl(timestamp({captured_at}), timestamp_seconds(0)))"
    )
    date_expr = f"date_format({utc_expr}, \"yyyy-MM-dd'T'HH:mm:ss'Z'\")"
    captures_df = pages.select(
        *to_named_columns(
            capture=f"struct(bigint(page_id) AS page_id, string(url) AS url, {date_expr} AS date)",
            payload="binary(nvl(html, ''))",
        )
    ).select("*", *to_named_columns(digest="sha1(payload)", size="length(payload)"))
    originals_df = materialize(
        captures_df.where(f"size >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*to_named_columns(original="max(capture)", copies="count(*)"))
        .where("copies > 1")
    )
    is_revisit = "original IS NOT NULL AND NOT original.page_id <=> capture.page_id"
    records_df = join_lookup(
        captures_df, originals_df, ["digest"], ["capture"], "left"
    ).select(
        "capture",
        "digest",
        "size",
        *to_named_columns(
            payload=f"if({is_revisit}, X'', payload)",
            original=f"if({is_revisit}, original, NULL)",
        ),
    )
    members_df = records_df.mapInArrow(_serialize, "member binary").select(
        F.col("member").cast("string")
    )
    writer = members_df.write.option("maxRecordsPerFile", records_per_archive)
    writer.text(path, compression="none", lineSep="\0")

    output_dir = Location(pages.sparkSession, path)
    part_files = [name for name in output_dir.child_names() if name.endswith(".txt")]
    in_parallel(
        pages.sparkSession,
        lambda name: (output_dir / name).rename(
            name.removesuffix(".txt") + ARCHIVE_SUFFIX
        ),
        part_files,
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the archives in `path` as `RECORD_SCHEMA` rows.

    Every payload is validated against its digest, and a corrupt archive fails the job. A revisit
    record has the size and digest of the original payload, with the original response's page id in
    `refers_to`. If `payloads` is false, the `payload` column is null. Each task holds one
    compressed archive in memory at a time.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                try:
                    records = read_records(memoryview(content.as_buffer()))
                    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                        columns = dict(
                            zip(Record._fields, zip(*chunk)),
                            archive=[name] * len(chunk),
                        )
                        if not payloads:
                            columns["payload"] = [None] * len(chunk)
                        yield pa.RecordBatch.from_pydict(columns, RECORD_SCHEMA)
                except ValueError as error:
                    raise ValueError(f"{name}: {error}") from error

    files_df = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}")
    contents_df = files_df.selectExpr(
        "substring_index(path, '/', -1) AS name", "content"
    )
    return contents_df.mapInArrow(parse_archives, from_arrow_schema(RECORD_SCHEMA))


def _serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _RECORDS_PER_BATCH):
            members = [
                write_record(
                    Capture(**row["capture"]),
                    row["digest"],
                    row["size"],
                    row["payload"],
                    row["original"] and Capture(**row["original"]),
                )
                for row in batch.slice(offset, _RECORDS_PER_BATCH).to_pylist()
            ]
            yield pa.record_batch(
                {"member": list(map(_strip_trailing_zero_byte, members))}
            )


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's final zero byte, which Spark's writer restores as the line separator.

    The final byte is the most significant byte of the uncompressed size, so it is 0 below 16 MB.
    If it is nonzero, an empty gzip member is appended first so that the data ends in a zero byte.
    """
    return (member if member.endswith(b"\0") else member + gzip_member(b""))[:-1]
