"""Web archive capture index, ordered by URL key and time using an external merge sort.

Each task sorts its input into runs of bounded length. All runs are range-partitioned on the same
bounds, and the segments in each range are shuffled to one task, which merges them with a loser
tree (Knuth, volume 3, section 5.4.1). Range bounds are full sort keys, so the captures of a hot URL
are spread across tasks instead of causing skew.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from blocklens.functions.sql import Sql, literal, to_named_columns
from blocklens.llm.documents import let, get_shuffle_partitions
from blocklens.operators.joins import join_lookup
from blocklens.sources.scratch import materialize

Item = TypeVar("Item")

MAX_RANGE_CAPTURES = 250_000
MIN_RANGE_CAPTURES = 200
RUN_CAPTURES = 100_000
_SAMPLES_PER_RANGE = 16

_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(?<host>[^/?#:]*)(?<port>:[^/?#]*)?(?<path>[^?#]*)\??(?<query>[^#]*)"
)
_COLUMNS = (
    "page_id",
    "url",
    "captured_at",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
    "archive",
    "offset",
    "length",
)


def build_capture_index(records: DataFrame) -> DataFrame:
    """Assign an index position to each record from `read_archives`, dropping the payloads.

    `position` is 0-based, ordered by `url_key`, capture time, `page_id` (nulls first), archive and
    offset. `capture_no` is the 1-based row number within a `url_key`, and `n_captures` is the row
    count for that key. A null URL gets an empty key. Empty input produces empty output.
    """
    keyed_df = records.select(*_COLUMNS, *to_named_columns(url_key=url_key("url")))
    keyed_df = keyed_df.withColumn("captured_at", F.unix_micros("captured_at"))
    captures = materialize(
        keyed_df.select("*", *to_named_columns(sort_key=_sort_key()))
    )
    bounds_bc = captures.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(captures)
    )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_partition_run(run, bounds_bc.value) for run in _sorted_runs(batches))

    segment_schema = (
        StructType()
        .add("key_range", "long")
        .add("captures", ArrayType(captures.schema))
    )
    merged_schema = (
        StructType(list(captures.schema)).add("key_range", "long").add("place", "long")
    )
    segments_df = captures.mapInArrow(partition_runs, segment_schema)
    range_sorted_df = segments_df.groupBy("key_range").applyInArrow(
        _merge_range, merged_schema
    )
    merged_df = materialize(range_sorted_df.drop("sort_key"))

    offset_expr = "sum(count) OVER (ORDER BY key_range) - count AS earlier"
    offsets_df = materialize(
        merged_df.groupBy("key_range").count().selectExpr("key_range", offset_expr)
    )
    index_df = join_lookup(merged_df, offsets_df, ["key_range"], ["place"])
    index_df = index_df.withColumns(
        {
            "position": F.expr("earlier + place"),
            "captured_at": F.timestamp_micros("captured_at"),
        }
    )
    repeated_urls_df = materialize(
        index_df.groupBy("url_key")
        .agg(*to_named_columns(start="min(position)", n="count(*)"))
        .filter("n > 1")
    )
    return join_lookup(
        index_df, repeated_urls_df, ["url_key"], ["position"], "left"
    ).select(
        "position",
        "url_key",
        *to_named_columns(
            capture_no="nvl(position - start, 0) + 1", n_captures="nvl(n, 1)"
        ),
        *_COLUMNS,
    )


def url_key(url: Sql) -> Sql:
    """Canonicalize a URL to SURT form, `org,example)/path?a=1&b=2`, so that URLs sort by site.

    Case, scheme, user info, `www`, default port, fragment and query parameter order are ignored.
    """
    host, port, path, query = (
        f"regexp_extract(lower(nvl({url}, '')), {literal(_URL_PATTERN)}, {group})"
        for group in range(1, 5)
    )
    key = (
        f"array_join(reverse(split({host}, '[.]')), ',')"
        " || if(_port IN (':80', ':443'), '', _port) || ')' || if(_path = '', '/', _path)"
        " || if(_query = '', '', '?' || array_join(sort_array(split(_query, '&')), '&'))"
    )
    return f"if({url} IS NULL, '', {let(key, _port=port, _path=path, _query=query)})"


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs using a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost the comparison there, so advancing a run takes only
    one comparison per level on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(a: int, b: int) -> bool:
        return heads[b] is None or (
            heads[a] is not None and (heads[a], a) < (heads[b], b)
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if precedes(a, b) else (b, a)

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _sort_key() -> Sql:
    """Build a binary key that sorts in index order. Numbers are hex with the sign bit flipped."""
    time, page, offset = (
        f"nvl(lpad(hex({column} ^ shiftleft(1L, 63)), 16, '0'), '')"
        for column in ("captured_at", "page_id", "offset")
    )
    return f"binary(concat_ws(char(0), url_key, {time}, {page}, archive, {offset}))"


def _sample_range_bounds(captures: DataFrame) -> list[bytes]:
    """Sample one boundary sort key per range, splitting the captures into roughly equal ranges."""
    total_rows = captures.count()
    rows_per_task = total_rows // get_shuffle_partitions(captures)
    rows_per_range = min(MAX_RANGE_CAPTURES, max(MIN_RANGE_CAPTURES, rows_per_task))
    sample_df = captures.select("sort_key").sample(
        min(1.0, _SAMPLES_PER_RANGE / rows_per_range), seed=0
    )
    numbered_df = sample_df.orderBy("sort_key").withColumn(
        "n", F.monotonically_increasing_id()
    )
    return sorted(
        numbered_df.filter(f"n % {_SAMPLES_PER_RANGE} = 0")
        .toArrow()["sort_key"]
        .to_pylist()
    )


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= RUN_CAPTURES:
            yield pa.Table.from_batches(buffer).sort_by("sort_key")
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by("sort_key")


def _partition_run(run: pa.Table, bounds: Sequence[bytes]) -> pa.RecordBatch:
    """Split a sorted run at the range bounds, returning one row per non-empty key range."""
    keys = run["sort_key"].to_pylist()
    range_ids, offsets = [], [0]
    while offsets[-1] < len(keys):
        range_ids.append(bisect_right(bounds, keys[offsets[-1]]))
        is_last_range = range_ids[-1] == len(bounds)
        offsets.append(
            len(keys) if is_last_range else bisect_left(keys, bounds[range_ids[-1]])
        )
    segments = pa.ListArray.from_arrays(offsets, run.to_struct_array().combine_chunks())
    return pa.record_batch({"key_range": range_ids, "captures": segments})


def _merge_range(segments: pa.Table) -> pa.Table:
    runs = segments["captures"].combine_chunks()
    captures = pa.Table.from_struct_array(runs.flatten())
    keys = captures["sort_key"].to_pylist()
    offsets = list(accumulate(runs.value_lengths().to_pylist(), initial=0))
    indexed_runs = [
        zip(keys[start:end], count(start)) for start, end in zip(offsets, offsets[1:])
    ]
    merged = captures.take([row_index for _, row_index in merge_runs(indexed_runs)])
    merged = merged.append_column(
        "key_range", pa.repeat(segments["key_range"][0], len(keys))
    )
    return merged.append_column("place", pa.array(np.arange(len(keys))))
