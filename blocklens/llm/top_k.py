"""Exact top-k inner product search using term-at-a-time scoring.

Vectors are treated as sparse rows of integer weights, where a term is a dimension index. Queries
and candidates are each hash-partitioned into blocks of bounded size, and a task scores one query
block against one candidate block. It builds an inverted index of the candidates, accumulates each
term's weighted postings into dense score arrays, and selects each query's top k with
`np.partition`. Spark then merges the per-block results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blocklens.functions.sql import Sql, to_named_columns

QUERY_BLOCK_ROWS = 8192
CANDIDATE_BLOCK_ROWS = 8192
# Number of queries scored together, small enough for their score arrays to stay in the CPU cache.
_QUERIES_PER_BATCH = 8

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `weights`, computed as `floor(scale * x)` for each `x` in `embedding`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = "x -> x IS NOT NULL AND abs(double(x)) < double('Infinity')"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND forall(embedding, {is_finite})"
    )
    weights = f"transform(embedding, x -> floor({scale} * double(x)))"
    return valid_df.select(*to_named_columns(vec_id="bigint(vec_id)", weights=weights))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must have the schema returned by `quantize`. Ranks start at 1, and ties are broken
    by the smaller `vec_id`. Candidates with the query's own id are excluded. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. Duplicate candidates are ranked
    separately, duplicate queries are deduplicated, and distinct queries with the same id share one
    ranking. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.select("vec_id", "weights").distinct()
    num_query_blocks = -(-queries.count() // QUERY_BLOCK_ROWS) or 1
    num_candidate_blocks = -(-candidates.count() // CANDIDATE_BLOCK_ROWS) or 1
    # Aggregate duplicates so that block sizes stay bounded even if one row dominates the table.
    candidates = candidates.groupBy("vec_id", "weights").agg(
        *to_named_columns(copies=f"least(count(*), {k})")
    )

    def group_by_tile(df: DataFrame, query_block: Sql, candidate_block: Sql):
        tile_cols = to_named_columns(
            query_block=query_block, candidate_block=candidate_block
        )
        # Both sides may derive from the same table, so `toDF` avoids ambiguous column references.
        return (
            df.toDF(*df.columns)
            .select("*", *tile_cols)
            .groupBy("query_block", "candidate_block")
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(query_rows, candidate_rows, k), _HITS_SCHEMA
        )

    hits = (
        group_by_tile(
            queries,
            _hash_to_block(num_query_blocks),
            _replicate_to_all_blocks(num_candidate_blocks),
        )
        .cogroup(
            group_by_tile(
                candidates,
                _replicate_to_all_blocks(num_query_blocks),
                _hash_to_block(num_candidate_blocks),
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return hits.select(
        "query_id", *to_named_columns(rank=rank), "vec_id", "score"
    ).filter(f"rank <= {k}")


def _hash_to_block(num_blocks: int) -> Sql:
    return f"int(pmod(xxhash64(vec_id, weights), {num_blocks}))"


def _replicate_to_all_blocks(num_blocks: int) -> Sql:
    return f"explode(sequence(0, {num_blocks - 1}))"


class _Postings(NamedTuple):
    """A term's row indices and weights. Terms in most rows are stored densely, as a full slice."""

    rows: np.ndarray | slice
    weights: np.ndarray


def _build_inverted_index(vectors: pa.ListArray, dtype: type) -> dict[int, _Postings]:
    lengths = vectors.value_lengths().to_numpy()
    weights = vectors.flatten().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    terms = np.arange(len(weights)) - (np.cumsum(lengths) - lengths)[rows]
    entries = np.flatnonzero(weights)
    entries = entries[np.argsort(terms[entries], kind="stable")]
    unique_terms, starts = np.unique(terms[entries], return_index=True)

    index = {}
    for term, term_entries in zip(unique_terms.tolist(), np.split(entries, starts[1:])):
        if 2 * len(term_entries) > len(vectors):
            index[term] = _Postings(slice(None), np.zeros(len(vectors), dtype))
            index[term].weights[rows[term_entries]] = weights[term_entries].astype(
                dtype
            )
        else:
            index[term] = _Postings(
                rows[term_entries], weights[term_entries].astype(dtype)
            )
    return index


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not (queries.num_rows and candidates.num_rows):
        return
    expanded_indices = np.repeat(
        np.arange(candidates.num_rows), candidates["copies"].to_numpy()
    )
    candidates = candidates.take(expanded_indices).sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    candidate_vectors, query_vectors = (
        table["weights"].combine_chunks() for table in (candidates, queries)
    )
    # Cauchy-Schwarz bounds the scores. Fall back to Python integers if int64 could overflow.
    dtype = (
        np.int64
        if _max_norm(candidate_vectors) * _max_norm(query_vectors) < 2.0**62
        else object
    )
    index = _build_inverted_index(candidate_vectors, dtype)

    for offset in range(0, len(query_vectors), _QUERIES_PER_BATCH):
        query_batch = query_vectors.slice(offset, _QUERIES_PER_BATCH)
        scores = np.zeros((len(query_batch), len(candidate_ids)), dtype)
        for term, query_postings in _build_inverted_index(query_batch, dtype).items():
            if postings := index.get(term):
                indexer = query_postings.rows, postings.rows
                if not any(isinstance(rows, slice) for rows in indexer):
                    indexer = np.ix_(*indexer)
                scores[indexer] += np.multiply.outer(
                    query_postings.weights, postings.weights
                )
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        for query_id, query_scores in zip(query_ids[offset:], scores):
            top_rows = _select_top_k(
                query_scores, np.flatnonzero(candidate_ids != query_id), k
            )
            yield pa.record_batch(
                [
                    np.full(len(top_rows), query_id),
                    candidate_ids[top_rows],
                    query_scores[top_rows],
                ],
                _HITS_SCHEMA,
            )


def _select_top_k(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Select the `k` highest-scoring `rows` without sorting, breaking ties by the earlier row."""
    if len(rows) <= k:
        return rows
    scores = scores[rows]
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate([rows[scores > kth_score], rows[scores == kth_score]])[:k]


def _max_norm(vectors: pa.ListArray) -> float:
    squares = vectors.flatten().to_numpy().astype(float) ** 2
    return (
        np.bincount(vectors.value_parent_indices().to_numpy(), squares, 1).max() ** 0.5
    )
