import random

import duckdb
import pytest

from blocklens.llm import queries
from blocklens.llm import top_k as search
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_frames_equal, make_df, collect_tuples

WEIGHTS_SCHEMA = "vec_id long, weights array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidate_rows
            if n != query_id
        ]
        for rank, (negated_score, n) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, n, -negated_score


@pytest.mark.parametrize("density", [0.15, 0.6])
def test_blockwise_top_k_matches_brute_force(spark, monkeypatch, density):
    monkeypatch.setattr(search, "QUERY_BLOCK_ROWS", 12)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK_ROWS", 60)
    rng = random.Random(1)

    def generate_vector():
        length = rng.choice([0, 5, 12, 12, 12, 12])
        weights = rng.choices([-2, -1, 1, 2], k=length)
        return [weight * (rng.random() < density) for weight in weights]

    rows = [(n, generate_vector()) for n in range(-50, 150)]
    query_rows = rows[::7]
    rows += [rows[7]] * 100 + [(1000, [3] * 12)] * 3
    result_df = search.top_k(
        make_df(spark, WEIGHTS_SCHEMA, query_rows * 2),
        make_df(spark, WEIGHTS_SCHEMA, rows),
        k=5,
    )
    assert collect_tuples(result_df) == sorted(brute_force_top_k(query_rows, rows, 5))


def test_large_scores_are_exact_or_clamped_to_int64_max(spark):
    large_weight = 2**40
    rows = [
        (0, [large_weight, large_weight, 1]),
        (1, [large_weight, -large_weight, 7]),
        (2, [large_weight, 0, 0]),
        (3, [2**20, 0, 1]),
    ]
    result_df = search.top_k(
        make_df(spark, WEIGHTS_SCHEMA, rows[:1]), make_df(spark, WEIGHTS_SCHEMA, rows)
    )
    assert collect_tuples(result_df) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 3, 2**60 + 1),
        (0, 3, 1, 7),
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_embeddings = [None, [None, 1.0], [float("nan")], [1.0, float("-inf")]]
    rows = [
        (0, [0.5, -0.0001]),
        (1, []),
        (None, [1.0]),
        *enumerate(invalid_embeddings, start=2),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )
    vectors_df = search.quantize(embeddings_df)
    assert collect_tuples(vectors_df) == [(0, [512, -1]), (1, [])]
    assert collect_tuples(search.top_k(vectors_df, vectors_df)) == [
        (0, 1, 1, 0),
        (1, 1, 0, 0),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_df(spark, WEIGHTS_SCHEMA, [])
    single_df = make_df(spark, WEIGHTS_SCHEMA, [(1, [1])])
    assert all(
        search.top_k(*inputs).isEmpty()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    )


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as db:
        db.read_parquet(f"{sample}/embeddings.parquet").create_view("embeddings")
        expected = db.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_frames_equal(queries.nearest_vectors(spark, sample), expected)
