from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocklens.errors import JobError
from blocklens.llm import mixing
from blocklens.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_documents,
    plan_mix,
    allocate_sainte_lague,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 60)), max_size=6),
    st.integers(0, 150),
)
def test_sainte_lague_allocates_by_highest_quotient(sources, total):
    quotients = sorted(
        (-Fraction(weight, 2 * n + 1), i)
        for i, (weight, limit) in enumerate(sources)
        for n in range(limit if weight else 0)
    )
    expected = Counter(i for _, i in quotients[:total])
    weights = [weight for weight, _ in sources]
    limits = [limit for _, limit in sources]
    assert allocate_sainte_lague(weights, limits, total) == [
        expected[i] for i in range(len(sources))
    ]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    weights = list(map(Fraction, (5, 2, 1, 1, 0)))
    assert allocate_capped_targets(weights, [10, 30, 500, 500, 9], Fraction(90)) == [
        10,
        30,
        25,
        25,
        0,
    ]
    assert allocate_capped_targets(weights, [1, 2, 0, 4, 9], Fraction(90)) == [
        1,
        2,
        0,
        4,
        0,
    ]


@pytest.fixture(scope="module")
def rows():
    sources = ["B"] * 10 + ["a"] * 120 + ["é"] * 50 + [None] * 20
    prose_rows = [
        (n, generate_prose(n, 100), source) for n, source in enumerate(sources)
    ]
    return [*prose_rows, (900, None, "a"), (901, " ", "ü")]


def test_sources_meet_their_targets_in_every_shard(spark, rows, as_on_a_cluster):
    plan = plan_mix(
        make_documents(spark, rows), MixConfig(shards=4, min_blocks=100)
    ).collect()
    # B and null are capped at twice their size; a and é split the rest of the 30,000 words 2:1.
    targets = {"B": 2_000, "a": 16_000, "é": 8_000, "ü": 0, None: 4_000}
    assert {row.source: row.target for row in plan} == targets
    assert sorted(row.doc_id for row in plan) == [row[0] for row in rows]

    quotas = Counter()
    for row in plan:
        use_counts = Counter(
            span.first_word + n for span in row.spans for n in range(span.words)
        )
        assert set(use_counts) <= set(range(row.size)) and set(use_counts.values()) <= {
            1,
            2,
        }
        assert row.taken == use_counts.total()
        for span in row.spans:
            quotas[row.source, span.shard] += span.words
    assert quotas == {
        (s, n): words / 4 for s, words in targets.items() if words for n in range(4)
    }


def test_sampling_depends_only_on_seed(spark, rows):
    def collect_sample(docs, seed):
        return collect_tuples(
            plan_mix(docs, MixConfig(seed=seed)).select("doc_id", "taken")
        )

    baseline = collect_sample(make_documents(spark, rows), seed=1)
    assert baseline == collect_sample(
        make_documents(spark, rows[::-1]).repartition(3), seed=1
    )
    assert baseline != collect_sample(make_documents(spark, rows), seed=2)


def test_plan_includes_edge_case_long_and_duplicate_rows(spark):
    rows = [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, generate_prose(1, 7), "same")
    ] * 30
    rows.append((2, generate_prose(2, 50_000), "long"))
    plan = plan_mix(with_conflicting_columns(make_documents(spark, rows))).collect()
    assert sorted(row.size for row in plan) == sorted(
        len(split_words(row[1])) for row in rows
    )
    for source in ("odd", "same", "long"):
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=1
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)


def test_mix_upsamples_or_drops_whole_documents(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows))
    mixed_df = mix_documents(docs, MixConfig(weights={"B": 1, "a": 1}, budget=0.4))
    assert mixed_df.schema == docs.schema
    mixed_rows = mixed_df.collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == {"B": 20, "a": pytest.approx(60, abs=1)}
    assert set(mixed_rows) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents(spark, [])).collect() == []


def test_rejects_invalid_config_and_too_many_sources(spark, rows, monkeypatch):
    with pytest.raises(ValueError):
        MixConfig(weights=(1, -1))
    monkeypatch.setattr(mixing, "MAX_QUOTAS", 16)
    with pytest.raises(JobError, match="at most 2 sources"):
        plan_mix(make_documents(spark, rows))
