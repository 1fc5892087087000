import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from blocklens.llm import queries, simhash, vantage_tree
from blocklens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(texts, max_distance):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in texts
    )


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c a b c a b c",
        pytest.param(generate_prose(1, 70_000), id="long"),
    ],
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint((text or "").encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_vp_tree_finds_exactly_the_pairs_within_radius(monkeypatch, radius):
    monkeypatch.setattr(vantage_tree, "LEAF_POINTS", 32)
    rng = np.random.default_rng(radius)
    centers = rng.integers(2**64, size=300, dtype=np.uint64)
    points = np.concatenate([centers.repeat(4), centers[:1].repeat(600)])
    for _ in range(3):
        bit_flips = rng.integers(2, size=len(points), dtype=np.uint64)
        points ^= bit_flips << rng.integers(64, size=len(points), dtype=np.uint64)
    points = np.unique(points)
    batches = vantage_tree.find_pairs_within_radius(points, radius)
    actual = {frozenset(pair) for batch in batches for pair in zip(*batch)}
    expected_indices = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= radius)
    assert actual == {
        frozenset(points[pair]) for pair in expected_indices if pair[0] != pair[1]
    }


def test_transitive_matches_across_shards_form_one_component(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(simhash, "MIN_SHARD_POINTS", 1)
    words = split_words(generate_prose(0, 1_000))
    texts = {1_000 - n: " ".join(words[n : n + 800]) for n in range(200)}
    texts |= {n: generate_prose(n % 150, 40) for n in range(200)}
    groups_df = near_duplicate_groups(make_documents(spark, list(texts.items())))
    expected = [
        (doc_id, component) for doc_id, _, component in brute_force_clusters(texts, 2)
    ]
    assert collect_tuples(groups_df.select("doc_id", "component_id")) == expected
    assert 150 < len({component for _, component in expected}) < 200


def test_query_matches_brute_force(spark, small, small_texts):
    assert collect_tuples(queries.simhash_groups(spark, small)) == brute_force_clusters(
        small_texts, 2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    first, second, third = (generate_prose(n, 60) for n in range(3))
    rows = [(5, first), (5, first), (7, first.upper()), (None, first), (5, second)]
    rows += [(None, third), (None, third + " "), (9, None), (8, " "), (10, "")]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    null_id_row, *other_rows = collect_tuples(deduplicated_df.select("doc_id", "text"))
    assert null_id_row in [(None, third), (None, third + " ")]
    assert other_rows == sorted([(5, first), (5, second), (8, " ")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
