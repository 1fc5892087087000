import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from blocklens.llm import lm_scoring, queries
from blocklens.llm.lm_scoring import TrainingConfig, score_documents, train_model
from blocklens.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import executed_plan

SHAPE = NetworkShape(reach=2, hidden=8, classes=5)
TRAINING = TrainingConfig(SHAPE, steps_per_epoch=2, mask_rate=0.5, batch_tokens=64)


def generate_patterned_text(seed, words=150):
    """Generate text from a mostly deterministic Markov chain, with occasional rare words."""
    rng = random.Random(seed)
    state, tokens = rng.randrange(20), []
    for _ in range(words):
        state = (state + 7) % 20 if rng.random() < 0.95 else rng.randrange(20)
        tokens.append(
            f"w{state}" if rng.random() < 0.98 else f"rare{rng.randrange(200)}"
        )
    return " ".join(tokens)


def test_probabilities_sum_to_one_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    initial_network = WindowNetwork.untrained(SHAPE, np.arange(SHAPE.tokens), seed=1)
    network = WindowNetwork(SHAPE, initial_network.parameters.astype(float))
    same_context = np.tile([[3], [25], [0], [7]], SHAPE.tokens)
    log_probs = network.log_probabilities(same_context, np.arange(SHAPE.tokens))
    assert np.exp(log_probs).sum() == pytest.approx(1)

    examples = rng.integers(26, size=(4, 50)), rng.integers(25, size=50)
    delta = rng.normal(0, 1e-6, len(network.parameters))
    ll_minus, ll_plus = (
        WindowNetwork(SHAPE, network.parameters + sign * delta)
        .log_probabilities(*examples)
        .sum()
        for sign in (-1, 1)
    )
    assert network.gradient(*examples) @ delta == pytest.approx(
        (ll_minus - ll_plus) / 2, rel=1e-4
    )


@pytest.fixture(scope="module")
def corpus():
    return [generate_patterned_text(seed) for seed in range(400)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm_scoring, "COMMON_WORDS", 80)
        return train_model(make_documents(spark, corpus), TRAINING)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    text = generate_patterned_text(seed=-1_000, words=2_000)
    shuffled = " ".join(random.Random(1).sample(text.split(), 2_000))
    scores_df = score_documents(make_documents(spark, [text, shuffled]), model)
    original_row, shuffled_row = scores_df.sort("doc_id").collect()
    assert original_row.perplexity < 3 and shuffled_row.perplexity > 20


def test_score_sums_token_log_probs_given_bidirectional_context(
    spark, corpus, model, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_TOKENS_AT_ONCE", 37)
    counts = Counter(" ".join(corpus).split())
    assert dict(model.word_counts.collect()) == counts
    assert SHAPE.tokens < model.common_words.num_rows <= 80
    vocab = sorted(counts, key=lambda word: (-counts[word], word))[: SHAPE.tokens - 1]
    oov_total = 1 + sum(n for word, n in counts.items() if word not in vocab)

    def reference_score(words):
        tokens = [vocab.index(word) if word in vocab else len(vocab) for word in words]
        padded = [SHAPE.tokens] * 2 + tokens + [SHAPE.tokens] * 2
        total = sum(
            math.log(counts.get(w, 1) / oov_total) for w in words if w not in vocab
        )
        for i, token in enumerate(tokens):
            context = np.array([padded[i : i + 2] + padded[i + 3 : i + 5]]).T
            total += model.network.log_probabilities(context, np.array([token]))[0]
        return total

    texts = [*corpus[:30], "w1", "never seen", " ".join(f"rare{n}" for n in range(200))]
    for row in score_documents(
        make_documents(spark, texts).coalesce(2), model
    ).collect():
        words = texts[row.doc_id].split()
        assert row.n_tokens == len(words)
        assert row.log_likelihood == pytest.approx(reference_score(words), rel=1e-4)


def test_join_is_salted_when_input_is_skewed_on_a_rare_word(
    spark, model, as_on_a_cluster
):
    common = set(model.common_words["word"].to_pylist())
    n, word = max(
        (n, word) for word, n in model.word_counts.collect() if word not in common
    )
    scores_df = score_documents(
        make_documents(spark, ["unseen " * 5, *[f"{word} " * 5] * 100]), model
    )
    assert n > 1 and re.search(r"Join \[word#\d+, salt#", executed_plan(scores_df))
    unseen, *seen = (row.log_likelihood for row in scores_df.sort("doc_id").collect())
    assert seen == pytest.approx([unseen + 5 * math.log(n)] * 100, rel=1e-4)


def test_training_is_deterministic(spark, corpus, model):
    retrained = train_model(make_documents(spark, corpus), TRAINING)
    assert np.array_equal(retrained.network.parameters, model.network.parameters)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, generate_prose(1, 48_000))]
    rows += [(None, "Hello, WORLD."), (None, "hello , world .")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    scores = score_documents(docs, train_model(docs, TRAINING)).sort("doc_id").collect()
    assert len(scores) == len(rows)
    assert scores[0] == pytest.approx(scores[1]) and scores[0].n_tokens == 4
    assert scores[2:5] == [(n, 0, 0.0, None) for n in range(3)]
    assert scores[-1].n_tokens == 52_000
    assert all(-math.inf < row.log_likelihood < 0 for row in scores[5:])


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_model(make_documents(spark, []), TRAINING)
    assert score_documents(make_documents(spark, []), model).collect() == []
    assert (
        score_documents(make_documents(spark, ["some words"]), model).first().n_tokens
        == 2
    )


def test_query_scores_every_document(spark, small, small_texts):
    scores = queries.pseudo_likelihoods(spark, small).collect()
    assert sorted(row.doc_id for row in scores) == sorted(small_texts)
    assert all(1 < row.perplexity < math.inf for row in scores)
