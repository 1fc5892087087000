import random
import re
from collections import Counter

import pytest

from blocklens.llm import queries
from blocklens.llm.documents import read_table
from blocklens.llm.quality import QualityRule, apply_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import executed_plan, collect_tuples

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab# \n", [5, 1, 1, 6, 1], k=n)) for n in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_prose(1, 30_000) * 2,
    ]
    result_df = apply_rules(with_conflicting_columns(make_documents(spark, texts)))
    assert len(set(result_df.columns)) == len(result_df.columns)
    expected = [(n, *reference_signals(text), "extra") for n, text in enumerate(texts)]
    assert collect_tuples(result_df.select("doc_id", *SIGNALS, "words")) == expected


def test_low_quality_text_fails_corresponding_rule(spark):
    clean_text = generate_prose(1, 120)
    # Each text is deliberately degraded to violate the named rule.
    invalid_texts = {
        "too_short": generate_prose(1, 49),
        "repeated_words": clean_text + " " + clean_text,
        "word_length": re.sub(r"(\w{4,})", r"\1\1\1\1", clean_text),
        "symbols": clean_text.replace(" ", " | "),
        "few_letters": re.sub(r"(\w{4,})", r"\1-0123456", clean_text),
        "few_stop_words": clean_text.replace(" ", "x "),
        "repeated_lines": clean_text + "\nthe same line" * 15,
        "bullet_lines": "- " + clean_text.replace("\n", "\n- "),
        "unfinished_lines": clean_text.replace(".", "..."),
        "short_lines": clean_text.replace(" ", "\n"),
    }
    results = (
        apply_rules(make_documents(spark, [clean_text, *invalid_texts.values()]))
        .orderBy("doc_id")
        .collect()
    )
    assert results[0].kept and results[0].failed_rules == []
    for rule_name, row in zip(invalid_texts, results[1:]):
        assert rule_name in row.failed_rules and not row.kept


def test_bounds_are_inclusive_and_exact(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.29)]
    rows = [(None, "# " * n + "a " * (100 - n)) for n in (29, 29, 30)]
    assert collect_tuples(
        apply_rules(make_documents(spark, rows), rules).select("n_symbols", "kept")
    ) == [
        (29, True),
        (29, True),
        (30, False),
    ]
    assert apply_rules(make_documents(spark, []), [], []).collect() == []
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(make_documents(spark, []), [QualityRule("vowels", "n_vowels")])


def test_query_matches_labels_in_one_pass_without_udfs(spark, sample):
    result_df = queries.quality_verdicts(spark, sample)
    assert_no_python_udfs(result_df)
    plan = executed_plan(result_df.filter("kept"))
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1
    for row in result_df.join(read_table(spark, sample, "labels"), "doc_id").collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)
