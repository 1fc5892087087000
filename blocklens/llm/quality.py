"""Threshold-based quality rules, compiled into a single projection of built-in functions.

The rules are modeled on those published with Gopher (Rae et al., 2021). They need no shuffle or
Python UDFs, and each text is tokenized only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from blocklens.functions.sql import Sql, literal
from blocklens.llm.documents import (
    unpack_passthrough_columns,
    has_word,
    let,
    split_lines,
    pack_passthrough_columns,
    split_words,
)

SYMBOLS = "#*$%&|<>"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by are this at from have".split(),
    *"de la le et les des en un du une que est pour qui dans par sur au pas avec".split(),
    *"der die und den von zu das mit sich auf für ist im dem nicht ein eine als".split(),
    *"el y los se del las por con no una su para es al".split(),
)


class QualityRule(NamedTuple):
    """A document passes if `signal`, or its ratio to the signal `per`, is within the bounds.

    Ratios are compared exactly by cross-multiplication, so 0/0 satisfies any bounds.
    """

    name: str
    signal: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.25),
    QualityRule("few_letters", "n_letters", per="word_chars", at_least=0.6),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("unfinished_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", at_least=3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the quality signals for `text`, the `failed_rules` names and a `kept` flag to every row.

    Signals are defined in `signal_expressions`. New columns replace existing ones of the same name.
    All signals are 0 for null or blank text. Rows are evaluated independently, so ids and
    duplicates have no effect.
    """
    signals = signal_expressions(stop_words)
    unknown_signals = {name for rule in rules for name in (rule.signal, rule.per)} - {
        None,
        *signals,
    }
    if unknown_signals:
        raise ValueError(f"Unknown signals: {', '.join(sorted(unknown_signals))}")
    failure_exprs = ", ".join(
        f"if({_rule_predicate(rule)}, NULL, {literal(rule.name)})" for rule in rules
    )
    signal_fields = ", ".join(
        f"bigint({sql}) AS {name}" for name, sql in signals.items()
    )
    output_fields = ", ".join(f"signals.{name} AS {name}" for name in signals)
    result_struct = let(
        f"struct({output_fields}, failed AS failed_rules, size(failed) = 0 AS kept)",
        words=split_words("text"),
        lines=f"filter({split_lines('text')}, line -> {has_word('line')})",
        characters="array_join(words, '')",
        signals=f"struct({signal_fields})",
        failed=f"array_compact(CAST(array({failure_exprs}) AS ARRAY<STRING>))",
    )
    # Unlike field access, `inline` prevents a downstream filter from re-evaluating the struct.
    evaluated_df = pack_passthrough_columns(documents, "text").selectExpr(
        "*", f"inline(array({result_struct}))"
    )
    return unpack_passthrough_columns(
        evaluated_df, documents, *signals, "failed_rules", "kept"
    )


def signal_expressions(stop_words: Iterable[str]) -> dict[str, Sql]:
    """Return the SQL for each signal, in terms of the `words`, `characters` and `lines` bindings.

    Blank lines are excluded. `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """
    case_variants = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }
    is_stop_word = f"word IN ({', '.join(map(literal, sorted(case_variants) or ['']))})"

    def count_matching_lines(pattern: str) -> Sql:
        return f"size(filter(lines, line -> line RLIKE {literal(pattern)}))"

    def count_matching_chars(char_class: str) -> Sql:
        return f"length(regexp_replace(characters, {literal(f'[^{char_class}]+')}, ''))"

    return {
        "n_words": "size(words)",
        "word_chars": "length(characters)",
        "n_symbols": count_matching_chars(SYMBOLS),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) < 4, 0, {_words_in_repeated_windows()})",
        "n_letters": count_matching_chars(r"\p{L}\p{M}"),
        "n_stop_words": f"size(filter(words, word -> {is_stop_word}))",
        "n_lines": "size(lines)",
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": "size(filter(lines, line -> rtrim(line) LIKE ANY ('%...', '%…')))",
    }


def _words_in_repeated_windows() -> Sql:
    """Count the words covered by duplicate trigrams.

    Sorting makes equal trigrams adjacent. The hash leads the sort key only to speed up the sort.
    """
    trigram = "concat_ws(' ', words[at], words[at + 1], words[at + 2])"
    hashed_trigram = f"struct(hash(words[at], words[at + 1], words[at + 2]), {trigram} AS phrase, at)"
    is_duplicate = (
        "w.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)"
    )
    newly_covered = "transform(starts, (at, i) -> least(3, at - get(starts, i - 1)))"
    return let(
        f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
        windows=f"sort_array(transform(sequence(0, size(words) - 3), at -> {hashed_trigram}))",
        starts=f"sort_array(transform(filter(windows, (w, i) -> {is_duplicate}), w -> w.at))",
    )


def _rule_predicate(rule: QualityRule) -> Sql:
    per_signal = f"signals.{rule.per}" if rule.per else "1"
    conditions = ["true"]
    for comparison, bound in ((">=", rule.at_least), ("<=", rule.at_most)):
        if bound is not None:
            numerator, denominator = Fraction(str(bound)).as_integer_ratio()
            conditions.append(
                f"signals.{rule.signal} * {denominator}BD {comparison} {numerator}BD * {per_signal}"
            )
    return " AND ".join(conditions)
