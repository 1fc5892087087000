import random

import pytest
from pyspark.sql import functions as F

from blocklens.llm import line_dedup
from blocklens.llm.edit_distance import bounded_edit_distance
from blocklens.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_tuples


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(text, n_edits, rng, alphabet):
    """Apply `n_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        removed, added = rng.choice([(0, 1), (1, 0), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * added + text[pos + removed :]
    return text


def brute_force_dedup(texts, max_edits, min_length):
    def is_near_duplicate(a, b):
        comparable = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return comparable and distance(a, b) <= max_edits

    seen = set()
    for doc_id, text in enumerate(texts):
        retained_lines, repeated, similar = [], [], []
        for line_no, line in enumerate(text.split("\n")):
            if line in seen:
                repeated.append(line_no)
            elif split_words(line) and any(
                is_near_duplicate(line, seen_line) for seen_line in seen
            ):
                similar.append(line_no)
            else:
                retained_lines.append(line)
            if split_words(line):
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), repeated, similar


def collect_results(deduped_df):
    return collect_tuples(
        deduped_df.select("doc_id", "text", "repeated_lines", "similar_lines")
    )


@pytest.mark.parametrize("bound", [0, 1, 2, 5, 30])
def test_bounded_edit_distance_matches_reference(spark, bound):
    rng = random.Random(bound)
    pairs = []
    for _ in range(1500):
        alphabet = rng.choice(["ab", "abcé🙂 "])
        text = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 9, 20, 70])))
        n_edits = rng.randint(0, 2 * bound + 2)
        pairs.append((text, apply_random_edits(text, n_edits, rng, alphabet)))
    result_df = make_df(spark, "a string, b string", pairs).select(
        "a", "b", F.expr(bounded_edit_distance("a", "b", bound)).alias("edits")
    )
    assert collect_tuples(result_df) == sorted(
        (a, b, min(distance(a, b), bound + 1)) for a, b in pairs
    )


@pytest.mark.parametrize(
    ("max_edits", "min_length", "crowd"),
    [(2, 24, 1000), (2, 24, 0), (3, 5, 4), (1, 10, 4)],
)
def test_finds_all_near_duplicates_with_and_without_hot_keys(
    spark, monkeypatch, as_on_a_cluster, max_edits, min_length, crowd
):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng = random.Random(crowd)
    alphabet = "abcdefgé🙂 "
    lengths = [6, 11, 22, 23, 24, 25, 26, 34, 35, 36, 37, 47, 48, 49] * 4
    templates = ["".join(rng.choices(alphabet, k=length)) for length in lengths]

    def random_line():
        n_edits = rng.randint(0, max_edits + 1)
        return apply_random_edits(rng.choice(templates), n_edits, rng, alphabet)

    texts = ["\n".join(random_line() for _ in range(6)) for _ in range(60)]
    expected = list(brute_force_dedup(texts, max_edits, min_length))
    assert sum(len(similar) for *_, similar in expected) > 40
    assert (
        collect_results(
            dedup_lines(make_documents(spark, texts), max_edits, min_length)
        )
        == expected
    )


def test_hot_key_is_split_into_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 100)
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1L, id) AS key", "id AS place"
    )
    tiled_df, max_tiles = line_dedup.assign_tiles(skewed_df)
    sizes = [size for *_, size in tiled_df.groupBy("key", "tile").count().collect()]
    assert max_tiles == 30 and sum(sizes) == 9000 and max(sizes) < 150


def test_finds_near_duplicates_across_tiles_of_a_hot_key(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 8)
    rng = random.Random(1)
    # These letters are six code points apart, so all lines match in five of six character classes.
    codes = ("".join(rng.choices("agmsy", k=6)) for _ in range(100))
    texts = [f"Your parcel {code} is sent" for code in codes]
    expected = list(brute_force_dedup(texts, 2, 24))
    assert 20 < sum(len(similar) for *_, similar in expected) < 90
    assert collect_results(dedup_lines(make_documents(spark, texts))) == expected


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_line = generate_prose(1, 20_000, per_line=20_000)
    rows = [
        (None, "Home\nlast of all"),
        (1, None),
        (2, ""),
        (3, "Home\n\n \nHome\n\nHomer"),
        (3, "Home\n\n \nHome\n\nHomer"),
        (4, "Homer\nHome"),
        (5, long_line),
        (6, f"X{long_line[1:-1]}Y\nends"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = dedup_lines(docs)
    assert_no_python_udfs(deduped_df)
    assert set(deduped_df.columns) == {*docs.columns, "similar_lines"}
    assert collect_tuples(deduped_df.select("line", "text_key").distinct()) == [
        ("extra", "extra")
    ]
    assert collect_results(deduped_df) == [
        (None, "last of all", [0], []),
        (1, None, [], []),
        (2, "", [], []),
        (3, "Home\n\n \n\nHomer", [3], []),
        (3, "Home\n\n \n\nHomer", [3], []),
        (4, "", [0, 1], []),
        (5, long_line, [], []),
        (6, "ends", [], [0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        dedup_lines(
            make_documents(spark, []).select("doc_id", "text"), max_edits=0
        ).collect()
        == []
    )
