"""Exact and near-duplicate line removal across a corpus.

Near-duplicates are found with a segment-partition join (Li, Deng, Wang and Feng, 2011). Each line
is split into `max_edits + 1` segments, so any near-duplicate contains at least one of them
unchanged and at almost the same offset. Segments are indexed by number and width, each line probes
the index with the few substrings that could match, and candidate pairs are verified with a banded
bit-parallel edit distance.

Exact duplicates are collapsed first, and only hashes are shuffled until candidates are found.
Templated lines turn shared segments into hot keys, which are excluded from the candidate join and
handled by `_find_near_duplicates_in_hot_keys`.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.functions.sql import Sql, to_named_columns
from blocklens.llm.documents import (
    ROW_KEY,
    unpack_passthrough_columns,
    has_word,
    let,
    split_lines,
    pack_passthrough_columns,
)
from blocklens.llm.edit_distance import bounded_edit_distance
from blocklens.operators.joins import join_lookup
from blocklens.sources.scratch import materialize

# A segment shared by more distinct lines than this is a hot key. Affects performance, not results.
CROWD = 16
# Approximate number of lines per hot key that a task holds at once. Does not affect results.
TILE_LINES = 2048

# Lines are treated as equal when both hashes (128 bits in total) match.
_LINE_HASHES = {"line_hash": "xxhash64(line)", "second_hash": "xxhash64(1, line)"}
_LINE_POSITION = "struct(id_key, text_key, line_no)"


def dedup_lines(
    documents: DataFrame, max_edits: int = 2, min_length: int = 24
) -> DataFrame:
    """Remove lines from `text` that are exact or near-duplicates of an earlier line in the corpus.

    Lines are ordered by `doc_id` (nulls last), then by line number. Two lines of at least
    `min_length` characters are near-duplicates if they are within `max_edits` edits; shorter lines
    must match exactly. The earlier line may itself be removed. Blank lines are always kept.

    Returns every input row with `repeated_lines` and `similar_lines` added: the 0-based numbers of
    the lines removed as exact and near-duplicates. Existing columns with those names are replaced.
    Null text stays null, and text that loses all its lines becomes empty. Rows with the same id and
    text count as one document and get the same result; different texts with the same id are ordered
    by hash. Empty input produces empty output.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and below min_length")
    docs_df = pack_passthrough_columns(documents, "doc_id", "text").select(
        "*", *to_named_columns(ROW_KEY)
    )
    lines = (
        docs_df.selectExpr(
            *ROW_KEY, f"posexplode({split_lines('text')}) AS (line_no, line)"
        )
        .filter(has_word("line"))
        .select(
            "line",
            *to_named_columns(
                _LINE_HASHES, place=_LINE_POSITION, length="length(line)"
            ),
        )
    )
    distinct_df = materialize(_distinct_lines(lines, max_edits, min_length))

    duplicated_df = materialize(
        distinct_df.filter("copies > 1").select(*_LINE_HASHES, "first_place")
    )
    occurrences_df = join_lookup(
        lines.select(*_LINE_HASHES, "place"),
        duplicated_df,
        list(_LINE_HASHES),
        ["place"],
    )
    exact_dups_df = occurrences_df.filter("place != first_place").selectExpr(
        "place.*", "true AS exact"
    )
    near_dups_df = _find_near_duplicate_lines(
        docs_df, distinct_df, max_edits
    ).selectExpr("place.*", "false AS exact")
    removals_df = materialize(
        exact_dups_df.union(near_dups_df)
        .groupBy(*ROW_KEY)
        .agg(
            *to_named_columns(
                repeated_lines="sort_array(collect_set(line_no) FILTER (WHERE exact))",
                similar_lines="sort_array(collect_set(line_no) FILTER (WHERE NOT exact))",
            )
        )
    )

    retained_line_nos = (
        "array_except(sequence(0, size(lines) - 1), repeated_lines || similar_lines)"
    )
    joined_lines = f"array_join(transform({retained_line_nos}, n -> lines[n]), '\\n')"
    deduped_text = let(joined_lines, lines=split_lines("text"))
    deduped_df = join_lookup(
        docs_df, removals_df, list(ROW_KEY), ["text_key"], "left"
    ).withColumns(
        {
            "text": F.expr(f"if(repeated_lines IS NULL, text, {deduped_text})"),
            "repeated_lines": F.expr("nvl(repeated_lines, array())"),
            "similar_lines": F.expr("nvl(similar_lines, array())"),
        }
    )
    return unpack_passthrough_columns(
        deduped_df, documents, "repeated_lines", "similar_lines"
    )


def _distinct_lines(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return each distinct line's first position, occurrence count, `segments` and `other_probes`.

    A line only probes for lines of equal or shorter length, whose segments have one of two widths.
    """
    segment_keys = _substring_keys("width", max_edits, in_place=True)
    shifted_keys = _substring_keys("width", max_edits, in_place=False)
    narrow_keys = " || ".join(
        _substring_keys("narrow", max_edits, in_place) for in_place in (True, False)
    )
    probe_keys = f"if(narrow = width, {shifted_keys}, {shifted_keys} || {narrow_keys})"
    width_cols = to_named_columns(
        width=_segment_width("length", max_edits),
        narrow=_segment_width(
            f"greatest(length - {max_edits}, {min_length})", max_edits
        ),
    )
    key_cols = to_named_columns(
        segments=f"if(length < {min_length}, NULL, {segment_keys})",
        other_probes=f"if(length < {min_length}, NULL, {probe_keys})",
    )
    any_value_aggs = {
        name: f"any_value({name})" for name in ("length", "segments", "other_probes")
    }
    return (
        lines.select("*", *width_cols)
        .select(*_LINE_HASHES, "place", "length", *key_cols)
        .groupBy(*_LINE_HASHES)
        .agg(
            *to_named_columns(
                any_value_aggs, first_place="min(place)", copies="count(*)"
            )
        )
    )


def _segment_width(length: Sql, max_edits: int) -> Sql:
    """Return the segment width, rounded down so that lines of similar length usually share it."""
    base_width = f"int({length} DIV {max_edits + 1})"
    return f"if({base_width} < 8, {base_width}, {base_width} - {base_width} % 4)"


def _substring_keys(width: Sql, max_edits: int, in_place: bool) -> Sql:
    """Build index keys for substrings at the segment offsets if `in_place`, else at shifted ones.

    Some segment `n` is unchanged and preceded by at most `n` edits, which bounds its shift. If it
    is the last segment, no edits follow it, so that one is anchored to the end and never shifts.
    """
    keys = [
        f"xxhash64({n}, substr(line, {n} * {width} + {1 + shift}, {width}))"
        for n in range(max_edits)
        for shift in range(-min(n, max_edits - n), n + 1)
        if (shift == 0) == in_place
    ]
    if in_place:
        keys.append(f"xxhash64({max_edits}, substr(line, length - {width} + 1))")
    return f"CAST(array({', '.join(keys)}) AS ARRAY<BIGINT>)"


def _find_near_duplicate_lines(
    docs_df: DataFrame, distinct_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first `place` of each near-duplicate of an earlier line. Positions may repeat."""
    index_df = distinct_df.selectExpr("explode(segments) AS key", "line_hash", "length")
    probes_df = distinct_df.selectExpr(
        "explode(segments || other_probes) AS key", "line_hash", "length"
    )
    hot_keys_df = materialize(
        index_df.groupBy("key").count().filter(f"count > {CROWD}")
    )
    hot_lines_df = materialize(
        join_lookup(probes_df, hot_keys_df, ["key"], ["line_hash"])
        .select("line_hash")
        .distinct()
    )
    cold_index_df = join_lookup(
        index_df, hot_keys_df, ["key"], ["line_hash"], "left"
    ).filter("count IS NULL")
    candidates_df = materialize(
        cold_index_df.alias("a")
        .hint("shuffle_hash")
        .join(probes_df.alias("b"), "key")
        .filter(
            f"a.line_hash != b.line_hash AND b.length - a.length BETWEEN 0 AND {max_edits}"
        )
        .selectExpr("a.line_hash AS hash_a", "b.line_hash AS hash_b")
        .distinct()
    )

    hashes_df = candidates_df.selectExpr(
        "explode(array(hash_a, hash_b)) AS line_hash"
    ).union(hot_lines_df)
    texts_df = materialize(
        _fetch_line_texts(docs_df, distinct_df, materialize(hashes_df.distinct()))
    )
    pairs_df = candidates_df
    for side, other_side in ("ab", "ba"):
        side_texts_df = texts_df.toDF(f"hash_{side}", f"place_{side}", f"line_{side}")
        pairs_df = join_lookup(
            pairs_df, side_texts_df, [f"hash_{side}"], [f"hash_{other_side}"]
        )
    verified_df = pairs_df.filter(
        f"{bounded_edit_distance('line_a', 'line_b', max_edits)} <= {max_edits}"
    )
    hot_matches_df = _find_near_duplicates_in_hot_keys(
        texts_df.join(hot_lines_df, "line_hash"), max_edits
    )
    return verified_df.selectExpr("greatest(place_a, place_b) AS place").union(
        hot_matches_df
    )


def _fetch_line_texts(
    docs_df: DataFrame, distinct_df: DataFrame, hashes_df: DataFrame
) -> DataFrame:
    """Rescan the documents to get `line_hash`, first `place` and `line` for the given hashes."""
    first_positions_df = distinct_df.select("line_hash", "first_place.*")
    line_nos_df = materialize(
        join_lookup(first_positions_df, hashes_df, ["line_hash"], ["text_key"])
        .groupBy(*ROW_KEY)
        .agg(*to_named_columns(line_nos="collect_list(line_no)"))
    )
    selected_lines = let(
        "transform(line_nos, n -> struct(n, lines[n]))", lines=split_lines("text")
    )
    return (
        join_lookup(
            docs_df.select(*ROW_KEY, "text"), line_nos_df, list(ROW_KEY), ["text_key"]
        )
        .selectExpr(*ROW_KEY, f"inline({selected_lines}) AS (line_no, line)")
        .select(
            *to_named_columns(
                line_hash=_LINE_HASHES["line_hash"], place=_LINE_POSITION
            ),
            "line",
        )
        .distinct()
    )


def _find_near_duplicates_in_hot_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line that is a near-duplicate of an earlier one in `lines`.

    These lines typically differ by a word or a number, so positional segments cannot separate
    them. Instead, the alphabet is partitioned into character classes. An edit affects at most two
    classes, so near-duplicates have identical subsequences in at least two. Each pair of classes
    forms a blocking key, and lines that share a key are compared with a semi-join, which stops at
    the first match and never emits pairs.
    """
    num_classes = 2 * max_edits + 2
    class_hashes = ", ".join(
        f"xxhash64({n}, filter(codes, c -> c % {num_classes} = {n}))"
        for n in range(num_classes)
    )
    pair_hashes = ", ".join(
        f"xxhash64(readings[{m}], readings[{n}])"
        for m, n in combinations(range(num_classes), 2)
    )
    blocking_keys = let(
        f"array({pair_hashes})",
        codes="transform(split(line, ''), character -> ascii(character))",
        readings=f"array({class_hashes})",
    )
    keyed_df = materialize(
        lines.select(
            "place",
            "line",
            *to_named_columns(length="length(line)", keys=blocking_keys),
        )
    )
    entries_df = keyed_df.selectExpr("explode(keys) AS key", "place", "length", "line")
    return _search_tiles(*assign_tiles(entries_df), max_edits)


def assign_tiles(entries_df: DataFrame) -> tuple[DataFrame, int]:
    """Salt large keys by adding `tiles`, the tile count per `key`, and each entry's `tile` index.

    Also returns the maximum tile count of any key. The tile is derived from a hash of `place`, so
    the assignment is deterministic across task retries.
    """
    tile_counts_df = entries_df.groupBy("key").agg(
        *to_named_columns(tiles=f"ceil(count(*) / {TILE_LINES})")
    )
    large_keys_df = materialize(tile_counts_df.filter("tiles > 1"))
    tiled_df = (
        join_lookup(entries_df, large_keys_df, ["key"], ["place"], "left")
        .withColumn("tiles", F.expr("nvl(tiles, 1)"))
        .withColumn("tile", F.expr("pmod(xxhash64(place), tiles)"))
    )
    return tiled_df, large_keys_df.selectExpr("nvl(max(tiles), 1)").first()[0]


def _search_tiles(tiled_df: DataFrame, max_tiles: int, max_edits: int) -> DataFrame:
    """Return the `place` of each entry that is a near-duplicate of an earlier one with its key.

    Each line probes its own tile first. Every later pass doubles the number of tiles searched,
    until the line matches or no tiles remain. This spreads a hot key across tasks while still
    ending a line's search early on a match.
    """
    join_condition = F.expr(
        "a.key = b.key AND a.tile = b.tile"
        f" AND if(b.place < a.place AND abs(a.length - b.length) <= {max_edits},"
        f" {bounded_edit_distance('a.line', 'b.line', max_edits)} <= {max_edits}, false)"
    )

    def find_matches(probes_df: DataFrame) -> DataFrame:
        candidates_df = tiled_df.alias("b").hint("merge")
        return (
            probes_df.alias("a")
            .join(candidates_df, join_condition, "left_semi")
            .select("place")
        )

    matches_df = find_matches(tiled_df)
    tiles_searched = 1
    while tiles_searched < max_tiles:
        matches_df = materialize(matches_df.distinct())
        probes_df = (
            tiled_df.filter(f"tiles > {tiles_searched}")
            .join(matches_df, "place", "left_anti")
            .withColumn(
                "step",
                F.expr(
                    f"explode(sequence({tiles_searched}L, least({2 * tiles_searched}, tiles) - 1))"
                ),
            )
            .withColumn("tile", F.expr("(tile + step) % tiles"))
        )
        matches_df = matches_df.union(find_matches(probes_df))
        tiles_searched = 2 * tiles_searched
    return matches_df
