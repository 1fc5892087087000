"""Bounded edit distance as a single Spark SQL expression.

Implements the bit-vector algorithm of Myers (1999) on a diagonal band, following Hyyrö (2003).
Only cells within `bound` of the main diagonal affect the result, so each matrix column is encoded
as `2 * bound + 1`-bit vectors of positive and negative vertical deltas. Computing the next column
takes a few operations on machine words.
"""

from __future__ import annotations

from blocklens.functions.sql import Sql
from blocklens.llm.documents import let

MAX_BOUND = 30


def bounded_edit_distance(left: Sql, right: Sql, bound: int) -> Sql:
    """Return the Levenshtein distance in code points, or `bound + 1` if it exceeds `bound`.

    The common prefix and suffix are trimmed first, since they cannot affect the distance.
    """
    if not 0 <= bound <= MAX_BOUND:
        raise ValueError(f"The bound must be from 0 to {MAX_BOUND}")
    trimmed_distance = let(
        f"if(least(_m, _n) = 0, _m + _n, {_banded_distance(bound)})",
        _head=_common_prefix_length(left, right),
        _left=f"reverse(substr({left}, _head + 1))",
        _right=f"reverse(substr({right}, _head + 1))",
        _tail=_common_prefix_length("_left", "_right"),
        _m="length(_left) - _tail",
        _n="length(_right) - _tail",
        _rows="split(substr(_left, _tail + 1), '')",
        _columns="split(substr(_right, _tail + 1), '')",
    )
    return f"if(abs(length({left}) - length({right})) > {bound}, {bound + 1}, {trimmed_distance})"


def _common_prefix_length(left: Sql, right: Sql) -> Sql:
    """Find the common prefix length by binary search with decreasing power-of-two steps."""
    min_length = f"least(length({left}), length({right}))"
    steps = f"transform(sequence(int(log2({min_length} + 1)), 0, -1), _bit -> shiftleft(1, _bit))"
    chunks_match = (
        f"substr({left}, _same + 1, _step) = substr({right}, _same + 1, _step)"
    )
    prefix_length = f"aggregate({steps}, 0, (_same, _step) -> if({chunks_match}, _same + _step, _same))"
    return f"least({prefix_length}, {min_length})"


def _banded_distance(bound: int) -> Sql:
    """Compute the edit distance between `_rows` (`_m` characters) and `_columns` (`_n` characters).

    In column `_j`, bit `t` represents row `_j - bound + t`. The distance is tracked along the
    diagonal that ends in the last cell. It never decreases along that diagonal, so the computation
    can short-circuit once it exceeds the bound.
    """
    band_width = 2 * bound + 1
    band_mask = f"{2**band_width - 1}L"
    match_mask = " | ".join(
        f"if(get(_rows, _j + {t - bound}) = _columns[_j], {2**t}L, 0L)"
        for t in range(band_width)
    )
    carry_sum = "((_equal & _was.rises) + _was.rises)"
    next_column = let(
        "named_struct("
        f"'rises', ((_level & _was.rises) | ~(shiftright(_level, 1) | _grows)) & {band_mask},"
        " 'falls', shiftright(_level, 1) & _grows,"
        f" 'edits', _was.edits + 1 - int(getbit(_level, {bound} + _m - _n)))",
        _equal=match_mask,
        _level=f"(({carry_sum} ^ _was.rises) | _equal | _was.falls) & {band_mask}",
        _grows="_was.falls | ~(_level | _was.rises)",
    )
    first_column = f"named_struct('rises', {2**band_width - 2**bound}L, 'falls', 0L, 'edits', greatest(_m - _n, 0))"
    step = f"(_was, _j) -> if(_was.edits > {bound}, _was, {next_column})"
    return f"aggregate(sequence(0, _n - 1), {first_column}, {step}).edits"
