"""Exact arithmetic with half-away-from-zero rounding.

Floating-point error can misround ties: 23 / 160 * 100 is just below 14.375 in binary and would
round to 14.37. All rounding here therefore uses integer division, and only the result is a double.
"""

from __future__ import annotations

from blocklens.config import RATE_DECIMALS
from blocklens.functions.sql import Sql


def to_scaled_int(value: Sql, places: int) -> Sql:
    """Convert a value with at most `places` decimals to an integer scaled by `10**places`."""
    if places == 0:
        return f"bigint({value})"
    return f"bigint(rint(({value}) * {10**places}))"


def to_wide_decimal(value: Sql) -> Sql:
    """Cast an integer to `DECIMAL(38, 0)` so that sums and products can exceed 64 bits."""
    return f"CAST({value} AS DECIMAL(38, 0))"


def divide_rounded(numerator: Sql, denominator: Sql, places: int) -> Sql:
    """Divide two integers and round to `places` decimals. Return null if the denominator is 0.

    For either sign, trunc(2q) - trunc(q) equals q rounded half away from zero.
    """
    scale = 10**places
    doubled = f"({numerator}) * {2 * scale}L DIV ({denominator})"
    truncated = f"({numerator}) * {scale}L DIV ({denominator})"
    return f"if(({denominator}) = 0, NULL, ({doubled} - {truncated}) / {scale}D)"


def divide_rounded_wide(numerator: Sql, denominator: Sql, places: int) -> Sql:
    """Divide like `divide_rounded`, using slower decimal arithmetic to avoid 64-bit overflow.

    Truncating to one extra decimal place is exact and does not affect the rounded result.
    """
    scale = 10 ** (places + 1)
    scaled = f"{to_wide_decimal(numerator)} * {scale}"
    truncated = f"({scaled} - {scaled} % ({denominator})) / ({denominator}) / {scale}"
    return f"if(({denominator}) = 0, NULL, double(round({truncated}, {places})))"


def rate_pct(numerator: Sql, denominator: Sql, places: int = RATE_DECIMALS) -> Sql:
    """Compute an uncapped percentage. Return null if a count is null or the denominator is 0."""
    limit = max_safe_numerator(places) // 100
    long_rate = divide_rounded(f"100L * ({numerator})", denominator, places)
    wide_rate = divide_rounded_wide(
        f"100 * {to_wide_decimal(numerator)}", denominator, places
    )
    return f"if(({numerator}) > {limit}L OR ({numerator}) < -{limit}L, {wide_rate}, {long_rate})"


def max_safe_numerator(places: int) -> int:
    """Return the numerator limit that keeps `divide_rounded` from overflowing 64 bits."""
    return 2**62 // 10**places - 1


def exact_difference(left: Sql, right: Sql, places: int) -> Sql:
    """Subtract values with at most `places` decimals without floating-point error."""
    return f"(({to_scaled_int(left, places)} - {to_scaled_int(right, places)}) / {10**places}D)"


def exact_ratio(left: Sql, right: Sql, places: int = 1) -> Sql:
    """Compute `left / right` for two already rounded rates or scores."""
    return divide_rounded(
        to_scaled_int(left, RATE_DECIMALS), to_scaled_int(right, RATE_DECIMALS), places
    )


def change_pct(value: Sql, previous: Sql, places: int = 1) -> Sql:
    """Compute the percent change from `previous` to `value`, for counts, rates or scores."""
    current = to_scaled_int(value, RATE_DECIMALS)
    baseline = to_scaled_int(previous, RATE_DECIMALS)
    return rate_pct(to_wide_decimal(f"{current} - {baseline}"), baseline, places)
