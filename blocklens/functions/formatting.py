"""Locale-independent display formatting for already rounded numbers. Nulls are preserved."""

from __future__ import annotations

from blocklens.functions.sql import Sql, literal


def format_dollars(amount: Sql) -> Sql:
    """Format an amount as whole dollars, such as `$41,250`."""
    return f"concat('$', format_number({amount}, 0))"


def format_percent(rate: Sql) -> Sql:
    """Format a rate with two decimals, such as `7.50%`."""
    return _printf("%.2f%%", rate)


def format_signed_percent(change: Sql) -> Sql:
    """Format a change as a signed integer percentage, such as `+12%`. Zero is `+0%`."""
    return _printf("%+d%%", f"bigint({change})")


def format_multiplier(factor: Sql) -> Sql:
    """Format a ratio with one decimal, such as `3.0x`."""
    return _printf("%.1fx", factor)


def _printf(pattern: str, value: Sql) -> Sql:
    # Without the null check, format_string would render a null as the string "null".
    return f"if(({value}) IS NULL, NULL, format_string({literal(pattern)}, {value}))"
