"""Helpers for quoting and aliasing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Sql = str


def quoted(name: str) -> Sql:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> Sql:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_when(cases: Mapping[str, Sql], otherwise: str | None = None) -> Sql:
    """Build a CASE expression for the first label whose condition is true, else `otherwise`."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in cases.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def to_named_columns(
    expressions: Mapping[str, Sql] | None = None, /, **kwargs: Sql
) -> list[Column]:
    """Convert each expression to a column aliased with its key."""
    return [
        F.expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**(expressions or {}), **kwargs}.items()
    ]


def explode_records(records: Iterable[Mapping[str, Sql | int]]) -> Column:
    """Build a generator column for `select` that explodes each row into one row per record."""
    structs = (
        "struct("
        + ", ".join(f"{sql} AS {quoted(name)}" for name, sql in record.items())
        + ")"
        for record in records
    )
    return F.expr(f"inline(array({', '.join(structs)}))")
