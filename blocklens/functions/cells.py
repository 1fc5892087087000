"""Helpers for coded census columns (cells) such as `b19001e12`: series `b19001`, estimate 12."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from blocklens.functions.sql import Sql, quoted

SERIES_LENGTH = 6

_ESTIMATE_PATTERN = re.compile(rf"(.{{{SERIES_LENGTH}}})e([0-9]+)")


class EstimateColumn(NamedTuple):
    """An estimate column and its margin-of-error column, if the table has one."""

    column: str
    series: str
    cell_no: int
    margin_column: str | None


def margin_cell(cell: str) -> str:
    """Return the name of the margin-of-error column for an estimate column."""
    return f"{cell[:SERIES_LENGTH]}m{cell[SERIES_LENGTH + 1 :]}"


def find_estimate_columns(columns: Sequence[str]) -> list[EstimateColumn]:
    """Return the estimate columns in `columns`, preserving order."""
    estimates = []
    for column in columns:
        if match := _ESTIMATE_PATTERN.fullmatch(column):
            margin_column = (
                margin_cell(column) if margin_cell(column) in columns else None
            )
            estimates.append(
                EstimateColumn(column, match[1], int(match[2]), margin_column)
            )
    return estimates


def sum_cells(cells: Iterable[Sql]) -> Sql:
    """Sum cells row-wise, treating null as 0. The result is never null."""
    return "(" + " + ".join(f"coalesce({cell}, 0L)" for cell in cells) + ")"


def rename_cells(aliases: Mapping[str, str]) -> dict[str, Sql]:
    """Map readable names to their source columns, preserving nulls."""
    return {name: quoted(cell) for name, cell in aliases.items()}


def collapse_brackets(groups: Mapping[str, Sequence[str]]) -> dict[str, Sql]:
    """Sum each group of narrow brackets into one wider band."""
    return {name: sum_cells(map(quoted, cells)) for name, cells in groups.items()}
