"""Reference SQL for each job's output, used as documentation and for testing on DuckDB.

Each statement lives in a file named after its job, in the `sql` directory next to the job's code.
It may select from the raw tables and from other jobs by name. The statements scale before rounding,
as in `round(10000 * n / d) / 100`: a half is exactly representable as a double, so ties round
correctly.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_spec_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL spec."""
    return list(_load_statements())


def spec_sql(job: str) -> str:
    """Return the job's SQL as one query over the raw tables, with upstream jobs as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(job)
    )
    return f"WITH {ctes}\nSELECT * FROM {job}"


def _resolve_dependencies(job: str) -> list[str]:
    """Return the job's transitive dependencies in topological order, followed by the job."""
    referenced = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[job])
    upstream = [
        dep
        for name in referenced
        if name in _load_statements()
        for dep in _resolve_dependencies(name)
    ]
    return list(dict.fromkeys([*upstream, job]))
