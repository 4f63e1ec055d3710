"""Reference DuckDB SQL that specifies each job's expected output for testing.

The statements are stored in the ``sql`` directories next to the jobs and refer to source tables
by name. A first line such as ``-- uses: current_purchases, dim_bank`` declares dependencies on
other statements, which can then be queried as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_statement(name: str) -> str:
    """Build a self-contained query for a statement, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = statement_files()[name].read_text(encoding="utf-8")
    if uses_match := re.match(r"-- uses: (.+)", sql):
        for dependency in uses_match[1].split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
