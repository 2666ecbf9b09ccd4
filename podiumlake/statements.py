"""Reference implementations of the jobs in plain DuckDB SQL, which the tests compare results against.

Each package has one file per result in its ``sql`` directory. A file may select from the input tables
and from the result of any other file; :func:`build_statement` prepends those dependencies as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def statement_names() -> frozenset[str]:
    """Return the names of the results that have a SQL definition."""
    return frozenset(_files())


def _collect_dependencies(name: str, ctes: dict[str, str]) -> dict[str, str]:
    sql = _files()[name]
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if dependency in _files() and dependency not in ctes:
            _collect_dependencies(dependency, ctes)
    # `{result over source}` expands to the query for `result`, reading from `source` in place of the medal source.
    # `{result over source as input}` replaces the table `input` instead.
    for placeholder, result, source, input_name in re.findall(
        r"(\{(\w+) over (\w+)(?: as (\w+))?\})", sql
    ):
        if source in _files():
            _collect_dependencies(source, ctes)
        sql = sql.replace(
            placeholder,
            re.sub(
                rf"\b{input_name or 'medal_source'}\b", source, build_statement(result)
            ),
        )
    ctes.setdefault(name, sql)
    return ctes


def build_statement(name: str) -> str:
    """Build a self-contained query for a result, reading from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
