"""DuckDB reference queries used to verify job results in tests.

Each statement is a file in the ``sql`` folder next to its job. They are deliberately naive, using
windows over entire groups and ignoring scalability, so they share no optimizations with the jobs.

A ``-- uses: a, b`` line declares the statements that a query reads as tables. ``{{name}}`` inlines
another file, which lets a statement reuse an expression or run a query on different input.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def list_statement_names() -> list[str]:
    """List the names of all SQL files. A job's statement has the same name as the job."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a standalone query that only needs the raw tables registered as same-named views."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_expand_includes(dep)})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    lines = [
        line
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    deps = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_USES_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(resolved for dep in deps for resolved in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def _expand_includes(name: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_includes(match[1]),
        _load_sql_files()[name],
    )


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
