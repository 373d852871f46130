"""DuckDB reference SQL used to validate the results of the Spark jobs.

Each statement is stored in ``NAME.sql`` next to the query's code. It reads the raw tables and any
dependencies listed on its ``-- needs:`` line. All statements assume ``DEFAULT_CONFIG``.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- needs:"


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return any(_SQL_DIR.glob(f"*/{name}.sql"))


def build_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query over the raw tables. ``overrides`` replaces CTEs by name."""
    statements = dict(overrides or {})
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    """Add a statement and its dependencies to ``statements`` in topological order."""
    if name in statements:
        return
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split():
                _collect_statements(dependency, statements)
    statements[name] = sql
