"""Reference DuckDB SQL defining the expected query results, over views named after the dataset's tables.

Each file is named after its query. A ``-- with: a, b`` directive expands to the named common table
expressions (CTEs) from the ``parts`` directory, along with their transitive dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_WITH_DIRECTIVE_PATTERN = re.compile(r"^-- with: (.+)\n", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def statement(query_name: str) -> str:
    """Return a query's SQL as a single statement, with its CTE directives expanded."""
    sql = _read_sql(query_name)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_dependencies(sql).items()
    )
    return _WITH_DIRECTIVE_PATTERN.sub(lambda match: f"WITH RECURSIVE {cte_sql}\n", sql)


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the CTEs that the SQL requires, keyed by name and in dependency order."""
    ctes: dict[str, str] = {}
    for names in _WITH_DIRECTIVE_PATTERN.findall(sql):
        for name in names.split(", "):
            body = _read_sql(f"parts/{name}")
            ctes |= _resolve_dependencies(body) | {
                name: _WITH_DIRECTIVE_PATTERN.sub("", body)
            }
    return ctes


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
