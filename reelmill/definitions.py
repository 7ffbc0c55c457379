"""Reference SQL for the exact queries, used as documentation and to validate results.

Each definition is a ``sql/NAME.sql`` file next to the code it describes. Definitions run on DuckDB against
views of the input tables and favor clarity over speed. A ``-- uses: A, B`` line declares dependencies on
other definitions.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_sql_sources()


def definition(name: str) -> str:
    """Return the named definition as a single SQL statement that depends only on the input tables."""
    return with_dependencies(_load_sql_sources()[name])


def with_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_sql_sources()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the unique dependency names in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in [*_resolve_dependencies(_load_sql_sources()[dep]), dep]
        )
    )


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }
