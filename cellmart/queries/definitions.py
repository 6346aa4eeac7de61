"""Reference SQL definitions used to validate the Spark query results.

A file can declare dependencies on its first line, for example ``-- uses: silver_customer``.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return a statement's transitive dependencies as a name-to-SQL mapping in topological order."""
    first_line = sql.partition("\n")[0]
    dependencies: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in map(str.strip, first_line.removeprefix(_USES_DIRECTIVE).split(",")):
            dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(dependency_sql) | {
                name: dependency_sql
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs, so it requires only views named after the exports."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in (_resolve_dependencies(sql) | {"result": sql}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def load_definition(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained DuckDB statement."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
