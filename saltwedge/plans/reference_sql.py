"""Single-node SQL reference implementations of the queries, for validating their results with DuckDB.

A SQL file can declare dependencies on others in its first line, such as ``-- uses: kept_injections, curves``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/*.sql")}


def reference_sql(name: str) -> str:
    """Build a self-contained SQL statement over the laboratory tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_SQL_FILES[cte].read_text('utf-8')})"
        for cte in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_reference_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _SQL_FILES


def _resolve_dependency_order(name: str) -> list[str]:
    match = re.match(r"-- uses: (.*)", _SQL_FILES[name].read_text("utf-8"))
    dependencies = [
        cte
        for dep in (match[1].split(", ") if match else [])
        for cte in _resolve_dependency_order(dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
