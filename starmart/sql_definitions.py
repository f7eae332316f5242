"""Reference SQL queries that define the expected job outputs, in DuckDB's dialect.

Each query is in the ``sql`` directory next to its job and is written for clarity rather than
scale. Tests compare the job's output against it. A ``-- uses: a, b`` line includes other queries
as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_query(name: str) -> str:
    """Combine the statement ``name`` and its dependencies into one query over the input tables."""
    statements = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the statement and its transitive dependencies in topological order."""
    file = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if file is None:
        raise KeyError(f"no SQL definition is named {name}")
    sql = file.read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(","):
            statements.update(_resolve_dependencies(dependency.strip()))
    return {**statements, name: sql}
