"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The SQL favours obvious correctness over performance, and the tests validate the Spark jobs against
it. Each file is named after its result and can reference any other file by name as a table.
"""

from __future__ import annotations

import re
from importlib.resources import files
from string import Template

# Shared regex patterns, substituted into the SQL files as `$number` and `$outer_space`.
_PATTERNS = {
    "number": r"'(?i)^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[[:space:]]*$'",
    "outer_space": r"'^[[:space:]\x85\p{Z}]+|[[:space:]\x85\p{Z}]+$'",
}


def load_sql_steps(name: str) -> dict[str, str]:
    """Load the named SQL file and its transitive dependencies, keyed by name in dependency order."""
    sql_dir = files(__name__)
    sql = Template((sql_dir / f"{name}.sql").read_text(encoding="utf-8")).substitute(
        _PATTERNS
    )
    dependencies: dict[str, str] = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if (sql_dir / f"{source}.sql").is_file():
            dependencies |= load_sql_steps(source)
    return dependencies | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in load_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
