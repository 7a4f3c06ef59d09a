"""Helpers for building SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def identifier(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Return a SQL double literal. A bare `0.3` would be a decimal, and infinity has no literal syntax."""
    return f"double('{float(value)!r}')"


def string(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_dates(column: str, dates: Iterable[date]) -> str:
    """Return an IN predicate on `dates` that Spark can push down to the scan."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return f"{column} IN ({literals})" if literals else "false"
