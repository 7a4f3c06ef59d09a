"""SQL expressions for normalizing free-text attributes."""

from __future__ import annotations

from asset_triage.functions.sql import string

_OUTER_UNICODE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_ONLY_ASCII_SPACE = r"\A\s*+\z"


def strip(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace. SQL's `trim` only removes plain spaces."""
    return f"regexp_replace({text}, {string(_OUTER_UNICODE_SPACE)}, '')"


def is_blank(text: str) -> str:
    """Return SQL that checks whether `text` is null, empty or only ASCII whitespace."""
    return f"({text} IS NULL OR {text} RLIKE {string(_ONLY_ASCII_SPACE)})"


def normalize_group_label(text: str) -> str:
    """Return SQL that strips and lowercases a label, defaulting to `(none)` if it is null or blank."""
    return f"coalesce(nullif(lower({strip(text)}), ''), '(none)')"
