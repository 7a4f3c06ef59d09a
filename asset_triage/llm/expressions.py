"""SQL expression builders and column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from asset_triage.functions.sql import identifier, string

# In Java, `\S` matches any character except space and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"\S+"
# Matches runs of digits, a-z and non-ASCII characters; lowercase A-Z first. Behaves the same in Python and Java.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_or_empty(column: str) -> str:
    """Return SQL that casts `column` to a string, replacing null with an empty string."""
    return f"coalesce(string({identifier(column)}), '')"


def valid_utf8_or_empty(column: str) -> str:
    """Like `text_or_empty`, but convert invalid UTF-8 to replacement characters for code that would fail on it."""
    return f"make_valid_utf8({text_or_empty(column)})"


def words(text: str, pattern: str = WORD_PATTERN) -> str:
    """Return SQL that extracts all matches of `pattern` as an array."""
    return f"regexp_extract_all({text}, {string(pattern)}, 0)"


def word_count(text: str) -> str:
    """Return SQL that counts words delimited by ASCII whitespace."""
    return f"bigint(regexp_count({text}, {string(WORD_PATTERN)}))"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases A-Z in `text`, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def string_literals(values: Iterable[str]) -> str:
    """Format `values` as comma-separated SQL string literals."""
    return ", ".join(map(string, values))


def indices(count: str) -> str:
    """Return SQL for the array 0, 1, ..., `count` - 1. For an empty range, a bare `sequence` would count down."""
    return f"if({count} > 0, sequence(0, int({count}) - 1), array())"


def let(name: str, value: str, body: str) -> str:
    """Return SQL for `body` with `name` bound to `value`, which is evaluated once even if used in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def extract_spans(text: str, spans: str) -> str:
    """Return SQL that slices `text` by an array of structs with `start` and exclusive `end` code point offsets.

    `substring` scans a string from the beginning on every call. Slicing a fixed-width encoding keeps
    the cost linear for long texts with many spans. The decoder strips a leading byte order mark,
    so an extra one is prepended to each slice.
    """
    span_bytes = (
        "substring(wide, int(4 * span.start + 1), int(4 * (span.end - span.start)))"
    )
    substrings = f"transform({spans}, span -> decode(concat(X'0000FEFF', {span_bytes}), 'UTF-32'))"
    return let("wide", f"encode({text}, 'UTF-32')", substrings)


def isolate_columns(
    df: DataFrame, /, **inputs: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Rename the caller's columns to internal aliases to avoid collisions with intermediate columns.

    Returns the working DataFrame, which also includes `inputs` (SQL expressions over the original names),
    and a function `restore_columns(result_df, *results, **named_results)`. That function selects the original
    columns in order, followed by the results. A result replaces any column of the same name.
    """
    aliases = [(name, f"_carried_{i}") for i, name in enumerate(df.columns)]
    work_df = df.selectExpr("*", *inputs.values()).toDF(
        *[alias for _, alias in aliases], *inputs
    )

    def restore_columns(
        result_df: DataFrame, /, *results: str, **named_results: str
    ) -> DataFrame:
        result_exprs = {name: identifier(name) for name in results} | named_results
        new_columns = {
            name.lower(): f"{sql} AS {identifier(name)}"
            for name, sql in result_exprs.items()
        }
        restored_columns = [
            new_columns.pop(name.lower(), f"{alias} AS {identifier(name)}")
            for name, alias in aliases
        ]
        return result_df.selectExpr(*restored_columns, *new_columns.values())

    return work_df, restore_columns
