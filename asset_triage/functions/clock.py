"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the number of whole `period_seconds` periods since the Unix epoch, negative before 1970."""
    micros = f"unix_micros({timestamp})"
    period_micros = period_seconds * MICROS_PER_SECOND
    return f"(({micros} - pmod({micros}, {period_micros}L)) DIV {period_micros}L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, 86400)}))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({period_number(timestamp, 3600)} * 3600)"
