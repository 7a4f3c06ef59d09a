"""Guards that stop a job on input it cannot use."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from asset_triage.errors import InputError


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> DataFrame:
    """Return `df`, or name the absent columns in sorted order. Case matters. Runs no job."""
    absent = sorted(set(required).difference(df.columns))
    if absent:
        raise InputError(f"{label}: missing columns {', '.join(absent)}")
    return df


def require_rows(df: DataFrame, label: str) -> DataFrame:
    """Return `df`, or fail if it is empty."""
    if df.isEmpty():
        raise InputError(f"{label}: no rows")
    return df
