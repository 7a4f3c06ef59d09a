"""Helpers for efficiently adding expensive columns or many columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import identifier


def evaluate_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns from SQL expressions, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it. Generators block
    this rewrite, so the values are emitted through a single-row generator.
    """
    passthrough_cols = [identifier(name) for name in df.columns if name not in columns]
    fields_sql = ", ".join(
        f"{sql} AS {identifier(name)}" for name, sql in columns.items()
    )
    return df.selectExpr(*passthrough_cols, f"inline(array(struct({fields_sql})))")


def summarize(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Apply `groupBy(...).agg(...)` with grouping keys and named aggregates given as SQL expressions."""
    agg_exprs = [
        F.expr(f"{sql} AS {identifier(name)}") for name, sql in aggregates.items()
    ]
    return df.groupBy(*[key if key.isidentifier() else F.expr(key) for key in by]).agg(
        *agg_exprs
    )
