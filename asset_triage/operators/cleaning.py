"""Parse raw survey rows into typed readings, and report why invalid rows are rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from asset_triage.functions.geo import MAX_LATITUDE, MAX_LONGITUDE, is_valid_coordinate
from asset_triage.functions.numbers import parse_flag, parse_number
from asset_triage.functions.sql import identifier
from asset_triage.functions.text import is_blank
from asset_triage.operators.validation import require_columns
from asset_triage.scaling.columns import evaluate_once

FLAG_FIELD = "low_performance"
MEASURED_FIELDS = ("latitude", "longitude", "lux_mean", "lux_mean_capped", FLAG_FIELD)

# Readings that match on these columns are duplicates of the same upload.
READING_DEDUP_KEY = ("reading_id", "device_id", "recorded_at", *MEASURED_FIELDS)

_MAX_ABS_VALUES = {
    "latitude": MAX_LATITUDE,
    "longitude": MAX_LONGITUDE,
    "lat_": MAX_LATITUDE,
    "long_": MAX_LONGITUDE,
}


def parse_fields(df: DataFrame, fields: Sequence[str], prefix: str = "") -> DataFrame:
    """Parse each field into the numeric column `prefix + field`. Unparseable values become null."""
    dtypes = dict(df.dtypes)

    def build_parse_expr(field: str) -> str:
        column = identifier(field)
        if field == FLAG_FIELD:
            return parse_flag(f"string({column})")
        return (
            f"nanvl({column}, NULL)"
            if dtypes[field] == "double"
            else parse_number(f"string({column})")
        )

    return evaluate_once(
        df, **{prefix + field: build_parse_expr(field) for field in fields}
    )


def coerce_numeric(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the fields in place, and drop rows where any of them is not numeric."""
    all_not_null = " AND ".join(f"{identifier(field)} IS NOT NULL" for field in fields)
    return parse_fields(df, fields).filter(all_not_null)


def filter_valid_coordinates(
    df: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Keep rows whose numeric latitude and longitude are in range. (0, 0) is valid."""
    return df.filter(is_valid_coordinate(identifier(latitude), identifier(longitude)))


def require_measured_fields(raw: DataFrame) -> DataFrame:
    """Return `raw`, or raise if any of the five measured columns is missing."""
    return require_columns(raw, MEASURED_FIELDS, "Readings")


def clean_readings(raw: DataFrame) -> DataFrame:
    """Return the eligible readings: those with all five measured fields numeric and valid coordinates.

    Duplicate rows are preserved, other columns pass through, and the upstream cap and flag are not
    recomputed.
    """
    return filter_valid_coordinates(
        coerce_numeric(require_measured_fields(raw), MEASURED_FIELDS)
    )


def mark_eligible(raw: DataFrame) -> DataFrame:
    """Add an `eligible` flag to every raw row, so jobs can count rejected rows in the same pass.

    The five measured fields are parsed as in `clean_readings`, and are all null in ineligible rows.
    """
    parsed_df = parse_fields(require_measured_fields(raw), MEASURED_FIELDS)
    marked_df = parsed_df.selectExpr("*", f"{is_eligible_sql()} AS eligible")
    passthrough_columns = [
        identifier(name) for name in raw.columns if name not in MEASURED_FIELDS
    ]
    return marked_df.selectExpr(
        *passthrough_columns,
        *[f"if(eligible, {f}, NULL) AS {f}" for f in MEASURED_FIELDS],
        "eligible",
    )


def is_eligible_sql() -> str:
    """Return a SQL predicate that checks all five parsed fields are valid. It never evaluates to null."""
    return " AND ".join(_is_valid_field_sql(field, field) for field in MEASURED_FIELDS)


def rejection_reason_sql(field: str, parsed_column: str) -> str:
    """Return SQL for the rejection reason of a raw field given its `parsed_column`; null if it is valid."""
    return f"""CASE
        WHEN {_is_valid_field_sql(field, parsed_column)} THEN NULL
        WHEN {parsed_column} IS NOT NULL THEN 'out_of_range'
        WHEN {is_blank(f"string({field})")} THEN 'missing'
        ELSE 'not_a_number'
    END"""


def get_rejected_readings(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_readings` drops, with the first failure's `bad_field`, `reason` and `raw_value`."""
    parsed_columns = {field: f"_parsed_{field}" for field in MEASURED_FIELDS}
    failure_cases = " ".join(
        f"""WHEN NOT {_is_valid_field_sql(field, parsed_column)} THEN struct(
            '{field}' AS bad_field, {rejection_reason_sql(field, parsed_column)} AS reason, string({field}) AS raw_value)"""
        for field, parsed_column in parsed_columns.items()
    )
    return (
        parse_fields(require_measured_fields(raw), MEASURED_FIELDS, "_parsed_")
        .filter(
            " OR ".join(
                f"NOT {_is_valid_field_sql(field, parsed_column)}"
                for field, parsed_column in parsed_columns.items()
            )
        )
        .selectExpr("*", f"inline(array(CASE {failure_cases} END))")
        .drop(*parsed_columns.values())
    )


def _is_valid_field_sql(field: str, parsed_column: str) -> str:
    if field in _MAX_ABS_VALUES:
        return f"({parsed_column} IS NOT NULL AND abs({parsed_column}) <= {_MAX_ABS_VALUES[field]})"
    return f"({parsed_column} IS NOT NULL)"
