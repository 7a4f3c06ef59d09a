"""Parse the survey CSV format with Spark's built-in string functions.

Spark's CSV reader applies the first file's column order to all files, and cannot split a file
that may contain quoted line breaks. Uploads have varying headers and can be large, so both the
table reader and the folder reader parse records and fields with these helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.functions.sql import string
from asset_triage.scaling.columns import evaluate_once
from asset_triage.sources.file_scan import header_array_sql, validate_files

# Required survey file headers, keyed by output column.
HEADERS = {
    "latitude": "Latitude",
    "longitude": "Longitude",
    "lux_mean": "Lux_mean",
    "lux_mean_capped": "Lux_mean_capped",
    "low_performance": "low_performance",
}
# Optional headers, keyed by output column.
OPTIONAL_HEADERS = {
    "recorded_at": "Timestamp",
    "device_id": "Device",
    "remarks": "Remarks",
}

# A byte order mark and empty lines may precede the header.
HEADER_PREFIX_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"

# A record is a sequence of plain text, quoted fields, stray quotes and carriage returns that do not end a line.
# Quoting only starts at the beginning of a field, so the quote in `5" pole` does not escape a line break.
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n|\z))++'
# Matches a line that starts outside quotes and ends in an unclosed quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def validate_headers(files_df: DataFrame, has_rows: str) -> DataFrame:
    """Add each file's validation status and a `layout` struct of its `headers` and column indices (-1 if missing).

    Args:
        files_df: Must contain `readable` and `head`, the text up to the end of the header line.
        has_rows: SQL predicate for whether any record follows the header.
    """
    header_trim_pattern = rf"{HEADER_PREFIX_PATTERN}|\r\z"
    header_sql = f"regexp_replace(head, {string(header_trim_pattern)}, '')"
    headers_df = evaluate_once(
        files_df, headers=_unquote_fields(_fields(header_sql)), has_rows=has_rows
    )
    index_exprs = [
        f"int(array_position(headers, {string(header)})) - 1 AS {column}"
        for column, header in get_column_headers(True).items()
    ]
    validated_df = validate_files(
        headers_df, "readings", header_array_sql(HEADERS.values())
    )
    return validated_df.selectExpr(
        "*",
        "file_kind AS input_name",
        f"struct(headers, {', '.join(index_exprs)}) AS layout",
    )


def get_column_headers(detailed: bool) -> dict[str, str]:
    """Return the mapping from output column to CSV header."""
    return HEADERS | OPTIONAL_HEADERS if detailed else HEADERS


def parse_fields(records_df: DataFrame, detailed: bool = False) -> DataFrame:
    """Return `file_id` and each record's five measurement fields as untrimmed strings, null if empty or missing.

    Args:
        records_df: Must contain `file_id`, `record_no`, `record` and the file's `layout`.
        detailed: Also include `record_no`, the `OPTIONAL_HEADERS` fields and the record's `shape`:
            `header` if it repeats the header, `short` or `overlong` by field count, otherwise `regular`.
    """
    columns = get_column_headers(detailed)
    shape_sql = f"""CASE WHEN size(fields) < size(layout.headers) THEN 'short'
        WHEN size(fields) > size(layout.headers) THEN 'overlong'
        WHEN contains(fields[layout.latitude], '{HEADERS["latitude"]}') AND {_unquote_fields("fields")} = layout.headers
        THEN 'header' ELSE 'regular' END"""
    metadata_exprs = {"record_no": "record_no", "shape": shape_sql} if detailed else {}
    fields_df = records_df.selectExpr(
        "file_id", "record_no", "layout", f"{_fields('record')} AS fields"
    )
    selected_df = evaluate_once(
        fields_df,
        **metadata_exprs,
        **{column: f"get(fields, layout.{column})" for column in columns},
    )
    return selected_df.selectExpr(
        "file_id",
        *metadata_exprs,
        *[f"nullif({_unquote(name)}, '') AS {name}" for name in columns],
    )


def commas_before_open_field(line: str) -> str:
    """Return SQL that counts the fields before an unclosed quoted field in `line`, or is null if there is none."""
    field_count_sql = (
        f"""regexp_count(',' || {line} || '"', {string(_FIELD_AFTER_COMMA_PATTERN)})"""
    )
    return f"if({line} RLIKE {string(_UNCLOSED_QUOTE_PATTERN)}, {field_count_sql} - 1, NULL)"


def _fields(record: str) -> str:
    regex_split_sql = (
        f"regexp_extract_all(',' || {record}, {string(_FIELD_AFTER_COMMA_PATTERN)}, 1)"
    )
    return f"""if(contains({record}, '"'), {regex_split_sql}, split({record}, ','))"""


def _unquote(field: str) -> str:
    return f"""if({field} LIKE '"%"', replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _unquote_fields(fields: str) -> str:
    return f"transform({fields}, field -> {_unquote('field')})"
