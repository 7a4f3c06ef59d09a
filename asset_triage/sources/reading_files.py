"""Parse survey CSV files uploaded to a table with one file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.functions.sql import string
from asset_triage.scaling.columns import evaluate_once
from asset_triage.scaling.parallel import ensure_parallelism
from asset_triage.sources.file_scan import OK, FileScan
from asset_triage.sources.survey_csv import (
    HEADER_PREFIX_PATTERN,
    RECORD_PATTERN,
    parse_fields,
    validate_headers,
)

# Text larger than BLOCK_BYTES is split into blocks of BLOCK_RECORDS records and distributed across tasks.
BLOCK_BYTES = 1 << 20
BLOCK_RECORDS = 10_000

_THROUGH_HEADER_PATTERN = rf"{HEADER_PREFIX_PATTERN}[^\n]*+"


def scan_reading_files(files: DataFrame, detailed: bool = False) -> FileScan:
    """Parse a table of `file_id`, `file_name` and `csv_text`, resolving columns from each file's own header.

    Output rows contain `file_id` and the five measurement fields as strings.

    Args:
        detailed: Include the additional columns described in `parse_fields`.
    """
    header_body_df = evaluate_once(
        files, head=f"regexp_extract(csv_text, {string(_THROUGH_HEADER_PATTERN)}, 0)"
    ).selectExpr(
        "file_id",
        "file_name",
        "head",
        "substring(csv_text, length(head) + 1) AS body",
        "coalesce(octet_length(csv_text) > 0, false) AS readable",
    )
    validated_df = validate_headers(
        header_body_df, has_rows=f"body RLIKE {string(RECORD_PATTERN)}"
    )

    block_pattern = rf"(?:{RECORD_PATTERN}(?:\r?\n|\r\z)*+){{1,{BLOCK_RECORDS}}}+"
    blocks_sql = f"if(octet_length(body) > {BLOCK_BYTES}, regexp_extract_all(body, {string(block_pattern)}, 0), array(body))"
    blocks_df = validated_df.filter(f"status = '{OK}'").selectExpr(
        "file_id", "layout", f"posexplode({blocks_sql}) AS (block_no, block)"
    )
    explode_records_sql = f"posexplode(regexp_extract_all(block, {string(RECORD_PATTERN)}, 0)) AS (place, record)"
    records_df = (
        ensure_parallelism(blocks_df, files, "file_id", "block_no")
        .selectExpr("file_id", "layout", "block_no", explode_records_sql)
        .selectExpr("*", f"block_no * {BLOCK_RECORDS}L + place + 1 AS record_no")
    )
    return FileScan(parse_fields(records_df, detailed), validated_df)
