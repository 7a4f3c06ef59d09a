"""Scan results for uploaded files: the parsed rows and each file's validation status."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from asset_triage.functions.sql import string
from asset_triage.scaling.ordering import number_rows

OK = "ok"
FILE_STATUS_COLUMNS = ("file_kind", "file_id", "file_name", "status", "missing_columns")


@dataclass(frozen=True)
class FileScan:
    """Scan result: `rows` from the valid files, and all `files` with their validation status and `input_name`."""

    rows: DataFrame
    files: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        """The `FILE_STATUS_COLUMNS` of every file."""
        return self.files.select(*FILE_STATUS_COLUMNS)

    @property
    def refused(self) -> DataFrame:
        """The validation status of rejected files, which contribute no rows."""
        return self.verdicts.filter(f"status != '{OK}'")


def header_array_sql(names: Iterable[str]) -> str:
    """Return SQL for an array of header names."""
    return f"array({', '.join(map(string, names))})"


def validate_files(
    files_df: DataFrame, file_kind: str, required_headers_sql: str
) -> DataFrame:
    """Add `file_kind`, `status` and `missing_columns` to a DataFrame with one row per file.

    Args:
        files_df: Must contain `readable`, `has_rows` and the `headers` array.
        required_headers_sql: SQL for the array of required headers.
    """
    missing_sql = f"sort_array(array_except({required_headers_sql}, headers))"
    status_sql = f"""CASE WHEN NOT readable THEN 'unreadable'
                      WHEN NOT has_rows THEN 'empty'
                      WHEN array_size({missing_sql}) > 0 THEN 'missing_columns'
                      ELSE '{OK}' END"""
    return files_df.selectExpr(
        "*", f"'{file_kind}' AS file_kind", f"{status_sql} AS status"
    ).selectExpr(
        "*",
        f"if(status = 'missing_columns', array_join({missing_sql}, ','), NULL) AS missing_columns",
    )


def normalize_uri(uri: str) -> str:
    """Return SQL that normalizes a file URI, since Spark emits both `file:/a` and `file:///a`."""
    return f"replace({uri}, ':///', ':/')"


def literal_path(uri: str) -> str:
    """Decode `uri` and escape glob characters so that Spark reads exactly that file."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri))


def file_paths(scan_df: DataFrame) -> DataFrame:
    """Return `path` and `file_name` for a scan's input files, including zero-byte files that produce no rows."""
    listing_df = scan_df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    )
    file_name_sql = "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B'))"
    return listing_df.selectExpr(
        f"{normalize_uri('uri')} AS path", f"{file_name_sql} AS file_name"
    )


def list_files(scan_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Return the `file_paths` of a scan with a sequential `file_id` assigned in path order."""
    return number_rows(file_paths(scan_df), ["path"], "file_id", start=first_id).table
