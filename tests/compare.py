"""Compare tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from asset_triage.queries.sql import load_sql_steps


class ExpectedResults:
    """Run the DuckDB reference queries on a directory of Parquet tables, materializing each shared step once."""

    def __init__(self, data_dir: str):
        self._database = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self._database.read_parquet(str(path)).create_view(path.stem)

    def table(self, name: str) -> pa.Table:
        for step, sql in load_sql_steps(name).items():
            self._database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
        return self._database.table(name).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()


def read_csv_report(report_dir: str) -> list[dict]:
    """Read the records of a CSV report in part-file order."""
    part_files = sorted(Path(report_dir).glob("*.csv"))
    return [
        record
        for path in part_files
        for record in csv.DictReader(path.read_text().splitlines())
    ]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual, expected) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error cannot reorder rows that differ in those values."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]
