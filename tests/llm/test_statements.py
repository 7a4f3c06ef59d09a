"""Compare the Spark queries with their DuckDB SQL equivalents. Edge-case rows and modified copies are synthetic."""

import math

import duckdb
import pytest

from asset_triage.llm import queries
from asset_triage.llm.statements import (
    BENCHMARK_LEAKS_SQL,
    EMBEDDING_CODES_SQL,
    VERIFIED_COPIES_SQL,
)
from asset_triage.sources.tables import read_table
from tests.compare import assert_same_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    read_input_rows,
    write_tables,
)
from tests.llm.test_decontamination import ITEM_SCHEMA
from tests.llm.test_vector_codes import EMBEDDING_SCHEMA

SOURCES = [None, "", "é", "\uffff", "😀"]
EDGE_CASE_DOCUMENTS = [
    make_document(n % 4 or None, text, None, SOURCES[n % 5])
    for n, text in enumerate(EDGE_CASE_TEXTS)
] * 2

pytestmark = pytest.mark.parametrize("size", [0, 1, None])


def run_duckdb_statement(statement, input_dir):
    connection = duckdb.connect()
    for table_path in input_dir.glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(statement).to_arrow_table()


def test_verified_copies(spark, data_dir, tmp_path, size):
    rows = [
        (*row, row[1] and row[1].replace("?", ""))
        for row in read_input_rows(data_dir) + EDGE_CASE_DOCUMENTS
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        copies=(rows[:size], f"{DOCUMENT_SCHEMA}, received_text string"),
    )
    result = queries.verify_copies(
        read_table(spark, input_dir, "copies"), text="received_text"
    )
    assert_same_table(result, run_duckdb_statement(VERIFIED_COPIES_SQL, tmp_path))


def test_benchmark_leaks(spark, data_dir, tmp_path, size):
    rows = read_input_rows(data_dir) + EDGE_CASE_DOCUMENTS
    items = read_input_rows(data_dir, "benchmark") + [
        (None, "ONE"),
        (900, None),
        (901, "la " * 12),
        (901, "two words"),
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=(rows[:size], DOCUMENT_SCHEMA),
        benchmark=(items[:size], ITEM_SCHEMA),
    )
    assert_same_table(
        queries.benchmark_leaks(spark, input_dir),
        run_duckdb_statement(BENCHMARK_LEAKS_SQL, tmp_path),
    )


def test_embedding_codes(spark, data_dir, tmp_path, size):
    rows = read_input_rows(data_dir, "embeddings")
    rows += [
        rows[2],
        (None, rows[5][1], None),
        (-1, None, 0),
        (-2, [math.nan], 0),
        (-3, [None], 0),
        (-4, [-0.3], None),
    ]
    input_dir = write_tables(
        spark, tmp_path, embeddings=(rows[:size], EMBEDDING_SCHEMA)
    )
    assert_same_table(
        queries.embedding_codes(spark, input_dir),
        run_duckdb_statement(EMBEDDING_CODES_SQL, tmp_path),
    )
