import gzip
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from asset_triage.queries import files
from asset_triage.sources import reading_files
from asset_triage.sources.csv_splits import cut_records
from asset_triage.sources.reading_files import scan_reading_files
from asset_triage.sources.reading_folders import scan_readings
from tests.builders import LARGE_DATA_CONF, session_settings
from tests.survey_files import (
    HEADER,
    TEXTS,
    UPLOADS,
    write_csv_folder,
    make_files_df,
    reference_parse_csv,
)

SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
BATCH_LINES_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def assert_scan_matches_uploads(scan, detailed):
    status_df = scan.verdicts.select(
        "file_id", "file_name", "status", "missing_columns"
    )
    assert sorted(status_df.collect()) == [
        (n, f"relevé {n:02}.csv", *upload[1:]) for n, upload in enumerate(UPLOADS, 1)
    ]
    assert rows_of(scan) == reference_parse_all(TEXTS, detailed)


def rows_of(scan):
    return Counter(map(tuple, scan.rows.collect()))


def reference_parse_all(texts, detailed):
    return Counter(
        record
        for n, text in enumerate(texts, 1)
        for record in reference_parse_csv(n, text, detailed)
    )


@pytest.mark.parametrize(
    ("block_bytes", "detailed"),
    [(reading_files.BLOCK_BYTES, False), (10, False), (10, True)],
)
def test_file_table_scan_is_independent_of_block_size(
    spark, monkeypatch, block_bytes, detailed
):
    monkeypatch.setattr(reading_files, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(reading_files, "BLOCK_RECORDS", 3)
    assert_scan_matches_uploads(
        scan_reading_files(make_files_df(spark, TEXTS), detailed), detailed
    )


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines", "detailed"),
    [("128m", 10_000, False), ("3001", 7, True)],
)
def test_folder_scan_is_independent_of_split_size(
    spark, tmp_path, split_bytes, batch_lines, detailed
):
    with session_settings(
        spark, {SPLIT_BYTES_SETTING: split_bytes, BATCH_LINES_SETTING: batch_lines}
    ):
        scan = scan_readings(
            spark, write_csv_folder(tmp_path, TEXTS), detailed=detailed
        )
    # Change parallelism before reading the rows so Spark would plan different splits, as it does after executor loss.
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
        assert_scan_matches_uploads(scan, detailed)


@pytest.mark.parametrize("detailed", [False, True])
def test_large_multiline_remark_is_parsed_as_single_field(spark, tmp_path, detailed):
    remark = '9,9,9,9,9,""no reading""\r\n' * 500_000
    texts = [
        f'Latitude,Remarks,{HEADER[9:]}\n0,,0,0,0,0\n1,"{remark}",2,"3\n",4,5\n6,,7,8,9,0\n'
    ]
    with session_settings(spark, {SPLIT_BYTES_SETTING: "1m"}):
        folder_rows = rows_of(
            scan_readings(spark, write_csv_folder(tmp_path, texts), detailed=detailed)
        )
    assert folder_rows.total() == 3
    assert folder_rows == rows_of(
        scan_reading_files(make_files_df(spark, texts), detailed)
    )
    assert folder_rows == reference_parse_all(texts, detailed)


def test_lines_inside_unselected_field_are_dropped_before_shuffle():
    split_plan = {
        "file_id": 1,
        "split": 9,
        "open_field": 2,
        "records": 5,
        "plain_lines": [],
        "torn": [4],
        "wanted": [3],
    }
    lines = [
        (b"a", -1, 0),
        (b'b","c', 1, 1),
        (b"d", -1, 0),
        (b'e","f', 1, 1),
        (b"g", -1, 0),
        (b'h"', -1, -1),
    ]
    columns = ("line", "from_outside", "from_inside")
    rows = [
        {
            "place": split_plan,
            "is_filled": True,
            **dict(zip(columns, line, strict=True)),
        }
        for line in [*lines, lines[0]]
    ]
    records = pa.Table.from_batches(
        cut_records(pa.Table.from_pylist(rows).to_batches(2))
    ).to_pylist()
    assert [
        (record["record_no"], record["record"], record["is_torn"]) for record in records
    ] == [
        (4, b'b","c\nd\ne","f\nh"', True),
        (5, b"a", False),
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_folder_and_table_scans_match_on_random_quoting_across_splits(
    spark, tmp_path, settings
):
    rng = random.Random(len(settings))
    tokens = ['"', '""', ',"', '",', ",", ",", "\n", "\n", "\r\n", "\r", "1", "é"]
    headers = [
        f"{HEADER}\n",
        f"\n\nA,Remarks,B,{HEADER}\r\n",
        f'{HEADER},"open\n',
        "\n" * 150 + f"{HEADER}\n",
    ]
    texts = [
        rng.choice(headers)
        + "".join(rng.choices(tokens, k=150))
        + "1,2\n" * rng.randrange(40)
        for _ in range(16)
    ]
    with session_settings(
        spark, settings | {SPLIT_BYTES_SETTING: "101", BATCH_LINES_SETTING: 3}
    ):
        folder_rows = rows_of(
            scan_readings(spark, write_csv_folder(tmp_path, texts), detailed=True)
        )
    assert folder_rows == rows_of(
        scan_reading_files(make_files_df(spark, texts), detailed=True)
    )


def test_distant_inch_marks_and_unclosed_quotes_do_not_merge_records(spark, tmp_path):
    filler_lines = "1,2,3,4,5,\n" * 400_000
    inch_marks_csv = f'{HEADER},Note\n1,2,3,4,5,6"\n{filler_lines}1,2,3,4,5,7"\n'
    unclosed_quote_csv = f'{HEADER},Note\n1,2,3,4,5,"6\n{filler_lines}1,2,3,4,5,7\n'
    df = scan_readings(
        spark,
        write_csv_folder(tmp_path, [inch_marks_csv, unclosed_quote_csv]),
        detailed=True,
    ).rows
    counts_df = df.filter("low_performance = '5'").selectExpr(
        "count(DISTINCT file_id, record_no)", "max(record_no)"
    )
    assert counts_df.first() == (2 * 400_002, 400_002)
    assert "Exchange hash" not in df._jdf.queryExecution().executedPlan().toString()


def test_gzip_file_yields_same_records_as_plain_csv(spark, tmp_path):
    text = UPLOADS[2][0]
    (tmp_path / "survey.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert Counter(
        map(tuple, scan_readings(spark, str(tmp_path)).rows.collect())
    ) == Counter(reference_parse_csv(1, text))


def test_sample_upload_parsing_matches_python_csv_module(spark, data_dir):
    uploads = pq.read_table(f"{data_dir}/reading_files.parquet").to_pylist()
    expected = [
        record
        for upload in uploads
        for record in reference_parse_csv(upload["file_id"], upload["csv_text"])
    ]
    assert Counter(
        map(tuple, files.scan_reading_files(spark, data_dir).collect())
    ) == Counter(expected)

    file_statuses = (
        files.input_file_check(spark, data_dir)
        .filter("file_kind = 'readings'")
        .collect()
    )
    assert len(file_statuses) == len(uploads)
    assert {row.file_id for row in file_statuses if row.status == "ok"} == {
        record[0] for record in expected
    }
