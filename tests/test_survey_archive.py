import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from asset_triage import SurveyArchive, SurveyRun
from asset_triage.plans import survey_archive
from asset_triage.queries import files
from asset_triage.queries.inputs import load_reading_files, load_registry
from asset_triage.scaling.checkpoints import get_checkpoint_dir
from asset_triage.sinks.editions import Draft
from tests.builders import session_settings
from tests.compare import assert_same_rows, assert_same_table
from tests.survey_files import (
    HEADER,
    TEXTS,
    UPLOADS,
    write_csv_folder,
    make_files_df,
    reference_parse_csv,
)

# Synthetic edge cases for timestamps, device IDs and numeric fields.
TIMES = [
    "2025-07-01T23:59:59",
    "2024-02-29T00:00:00",
    "2025-02-29T00:00:00",
    "2025-07-01T24:00:00",
    "2025-07-01",
]
TIMES += [
    "2025-07-01T10:00:60",
    " 2025-07-01T10:00:00",
    "2025-07-01T10:00:00Z",
    "0000-01-01T00:00:00",
    "",
]
TIMES += ["1500-03-01T12:00:00", "2025-7-1T1:2:3", '"2025-07-01T10:00:00\n"']
DEVICES = ["007", "9" * 18, "9" * 19, "+1", " 1", "1.0", "１", ""]
MEASURES = [
    "1,2,3,4,5",
    "91,2,inf,-1,true",
    " 1 ,1e2,NaN,1d,0.9",
    "1,2,3,4,1e10",
    "1,2",
]
TYPED_CSV = f"Timestamp,Device,Remarks,{HEADER}\n" + "".join(
    f'{TIMES[n % 13]},{DEVICES[n % 8]}," a\r\n""b""\r",{MEASURES[n % 5]}\n'
    for n in range(104)
)


def reference_typed_records(file_id, text):
    def parse_number(field):
        match = re.fullmatch(
            r"(?ai)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?))\s*",
            field or "",
        )
        return match and float(match[1])

    def parse_flag(field):
        value = {"true": 1, "false": 0}.get(
            (field or "").strip(" \t\n\v\f\r").lower(), parse_number(field)
        )
        return (
            int(value) if value is not None and -(2**31) - 1 < value < 2**31 else None
        )

    def parse_timestamp(field):
        try:
            parsed = datetime.strptime(field or "", "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
        return parsed.replace(tzinfo=UTC) if parsed.isoformat() == field else None

    for (
        *metadata,
        lat,
        lon,
        lux,
        lux_capped,
        low_performance,
        timestamp,
        device,
        remarks,
    ) in reference_parse_csv(file_id, text, detailed=True):
        numbers = [
            *map(parse_number, (lat, lon, lux, lux_capped)),
            parse_flag(low_performance),
        ]
        eligible = (
            None not in numbers and abs(numbers[0]) <= 90 and abs(numbers[1]) <= 180
        )
        device_id = int(device) if re.fullmatch("[0-9]{1,18}", device or "") else None
        yield (
            *metadata,
            parse_timestamp(timestamp),
            device_id,
            *numbers,
            eligible,
            remarks,
        )


def assert_records_match(records_df, texts):
    expected = [
        record
        for file_id, text in texts
        for record in reference_typed_records(file_id, text)
    ]
    assert_same_rows(
        [row.values() for row in records_df.toArrow().to_pylist()], expected
    )


def get_file_sizes(*folders):
    return {
        path: path.stat().st_size
        for folder in folders
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_sample_uploads_are_archived_as_typed_records_with_matching_stats(
    spark, data_dir, tmp_path
):
    uploads = pq.read_table(f"{data_dir}/reading_files.parquet").to_pylist()
    records_df = files.survey_archive_load(spark, data_dir, str(tmp_path))
    assert_records_match(
        records_df, [(upload["file_id"], upload["csv_text"]) for upload in uploads]
    )
    registry = load_registry(spark, data_dir)
    parsed_df = load_reading_files(spark, data_dir).rows
    assert_same_table(
        SurveyRun(records_df, registry).stats, SurveyRun(parsed_df, registry).stats
    )

    sizes_before = get_file_sizes(tmp_path)
    files.survey_archive_load(spark, data_dir, str(tmp_path))
    assert get_file_sizes(tmp_path) == sizes_before


def test_archive_is_independent_of_load_batching_and_order(
    spark, tmp_path, as_if_large
):
    texts = [*TEXTS, TYPED_CSV]
    archive = SurveyArchive(spark, str(tmp_path))
    uploads_df = make_files_df(spark, texts)
    # Make csv_text raise for already loaded files to verify that they are not read again.
    fail_on_reread_expr = (
        "if(file_id > 8, raise_error('read again'), csv_text) AS csv_text"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        archive.load(uploads_df.limit(0))
        assert archive.records().collect() == []
        archive.load(uploads_df.filter("file_id > 8"))
        archive.load(uploads_df.filter("file_id % 2 = 0"))
        archive.load(
            uploads_df.filter("file_id > 8")
            .repartition(2)
            .selectExpr("file_id", "file_name", fail_on_reread_expr)
        )
        archive.load(uploads_df)
    assert_records_match(archive.records(), enumerate(texts, 1))
    rejected_files = (
        archive.refused().select("file_id", "status", "missing_columns").collect()
    )
    assert sorted(rejected_files) == [
        (n, *upload[1:]) for n, upload in enumerate(UPLOADS, 1) if upload[1] != "ok"
    ]
    record_counts = (
        archive.records()
        .selectExpr("count(1) AS records", "count_if(eligible) AS eligible_records")
        .first()
    )
    assert archive.counts() == {
        "files": len(texts),
        "refused_files": len(rejected_files),
        **record_counts.asDict(),
    }


def test_load_folder_produces_same_records_and_cleans_up_staging_data(spark, tmp_path):
    remark = "1,2,3,4,5\n\n" * 250_000
    texts = [*TEXTS, TYPED_CSV, f'Remarks,{HEADER}\n"{remark}",1,2,3,4,5\n']
    archive = SurveyArchive(spark, str(tmp_path / "archive"))
    existing_checkpoint_files = get_file_sizes(get_checkpoint_dir(spark))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        archive.load_folder(write_csv_folder(tmp_path / "uploads", texts[:5]))
        archive.load_folder(write_csv_folder(tmp_path / "uploads", texts))
    assert_records_match(archive.records(), enumerate(texts, 1))
    assert (
        archive.refused().count() == 5
        and archive.files().filter("path IS NULL").isEmpty()
    )
    leftover_bytes = sum(
        size
        for path, size in get_file_sizes(get_checkpoint_dir(spark)).items()
        if path not in existing_checkpoint_files
    )
    assert leftover_bytes < len("".join(texts)) / 20

    sizes_before = get_file_sizes(tmp_path)
    archive.load_folder(str(tmp_path / "uploads"))
    assert get_file_sizes(tmp_path) == sizes_before


@pytest.mark.parametrize("after_publishing", [False, True])
def test_retrying_interrupted_load_is_idempotent(
    spark, tmp_path, monkeypatch, after_publishing
):
    archive = SurveyArchive(spark, str(tmp_path))
    uploads_df = make_files_df(spark, TEXTS[:3])
    original_publish = Draft.publish

    def failing_publish(pending_snapshot, **metadata):
        if after_publishing:
            original_publish(pending_snapshot, **metadata)
        raise KeyboardInterrupt("stopped by the test")

    archive.load(uploads_df.filter("file_id = 1"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "publish", failing_publish)
        archive.load(uploads_df)
    if after_publishing:
        monkeypatch.delattr(survey_archive, "scan_reading_files")
    archive.load(uploads_df)
    assert_records_match(archive.records(), enumerate(TEXTS[:3], 1))
    assert len(list(tmp_path.glob("edition-*"))) == 2
