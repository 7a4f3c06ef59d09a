"""Tests for compressed surveys that Spark decompresses natively. All files and their corruption are synthetic."""

import bz2
import gzip
import random
from functools import partial

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from asset_triage import SurveyArchive
from asset_triage.sources import damaged_files, reading_folders, unpacking
from asset_triage.sources.reading_folders import scan_readings
from asset_triage.sources.survey_csv import HEADERS
from tests.builders import session_settings
from tests.compare import assert_same_rows

CODECS = {"gz": gzip.compress, "bz2": partial(bz2.compress, compresslevel=1)}
CODECS["zst"] = partial(pa.compress, codec="zstd", asbytes=True)


def records(count):
    rng = random.Random(count)
    return [
        (f"{rng.random():.6f}", f"{rng.random():.6f}", str(n), "0.5", "0")
        for n in range(count)
    ]


def make_survey_csv(count):
    return "".join(
        ",".join(record) + "\n" for record in [HEADERS.values(), *records(count)]
    ).encode()


def is_corrupt(name, content):
    [corrupt_batch] = unpacking.find_damaged(
        [pa.record_batch({"file_path": [name], "content": [content]})]
    )
    return corrupt_batch["file_path"].to_pylist() == [name]


@pytest.mark.parametrize("held_bytes", [damaged_files.HELD_BYTES, 0])
def test_rejects_corrupt_files_entirely_and_reads_valid_files(
    spark, tmp_path, monkeypatch, held_bytes
):
    monkeypatch.setattr(damaged_files, "HELD_BYTES", held_bytes)
    csv_bytes = make_survey_csv(9000)
    valid_files = {
        f"sound.{suffix}": compress(csv_bytes) for suffix, compress in CODECS.items()
    }
    corrupt_files = {
        f"cut [é] {name}": content[: len(content) * 3 // 4]
        for name, content in valid_files.items()
    }
    corrupt_files |= {
        "plain.gz": csv_bytes,
        "checksum.GZ": valid_files["sound.gz"][:-8] + bytes(8),
    }
    valid_files |= {
        "sound.csv": csv_bytes,
        "members.gz": gzip.compress(csv_bytes[:999]) + gzip.compress(csv_bytes[999:]),
    }
    for name, content in (valid_files | corrupt_files).items():
        (tmp_path / name).write_bytes(content)

    lenient_conf = {
        "spark.sql.files.ignoreCorruptFiles": "true",
        "spark.sql.files.maxPartitionBytes": "50000",
    }
    with session_settings(spark, lenient_conf):
        scan = scan_readings(spark, str(tmp_path))
        files = scan.verdicts.collect()
        rows = scan.rows.collect()

    expected_statuses = dict.fromkeys(valid_files, "ok") | dict.fromkeys(
        corrupt_files, "unreadable"
    )
    assert {file.file_name: file.status for file in files} == expected_statuses
    assert_same_rows(
        rows,
        [
            (file.file_id, *record)
            for file in files
            if file.status == "ok"
            for record in records(9000)
        ],
    )


@pytest.mark.parametrize("suffix", CODECS)
def test_detects_truncation_at_any_offset(suffix):
    compressed = CODECS[suffix](make_survey_csv(20))
    assert not is_corrupt(f"a.{suffix}", compressed)
    assert all(
        is_corrupt(f"a.{suffix}", compressed[:end]) for end in range(len(compressed))
    )


def test_missing_file_fails_job_instead_of_being_marked_corrupt(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(make_survey_csv(3)))

    def delete_file_and_count(text_df):
        (tmp_path / "a.gz").unlink()
        return text_df.count()

    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        damaged_files.run_skipping_corrupt_files(
            spark.read.text(str(tmp_path)), delete_file_and_count
        )


def test_corrupt_upload_does_not_block_later_loads(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    archive = SurveyArchive(spark, str(tmp_path / "archive"))
    input_dir.mkdir()
    for name, content in {
        "a.gz": gzip.compress(make_survey_csv(50))[:-20],
        "b.gz": gzip.compress(make_survey_csv(7)),
    }.items():
        (input_dir / name).write_bytes(content)
        archive.load_folder(str(input_dir))
    assert archive.refused().select("file_name", "status").collect() == [
        ("a.gz", "unreadable")
    ]
    assert archive.records().count() == 7


def test_large_file_is_repartitioned_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(reading_folders, "HEAVY_SPLIT_LINES", 1000)
    monkeypatch.setattr(reading_folders, "BLOCK_RECORDS", 50)
    (tmp_path / "a.gz").write_bytes(gzip.compress(make_survey_csv(8000)))
    (tmp_path / "b.csv").write_bytes(make_survey_csv(10))
    rows = (
        scan_readings(spark, str(tmp_path))
        .rows.selectExpr("spark_partition_id()", "*")
        .collect()
    )
    partition_ids = [row[0] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 2000
    expected = [
        (file_id, *record)
        for file_id, count in ((1, 8000), (2, 10))
        for record in records(count)
    ]
    assert_same_rows([row[1:] for row in rows], expected)
