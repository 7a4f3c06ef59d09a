import bz2
import csv
import gzip
import io
import lzma
import tarfile
import zipfile
from contextlib import nullcontext
from functools import partial

import pyarrow as pa
import pytest

from asset_triage.sources import unpacking
from asset_triage.sources.reading_folders import scan_readings
from asset_triage.sources.survey_csv import HEADERS
from tests.builders import LARGE_DATA_CONF, session_settings
from tests.compare import assert_same_rows

# Synthetic survey data. Some remarks contain embedded lines that look like readings.
REMARKS = ["", 'pole "7", leaning', "1,2,3,4,0\n" * 300, "é"]
RECORDS = [
    [REMARKS[n % 4], f"33.{n}", f"-84.{n}", str(n), "0.5", str(n % 2)]
    for n in range(12)
]


def make_survey_csv():
    buffer = io.StringIO()
    csv.writer(buffer).writerows([[], ["Remarks", *HEADERS.values()], *RECORDS])
    return buffer.getvalue().encode("utf-8-sig")


def zipped(content, names=("export/survey.csv", "__MACOSX/export/._survey.csv")):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("export/", b"")
        for name in names:
            archive.writestr(name, content)
    return buffer.getvalue()


def tarred(content, codec="", names=("./survey.csv", "./._survey.csv")):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=f"w:{codec}") as archive:
        for name in names:
            member = tarfile.TarInfo(name)
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
    return buffer.getvalue()


PACKERS = {
    "zip": zipped,
    "xz": lzma.compress,
    "tgz": partial(tarred, codec="gz"),
    **{f"tar.{codec}": partial(tarred, codec=codec) for codec in ("gz", "bz2", "xz")},
}
OTHER_FORMATS = {
    "csv": bytes,
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "zst": partial(pa.compress, codec="zstd", asbytes=True),
    "tar": tarred,
    "1 [copy].ZIP": zipped,
}


def extract_lines(file_path, content):
    blocks = unpacking.unpack_lines(
        [pa.record_batch({"file_path": [file_path], "content": [content]})]
    )
    return [line for block in blocks for line in block["lines"][0].as_py()]


@pytest.mark.parametrize("large", [False, True])
def test_all_file_formats_yield_same_records(spark, tmp_path, large):
    valid_files = {
        f"survey.{suffix}": pack(make_survey_csv())
        for suffix, pack in (PACKERS | OTHER_FORMATS).items()
    }
    invalid_files = {
        "cut.xz": (lzma.compress(make_survey_csv())[:-9], "unreadable"),
        "two.zip": (zipped(make_survey_csv(), ["a.csv", "b.csv"]), "unreadable"),
        "none.zip": (b"", "unreadable"),
        "header.zip": (zipped(",".join(HEADERS.values()).encode()), "empty"),
        "other.tgz": (tarred(b"a,b\n1,2\n", "gz"), "missing_columns"),
        "cut.tar.gz": (tarred(make_survey_csv(), "gz")[:-30], "unreadable"),
    }
    for name, content in (
        valid_files | {name: content for name, (content, _) in invalid_files.items()}
    ).items():
        (tmp_path / name).write_bytes(content)

    small_splits = session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4096"}
    )
    with small_splits, (
        session_settings(spark, LARGE_DATA_CONF) if large else nullcontext()
    ):
        scan = scan_readings(spark, str(tmp_path), detailed=True)
        files = scan.verdicts.collect()
        rows = scan.rows.select("file_id", "record_no", "remarks", *HEADERS).collect()

    expected_statuses = dict.fromkeys(valid_files, "ok") | {
        name: status for name, (_, status) in invalid_files.items()
    }
    assert {file.file_name: file.status for file in files} == expected_statuses
    expected = [
        (record_no, remarks or None, *values)
        for record_no, (remarks, *values) in enumerate(RECORDS, 1)
    ]
    assert_same_rows(
        rows,
        [
            (file.file_id, *record)
            for file in files
            if file.status == "ok"
            for record in expected
        ],
    )


def test_reads_single_archive_as_only_input(spark, tmp_path):
    (tmp_path / "survey.zip").write_bytes(zipped(make_survey_csv()))
    df = scan_readings(spark, str(tmp_path / "survey.zip")).rows
    assert_same_rows(df.collect(), [(1, *record[1:]) for record in RECORDS])


@pytest.mark.parametrize("suffix", PACKERS)
def test_corrupt_archive_yields_all_lines_or_none(suffix):
    # Simulate corruption at every offset by flipping bits in that byte or truncating the file there.
    archive = PACKERS[suffix](make_survey_csv())
    lines = make_survey_csv()[3:-1].split(b"\n")
    assert extract_lines(f"a.{suffix}", archive) == lines
    for offset in range(len(archive)):
        flipped = (
            archive[:offset] + bytes([archive[offset] ^ 0x55]) + archive[offset + 1 :]
        )
        assert all(
            extract_lines(f"a.{suffix}", corrupted) in ([], lines)
            for corrupted in (flipped, archive[:offset])
        )


@pytest.mark.parametrize("block_bytes", [1, 2, 3, 100])
@pytest.mark.parametrize(
    "text", [b"a", b"a\n", b"\n\na\r\n\nbcd\xff\n\n", b"long line\nx"]
)
def test_extracted_lines_are_independent_of_block_size(monkeypatch, block_bytes, text):
    monkeypatch.setattr(unpacking, "BLOCK_BYTES", block_bytes)
    assert extract_lines("a.zip", zipped(text)) == text.removesuffix(b"\n").split(b"\n")
