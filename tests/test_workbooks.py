import pyarrow.parquet as pq
import pytest

from asset_triage import ROADWAY_LIGHTS, STREETLIGHTS
from asset_triage.queries import files
from asset_triage.sources.workbooks import read_workbook_folders, scan_asset_workbooks
from asset_triage.sources.xlsx import read_sheet
from tests.builders import CITY, ROADS, WORKBOOK_SCHEMA, RawCell, make_df, workbook
from tests.compare import assert_same_rows
from tests.plain_workbooks import expected_asset_rows

CITY_ROWS = [
    ["long_", "Other", "FACILITYID", "lat_", "Roadway", "lat_"],
    [2, None, " 07", 1.5, "ignored", 9],
    [],
    [None, "note"],
]
ROAD_ROWS = [
    ["ASSETID", "lat_", "long_", "SUBTYPE", "Roadway"],
    [7, 3, 4, None, "Rue Été"],
]
EXPECTED_ROWS = [
    (1, 2, CITY, " 07", "1.5", "2", None),
    (1, 4, CITY, None, None, None, None),
    (2, 2, ROADS, "7", "3", "4", "Rue Été"),
]


def collect_scanned_rows(scan):
    return sorted(
        scan.rows.select(
            "workbook_id",
            "source_row",
            "asset_source",
            "asset_id",
            "lat_",
            "long_",
            "roadway",
        ).collect()
    )


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("><v>101.0</v>", "101"),
        ('s="3"><v>31.123456789012345</v>', "31.123456789012345"),
        ('s="1"><v>43572</v>', "2019-04-17"),
        ('s="2"><v>43572.99</v>', "2019-04-17"),
        ('s="1"><v>1</v>', "1900-01-01"),
        ('s="1"><v>99999999</v>', "99999999"),
        ('t="d"><v>2019-04-17T10:00:00</v>', "2019-04-17"),
        ('t="s"><v>0</v>', " bold & plain\r"),
        ('t="str"><f>A1</f><v>1.0</v>', "1.0"),
        ('t="b"><v>1</v>', "TRUE"),
    ],
)
def test_read_sheet_returns_cells_as_text(cell, text):
    shared_strings = [
        "<r><t> bold &amp;</t></r><r><t> plain_x000D_</t></r><rPh><t>hint</t></rPh>"
    ]
    content = workbook([["x"], [RawCell(cell)]], shared_strings=shared_strings)
    assert read_sheet(content, "Sheet1", {"x"})[1] == [(2, {"x": text})]


def test_read_sheet_supports_1904_date_system():
    content = workbook(
        [["x"], [RawCell('s="1"><v>1</v>')]], properties='<workbookPr date1904="1"/>'
    )
    assert read_sheet(content, "Sheet1", {"x"})[1] == [(2, {"x": "1904-01-02"})]


def test_scan_reports_rejection_reasons_and_still_reads_valid_workbooks(spark):
    # Synthetic workbooks, most of them deliberately invalid.
    cases = [
        (CITY, workbook(CITY_ROWS), "ok", None),
        (ROADS, workbook(ROAD_ROWS), "ok", None),
        (ROADS, workbook(CITY_ROWS), "missing_columns", "ASSETID,SUBTYPE"),
        (CITY, workbook([[], *CITY_ROWS]), "missing_columns", "FACILITYID,lat_,long_"),
        (CITY, workbook([["lat_"], [""]]), "empty", None),
        (CITY, workbook(CITY_ROWS, sheet="sheet1"), "unreadable", None),
        (CITY, workbook([*CITY_ROWS, [RawCell("><v>")]]), "unreadable", None),
        (CITY, workbook(CITY_ROWS)[:500], "unreadable", None),
        (CITY, b"", "unreadable", None),
        (CITY, None, "unreadable", None),
        ("park_light", workbook(CITY_ROWS), "unreadable", None),
    ]
    rows = [
        (n, source, "lights.xlsx", content)
        for n, (source, content, *_) in enumerate(cases, 1)
    ]
    scan = scan_asset_workbooks(make_df(spark, rows, WORKBOOK_SCHEMA))
    assert scan.verdicts.orderBy("file_id").select(
        "status", "missing_columns"
    ).collect() == [case[2:] for case in cases]
    assert collect_scanned_rows(scan) == EXPECTED_ROWS


def test_reads_workbooks_from_file_and_directory_paths(spark, tmp_path):
    (tmp_path / "roads").mkdir()
    (tmp_path / "city lights.xlsx").write_bytes(workbook(CITY_ROWS))
    (tmp_path / "roads" / "a.xlsx").write_bytes(workbook(ROAD_ROWS))
    (tmp_path / "roads" / "b.xlsx").write_bytes(b"")
    paths = {
        STREETLIGHTS: str(tmp_path / "city lights.xlsx"),
        ROADWAY_LIGHTS: str(tmp_path / "roads"),
    }
    scan = scan_asset_workbooks(read_workbook_folders(spark, paths))
    assert collect_scanned_rows(scan) == EXPECTED_ROWS
    assert scan.refused.select("file_name", "status").collect() == [
        ("b.xlsx", "unreadable")
    ]


def test_scan_of_provided_export_matches_reference_parser(spark, data_dir):
    uploads = pq.read_table(f"{data_dir}/asset_workbooks.parquet").to_pylist()
    expected = [row for upload in uploads for row in expected_asset_rows(upload)]
    assert {row[2] for row in expected} == {CITY, ROADS}
    assert_same_rows(files.scan_asset_workbooks(spark, data_dir).collect(), expected)
