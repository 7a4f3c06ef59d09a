"""A slow reference XLSX reader that loads each part fully into memory and shares no code with the library's reader."""

import io
import posixpath
import re
import zipfile
from datetime import date, timedelta
from xml.etree import ElementTree

from tests.builders import CITY, ROADS

ROAD_ATTRIBUTES = [
    "Pole ID",
    "Roadway",
    "Fixture Type",
    "Power Wattage",
    "Life Cycle",
    "SUBTYPE",
]
HEADERS = {
    CITY: [
        "FACILITYID",
        "lat_",
        "long_",
        "FIXTUREWAT",
        "LASTUPDATE",
        *[None] * len(ROAD_ATTRIBUTES),
    ],
    ROADS: ["ASSETID", "lat_", "long_", None, None, *ROAD_ATTRIBUTES],
}
REQUIRED_HEADERS = {
    CITY: {"FACILITYID", "lat_", "long_"},
    ROADS: {"ASSETID", "lat_", "long_", "SUBTYPE"},
}


def expected_asset_rows(upload):
    """Return the expected scan rows for one upload, or an empty list if it should be rejected."""
    source = upload["asset_source"]
    try:
        rows = _sheet_rows(zipfile.ZipFile(io.BytesIO(upload["xlsx_bytes"] or b"")))
    except zipfile.BadZipFile:
        return []
    column_by_header = {header: column for column, header in rows.pop(1, {}).items()}
    if not REQUIRED_HEADERS[source] <= column_by_header.keys():
        return []
    return [
        (
            upload["workbook_id"],
            row_number,
            source,
            *[cells.get(column_by_header.get(header)) for header in HEADERS[source]],
        )
        for row_number, cells in rows.items()
        if cells
    ]


def _sheet_rows(archive):
    def find_elements(part, xpath):
        return (
            ElementTree.fromstring(archive.read(part)).findall(xpath)
            if part in archive.namelist()
            else []
        )

    def extract_text(item):
        return "".join(
            run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )

    shared_strings = [
        extract_text(item) for item in find_elements("xl/sharedStrings.xml", "{*}si")
    ]
    date_format_ids = set(range(14, 23)) | {
        int(fmt.get("numFmtId"))
        for fmt in find_elements("xl/styles.xml", ".//{*}numFmt")
        if "yy" in fmt.get("formatCode")
    }
    style_format_ids = [
        int(style.get("numFmtId"))
        for style in find_elements("xl/styles.xml", "{*}cellXfs/{*}xf")
    ] or [0]

    def parse_cell(cell):
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return extract_text(cell.find("{*}is"))
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type != "n" or not raw_value:
            return raw_value
        if style_format_ids[int(cell.get("s", 0))] in date_format_ids:
            return str(date(1899, 12, 30) + timedelta(days=int(float(raw_value))))
        return raw_value.removesuffix(".0")

    sheets = find_elements("xl/workbook.xml", ".//{*}sheet[@name='Sheet1']")
    relationship_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return {
        int(row.get("r")): {
            re.sub(r"\d", "", cell.get("r")): parse_cell(cell)
            for cell in row
            if parse_cell(cell)
        }
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "*")
        if relationship.get("Id") in relationship_ids
        for row in find_elements(
            posixpath.join("/xl", relationship.get("Target"))[1:], ".//{*}row"
        )
    }
