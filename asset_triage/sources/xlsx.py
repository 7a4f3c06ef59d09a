"""Executor-side XLSX parsing: decode workbook bytes into the cell text of one sheet."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

HEADER_ROW = 1

# Every workbook emits a header row, with null `cells` if the workbook is unreadable.
SHEET_ROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "asset_source": pa.string(),
        "file_name": pa.string(),
        "has_rows": pa.bool_(),
        "source_row": pa.int64(),
        "cells": pa.map_(pa.string(), pa.string()),
    }
)

_ROWS_PER_BATCH = 10_000
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

# IDs of the built-in date formats, and the literal (non-placeholder) parts of a custom format.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_WHOLE_NUMBER = re.compile(r"\A(-?\d+)\.0*\Z")


def decode_workbooks(
    batches: Iterator[pa.RecordBatch], sheet: str, wanted: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decode workbooks into `SHEET_ROW_SCHEMA` batches, keeping only the `wanted` columns."""
    rows: list[dict] = []
    for batch in batches:
        for offset in range(len(batch)):
            workbook = batch.slice(offset, 1).to_pylist()[0]
            try:
                header, records = read_sheet(
                    workbook.pop("xlsx_bytes") or b"", sheet, wanted
                )
            except _CORRUPT_FILE_ERRORS:
                header, records = None, []
            rows.append(
                {
                    **workbook,
                    "has_rows": bool(records),
                    "source_row": HEADER_ROW,
                    "cells": header,
                }
            )
            del workbook["file_name"]
            for row_number, cells in records:
                rows.append({**workbook, "source_row": row_number, "cells": cells})
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, SHEET_ROW_SCHEMA)
                    rows = []
    yield pa.RecordBatch.from_pylist(rows, SHEET_ROW_SCHEMA)


def read_sheet(
    content: bytes, sheet: str, wanted: Collection[str]
) -> tuple[dict, list[tuple[int, dict]]]:
    """Return the `wanted` headers found in the sheet, and each non-empty row's number and selected cells.

    The whole sheet is parsed before returning, so a corrupt sheet never produces partial results.
    The XLSX format limits a sheet to 1,048,576 rows.
    """
    columns: dict[str, int] = {}
    records = []
    for row_number, cells in _Workbook(content).rows(sheet):
        if row_number == HEADER_ROW:
            columns = {
                text: column
                for column, text in sorted(cells.items(), reverse=True)
                if text in wanted
            }
        elif cells:
            records.append(
                (
                    row_number,
                    {name: cells.get(column) for name, column in columns.items()},
                )
            )
    return dict.fromkeys(columns), records


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        self._parts = self._links(workbook_part)
        self._book = self._xml(workbook_part)
        self._strings = [
            _extract_text(item)
            for item in self._optional_part("sharedStrings").iterfind("{*}si")
        ]
        self._date_styles = _date_styles(self._optional_part("styles"))
        self._from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in self._book.iterfind("{*}workbookPr")
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each row's number and the text of its non-empty cells, keyed by column number."""
        entry = {
            entry.get("name"): entry
            for entry in self._book.iterfind("{*}sheets/{*}sheet")
        }[sheet]
        rel_id = {
            name.rpartition("}")[2]: value for name, value in entry.attrib.items()
        }["id"]
        row_number = 0
        for _, row in ElementTree.iterparse(self._archive.open(self._parts[rel_id])):
            if not row.tag.endswith("}row"):
                continue
            row_number = int(row.get("r", row_number + 1))
            column = 0
            cells = {}
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                if text := self._cell_text(cell):
                    cells[column] = text
            row.clear()
            yield row_number, cells

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(cell.tag[:-1] + "v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell))
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            return raw_value.partition("T")[0]
        if cell_type != "n":
            return raw_value
        iso_date = (
            self._day(float(raw_value))
            if int(cell.get("s", 0)) in self._date_styles
            else None
        )
        return iso_date or _WHOLE_NUMBER.sub(r"\1", raw_value)

    def _day(self, serial: float) -> str | None:
        # Serial 60 is the nonexistent 29 February 1900 (Excel's leap year bug).
        epoch = (
            date(1904, 1, 1)
            if self._from_1904
            else date(1899, 12, 31 if serial < 60 else 30)
        )
        return (
            (epoch + timedelta(int(serial))).isoformat()
            if 0 <= serial <= (date.max - epoch).days
            else None
        )

    def _xml(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _optional_part(self, kind: str) -> Element:
        return self._xml(self._parts[kind]) if kind in self._parts else Element(kind)

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of `part`, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                rel.attrib["Type"].rpartition("/")[2]
            ] = target
        return targets


def _extract_text(item: Element) -> str:
    """Return the text of a plain `t` element or of all rich text `r` runs, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += _ESCAPED_CHARACTER.sub(
                lambda match: chr(int(match[1], 16)), child.text or ""
            )
        elif child.tag.endswith("}r"):
            text += _extract_text(child)
    return text


def _date_styles(styles: Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = (
            "d" in placeholders or "y" in placeholders
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        style_index
        for style_index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for `A7`, 27 for `AA7`, or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
