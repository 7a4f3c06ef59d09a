"""Builders for small synthetic test inputs."""

from __future__ import annotations

import io
import math
import zipfile
from contextlib import contextmanager
from datetime import UTC, date, datetime
from xml.sax.saxutils import escape

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from asset_triage import ROADWAY_LIGHTS, STREETLIGHTS, SurveyRun, asset_registry
from asset_triage.scaling.joins import BROADCAST_LIMIT_SETTING
from asset_triage.settings import DEFAULT_SETTINGS
from asset_triage.sinks.files import Folder
from asset_triage.streaming.readings import READING_SCHEMA

CITY = STREETLIGHTS.source
ROADS = ROADWAY_LIGHTS.source
FEET_PER_DEGREE = math.radians(1) * 6371000 / 0.3048
FIRST_DELIVERY = date(2025, 1, 20)
STREETLIGHT_SCHEMA = "source_row bigint, facilityid string, lat_ string, long_ string"
WORKBOOK_SCHEMA = (
    "workbook_id bigint, asset_source string, file_name string, xlsx_bytes binary"
)
FIXED_PATHS = ("tables", "figures", "refused_files")
# Force the query plans used for tables too large to broadcast or fit in one partition.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def make_df(spark, rows, ddl):
    """Build a DataFrame from tuples or dicts without starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at_move(monkeypatch, number):
    """Allow `number` moves to or from `FIXED_PATHS`, then interrupt the run on the next one."""
    original_move = Folder.move
    allowed_moves = iter(range(number))

    def move_or_interrupt(folder, name, new_name):
        if {name, new_name} & set(FIXED_PATHS) and next(allowed_moves, None) is None:
            raise KeyboardInterrupt("stopped by the test")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        yield


def haversine_feet(lat1, lon1, lat2, lon2):
    lon_term = (
        math.cos(math.radians(lat1))
        * math.cos(math.radians(lat2))
        * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    )
    return (
        2
        * math.asin(
            math.sqrt(min(1, math.sin(math.radians(lat2 - lat1) / 2) ** 2 + lon_term))
        )
        * 6371000
        / 0.3048
    )


def make_reading(latitude=10, longitude=20, lux=5, low=0, **overrides):
    def to_nullable_str(value):
        return None if value is None else str(value)

    return {
        "device_id": 1,
        "recorded_at": datetime(2025, 1, 10, tzinfo=UTC),
        "delivered_on": FIRST_DELIVERY,
        "latitude": to_nullable_str(latitude),
        "longitude": to_nullable_str(longitude),
        "lux_mean": to_nullable_str(lux),
        "lux_mean_capped": to_nullable_str(lux),
        "low_performance": to_nullable_str(low),
        **overrides,
    }


def readings(spark, rows):
    return make_df(
        spark, [{"reading_id": i, **row} for i, row in enumerate(rows)], READING_SCHEMA
    )


def make_street_registry(spark, lights):
    """Build a registry of lights "0", "1", ... one degree apart, at the positions `make_readings_at_light` uses."""
    rows = [(i, str(i), str(10 + i), "20") for i in range(lights)]
    return asset_registry({STREETLIGHTS: make_df(spark, rows, STREETLIGHT_SCHEMA)})


def latitude_north(offset_feet):
    """Return the latitude `offset_feet` north of the first light in `make_street_registry`."""
    return 10 + offset_feet / FEET_PER_DEGREE


def make_registry_at_offsets(spark, *offsets_feet):
    rows = [
        (i, str(i), str(latitude_north(offset)), "20")
        for i, offset in enumerate(offsets_feet)
    ]
    return asset_registry({STREETLIGHTS: make_df(spark, rows, STREETLIGHT_SCHEMA)})


def make_inventory_row(asset_id, latitude=10, longitude=20, **attributes):
    """Build one input row for `make_inventory`."""
    position = {"lat_": latitude, "long_": longitude}
    return (
        asset_id,
        {
            column: None if value is None else str(value)
            for column, value in position.items()
        }
        | attributes,
    )


def make_inventory(spark, layer, *rows):
    """Map `layer` to a DataFrame of `make_inventory_row` rows, numbered from 0."""
    columns = ", ".join(
        f"{name} string"
        for name in (layer.id_column, "lat_", "long_", *layer.attributes)
    )
    records = [
        {"source_row": i, layer.id_column: asset_id, **cells}
        for i, (asset_id, cells) in enumerate(rows)
    ]
    return {layer: make_df(spark, records, f"source_row bigint, {columns}")}


def make_readings_at_offset(offset_feet, low=0, total=1, lux=5, **overrides):
    """Build `total` readings at `latitude_north(offset_feet)`, flagging the first `low` as low performance."""
    return [
        make_reading(latitude_north(offset_feet), 20, lux, int(i < low), **overrides)
        for i in range(total)
    ]


def make_run(spark, rows, lights=(0,)):
    return SurveyRun(readings(spark, rows), make_registry_at_offsets(spark, *lights))


def make_readings_at_light(light_index, low, total, lux=5, **overrides):
    return [
        make_reading(10 + light_index, 20, lux, int(i < low), **overrides)
        for i in range(total)
    ]


def make_run_from_counts(spark, counts_per_light, settings=DEFAULT_SETTINGS):
    """Build a survey run from one (low, total) or (low, total, lux) tuple per light, in light order."""
    rows = [
        row
        for i, counts in enumerate(counts_per_light)
        for row in make_readings_at_light(i, *counts)
    ]
    return SurveyRun(
        readings(spark, rows),
        make_street_registry(spark, len(counts_per_light)),
        settings,
    )


class RawCell(str):
    """Raw cell XML, inserted verbatim after the cell's address attribute."""


def workbook(rows, sheet="Sheet1", shared_strings=(), properties=""):
    """Return XLSX bytes with `rows` in the second sheet. Styles 1 and 2 are date formats; style 3 is numeric."""

    def render_cell(address, value):
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_relationships(**targets):
        entries = "".join(
            f'<Relationship Id="{kind}Id" Type="urn:x/{kind}" Target="{target}"/>'
            for kind, target in targets.items()
        )
        return f"<Relationships>{entries}</Relationships>"

    body = ""
    for row_num, row in enumerate(rows, start=1):
        cells = "".join(
            render_cell(f"{chr(65 + col_index)}{row_num}", value)
            for col_index, value in enumerate(row)
        )
        body += f'<row r="{row_num}">{cells}</row>'
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "_rels/.rels": render_relationships(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": render_relationships(
            worksheet="/xl/data.xml", styles="styles.xml", sharedStrings="strings.xml"
        ),
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="urn:x">{properties}<sheets>
            <sheet name="Notes" r:id="other"/><sheet name="{sheet}" r:id="worksheetId"/></sheets></workbook>""",
        "xl/data.xml": f"<worksheet {xmlns}><sheetData>{body}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/styles.xml": f"""<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="d mmm yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0.0&quot; yd&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return content.getvalue()
