"""Decode inventory workbooks in parallel, resolving columns from each workbook's own headers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from asset_triage.functions.sql import string
from asset_triage.layers import ATTRIBUTES, PUBLIC_LAYERS, Layer
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.joins import lookup_join
from asset_triage.scaling.parallel import ensure_parallelism
from asset_triage.sources import xlsx
from asset_triage.sources.file_scan import (
    OK,
    FileScan,
    header_array_sql,
    validate_files,
    list_files,
    normalize_uri,
)

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

SHEET = "Sheet1"

# Inventory sheet headers, keyed by output column.
HEADERS = {
    "facilityid": "FACILITYID",
    "assetid": "ASSETID",
    "lat_": "lat_",
    "long_": "long_",
    "fixturewat": "FIXTUREWAT",
    "lastupdate": "LASTUPDATE",
    "pole_id": "Pole ID",
    "roadway": "Roadway",
    "fixture_type": "Fixture Type",
    "power_wattage": "Power Wattage",
    "life_cycle": "Life Cycle",
    "subtype": "SUBTYPE",
}


def scan_asset_workbooks(workbooks_df: DataFrame, sheet: str = SHEET) -> FileScan:
    """Read a table of workbooks (`workbook_id`, `asset_source`, `file_name`, `xlsx_bytes`).

    Output rows contain `workbook_id`, `source_row` (the sheet's row number) and `asset_source`, plus
    `asset_id`, `lat_`, `long_` and the attributes as strings. Each workbook is decoded once.
    """
    contents_df = workbooks_df.select(
        "workbook_id", "asset_source", "file_name", "xlsx_bytes"
    )
    decode = partial(xlsx.decode_workbooks, sheet=sheet, wanted=set(HEADERS.values()))
    schema = from_arrow_schema(xlsx.SHEET_ROW_SCHEMA)
    decoded_df = checkpoint(
        ensure_parallelism(contents_df, workbooks_df, "workbook_id").mapInArrow(
            decode, schema
        )
    )

    required_headers_sql = _case_by_layer(
        {
            layer: header_array_sql(HEADERS[c] for c in layer.required_columns)
            for layer in PUBLIC_LAYERS
        }
    )
    files_df = decoded_df.where(f"source_row = {xlsx.HEADER_ROW}").selectExpr(
        "workbook_id AS file_id",
        "asset_source",
        "file_name",
        f"cells IS NOT NULL AND {required_headers_sql} IS NOT NULL AS readable",
        "has_rows",
        "map_keys(cells) AS headers",
    )
    validated_df = validate_files(
        files_df, "workbook", required_headers_sql
    ).withColumnRenamed("asset_source", "input_name")

    def build_cell_sql(column: str) -> str:
        return f"cells[{string(HEADERS[column])}]"

    def build_attribute_sql(name: str) -> str:
        return _case_by_layer(
            {
                layer: build_cell_sql(name)
                for layer in PUBLIC_LAYERS
                if name in layer.attributes
            }
        )

    rows_df = decoded_df.where(f"source_row > {xlsx.HEADER_ROW}").selectExpr(
        "workbook_id",
        "source_row",
        "asset_source",
        f"{_case_by_layer({layer: build_cell_sql(layer.id_column) for layer in PUBLIC_LAYERS})} AS asset_id",
        f"{build_cell_sql('lat_')} AS lat_",
        f"{build_cell_sql('long_')} AS long_",
        *[f"{build_attribute_sql(name)} AS {name}" for name in ATTRIBUTES],
        # Every row includes all of its sheet's headers, so it can be validated without a join.
        f"array_size(array_except({required_headers_sql}, map_keys(cells))) = 0 AS {OK}",
    )
    return FileScan(rows_df.where(OK).drop(OK), validated_df)


def read_workbook_folders(spark: SparkSession, paths: Mapping[Layer, str]) -> DataFrame:
    """Read one file or folder per layer as input for `scan_asset_workbooks`, assigning IDs in path order."""
    layer_dfs, next_id = [], 1
    for layer, path in paths.items():
        scan_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        contents_df = scan_df.selectExpr(
            f"{normalize_uri('_metadata.file_path')} AS path", "content AS xlsx_bytes"
        )
        listing = measure(
            list_files(scan_df, next_id).selectExpr(
                "*", f"{string(layer.source)} AS asset_source"
            )
        )
        empty_files_df = listing.table.join(contents_df, "path", "anti")
        layer_dfs.append(
            lookup_join(contents_df, listing, ["path"]).unionByName(
                empty_files_df, allowMissingColumns=True
            )
        )
        next_id += listing.rows
    return (
        reduce(DataFrame.union, layer_dfs)
        .withColumnRenamed("file_id", "workbook_id")
        .drop("path")
    )


def workbook_layers(rows_df: DataFrame) -> dict[Layer, DataFrame]:
    """Split scanned rows into per-layer inventories for `asset_registry`, with workbook and row as ordering keys."""
    return {
        layer: rows_df.where(
            f"asset_source = {string(layer.source)}"
        ).withColumnsRenamed(
            {"workbook_id": "source_file", "asset_id": layer.id_column}
        )
        for layer in PUBLIC_LAYERS
    }


def _case_by_layer(exprs_by_layer: Mapping[Layer, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {string(layer.source)} THEN {expr}"
        for layer, expr in exprs_by_layer.items()
    )
    return f"CASE asset_source {when_clauses} END"
