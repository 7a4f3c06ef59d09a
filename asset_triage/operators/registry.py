"""Merge inventories into a single registry of lighting assets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.errors import InputError
from asset_triage.functions.sql import identifier, string
from asset_triage.functions.text import normalize_group_label, strip
from asset_triage.layers import ATTRIBUTES, Layer
from asset_triage.operators.cleaning import coerce_numeric, filter_valid_coordinates
from asset_triage.operators.validation import require_columns, require_rows
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.ordering import top_n_per_group, number_rows

ASSET_KEY = ("asset_source", "asset_id")
POSITION_COLUMNS = ("asset_latitude", "asset_longitude")
REGISTRY_COLUMNS = ("asset_index", *ASSET_KEY, *POSITION_COLUMNS, *ATTRIBUTES)

# DataFrames are unordered, so layer, file and row order are stored in columns.
INPUT_ORDER = ("source_order", "source_file", "source_row")

MISSING_ID = "nan"
IS_SERVICE_METER = "coalesce(subtype RLIKE '(?i)service meter', false)"
# Each layer stores its fixture label in only one of these two attributes.
FIXTURE_LABEL = normalize_group_label("coalesce(fixturewat, fixture_type)")


def standardize_layer(df: DataFrame, layer: Layer) -> DataFrame:
    """Map an inventory to the common schema, filling missing attributes with null.

    IDs are kept verbatim as strings. `source_row` defines the row order, and the optional
    `source_file` defines the order of the input files.
    """
    require_columns(
        df, (*layer.required_columns, "source_row"), f"Layer {layer.source}"
    )
    attribute_exprs = dict.fromkeys(ATTRIBUTES, "string(NULL)")
    attribute_exprs.update(
        {name: f"string({name})" for name in layer.attributes if name in df.columns}
    )
    if layer.lists_meters:
        attribute_exprs["subtype"] = strip("string(subtype)")
    return df.selectExpr(
        f"{string(layer.source)} AS asset_source",
        f"bigint({'source_file' if 'source_file' in df.columns else 0}) AS source_file",
        "source_row",
        f"coalesce(string({identifier(layer.id_column)}), '{MISSING_ID}') AS asset_id",
        "string(lat_) AS asset_latitude",
        "string(long_) AS asset_longitude",
        *[f"{expr} AS {name}" for name, expr in attribute_exprs.items()],
    )


def union_layers(layers: Mapping[Layer, DataFrame]) -> DataFrame:
    """Standardize and union all inventories, adding each layer's index as `source_order`."""
    layer_dfs = [
        standardize_layer(df, layer).selectExpr(f"{layer_index} AS source_order", "*")
        for layer_index, (layer, df) in enumerate(layers.items())
    ]
    return reduce(DataFrame.unionByName, layer_dfs)


def exclude_service_meters(df: DataFrame) -> DataFrame:
    """Drop service meters, which are listed with the roadway lights but are not fixtures."""
    return df.filter(f"NOT {IS_SERVICE_METER}")


def filter_valid_positions(df: DataFrame) -> DataFrame:
    """Parse the standardized coordinates as numbers, and keep rows with a valid position."""
    return filter_valid_coordinates(
        coerce_numeric(df, POSITION_COLUMNS), *POSITION_COLUMNS
    )


def dedupe_assets(df: DataFrame) -> DataFrame:
    """Deduplicate by source and ID, keeping the first row in input order."""
    return top_n_per_group(df, ASSET_KEY, INPUT_ORDER)


def get_valid_assets(
    layers: Mapping[Layer, DataFrame], keep_meters: bool = False
) -> DataFrame:
    """One row per light, not yet numbered. Of a repeated id, the first row with a valid position wins."""
    df = union_layers(layers)
    return dedupe_assets(
        filter_valid_positions(df if keep_meters else exclude_service_meters(df))
    )


def asset_registry(
    layers: Mapping[Layer, DataFrame],
    keep_meters: bool = False,
    allow_empty_layers: bool = False,
) -> DataFrame:
    """Build a checkpointed registry from `get_valid_assets`, with a zero-based `asset_index` in input order.

    `asset_index` is the tiebreaker in all downstream steps.

    Raises:
        InputError: A layer is empty or missing a required column, or no valid assets remain.
    """
    registry = number_rows(
        get_valid_assets(layers, keep_meters),
        INPUT_ORDER,
        "asset_index",
        **{
            layer.source: f"count_if(asset_source = {string(layer.source)})"
            for layer in layers
        },
    )
    for layer, raw_df in layers.items():
        if not allow_empty_layers and not registry.metrics[layer.source]:
            require_rows(raw_df, f"Layer {layer.source}")
    if not registry.rows:
        raise InputError("No light with a valid position remains in the inventories")
    return registry.table.select(*REGISTRY_COLUMNS)


def with_asset_key(
    df: DataFrame, registry: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add source, ID and `extra_columns` from the registry to a DataFrame with few rows per `asset_index`."""
    return registry.select("asset_index", *ASSET_KEY, *extra_columns).join(
        df, "asset_index"
    )


def with_role_asset_key(df: DataFrame, registry: DataFrame, role: str) -> DataFrame:
    """Add `<role>_source` and `<role>_id` for the asset referenced by `<role>_index`."""
    keys_df = registry.selectExpr(
        *[f"asset_{suffix} AS {role}_{suffix}" for suffix in ("index", "source", "id")]
    )
    return df.join(keys_df, f"{role}_index")


def refresh_registry(registry: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert a newer export (from `get_valid_assets`) into the registry, recording the change type in `change`.

    Existing assets keep their `asset_index`, even if missing from the export. New assets get the
    next indexes in export order.
    """
    value_columns = (*POSITION_COLUMNS, *ATTRIBUTES)

    def build_unchanged_condition(columns: Sequence[str]) -> str:
        return " AND ".join(f"{name} <=> newer.{name}" for name in columns)

    export = checkpoint(export)
    updates_df = export.select(*ASSET_KEY, F.struct(*value_columns).alias("newer"))
    existing_df = registry.join(updates_df, list(ASSET_KEY), "left").selectExpr(
        "asset_index",
        *ASSET_KEY,
        *[
            f"if(newer IS NULL, {name}, newer.{name}) AS {name}"
            for name in value_columns
        ],
        f"""CASE WHEN newer IS NULL THEN 'absent'
                 WHEN NOT ({build_unchanged_condition(POSITION_COLUMNS)}) THEN 'moved'
                 WHEN NOT ({build_unchanged_condition(ATTRIBUTES)}) THEN 'updated'
                 ELSE 'unchanged' END AS change""",
    )

    next_index = registry.selectExpr("coalesce(max(asset_index) + 1, 0)").first()[0]
    new_assets_df = export.join(registry, list(ASSET_KEY), "anti")
    inserts_df = number_rows(
        new_assets_df, INPUT_ORDER, "asset_index", start=next_index
    ).table
    return existing_df.unionByName(
        inserts_df.selectExpr(*REGISTRY_COLUMNS, "'added' AS change")
    )
