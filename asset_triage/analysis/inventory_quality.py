"""Data quality checks for the asset inventories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from asset_triage.functions.geo import distance_ft, is_valid_coordinate
from asset_triage.layers import ROADWAY_LIGHTS, STREETLIGHTS, Layer
from asset_triage.operators.cleaning import parse_fields
from asset_triage.operators.registry import (
    ASSET_KEY,
    INPUT_ORDER,
    IS_SERVICE_METER,
    POSITION_COLUMNS,
    exclude_service_meters,
    filter_valid_positions,
    with_role_asset_key,
    union_layers,
    with_asset_key,
)
from asset_triage.operators.scoring import tier_from_counts
from asset_triage.operators.spatial.clusters import cluster_assets
from asset_triage.operators.spatial.neighbours import to_points, find_points_in_range
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join

# Assets within this distance of each other may be the same pole.
SAME_POLE_FT = 10.0


def asset_row_audit(layers: Mapping[Layer, DataFrame]) -> DataFrame:
    """Return each inventory row's validation and deduplication `outcome`, and the row retained for its id."""
    reject_reason = f"""CASE WHEN {IS_SERVICE_METER} THEN 'service_meter'
                     WHEN asset_latitude IS NULL OR asset_longitude IS NULL THEN 'bad_number'
                     WHEN NOT {is_valid_coordinate(*POSITION_COLUMNS)} THEN 'out_of_range' END"""
    rows = parse_fields(union_layers(layers), POSITION_COLUMNS).selectExpr(
        *ASSET_KEY,
        "struct(source_file, source_row) AS origin",
        f"{reject_reason} AS fault",
    )
    first_valid_rows = measure(
        summarize(rows.filter("fault IS NULL"), ASSET_KEY, kept="min(origin)")
    )
    return lookup_join(rows, first_valid_rows, ASSET_KEY, "left").selectExpr(
        "asset_source",
        "origin.source_row",
        "asset_id",
        "coalesce(fault, if(origin = kept, 'kept', 'duplicate')) AS outcome",
        "kept.source_row AS kept_source_row",
    )


def conflicting_asset_ids(layers: Mapping[Layer, DataFrame]) -> DataFrame:
    """Return ids with multiple valid rows, within or across inventories, and their maximum offset from the first."""
    valid_rows = filter_valid_positions(exclude_service_meters(union_layers(layers)))
    duplicate_ids = summarize(
        valid_rows,
        ["asset_id"],
        listed="count(1)",
        streetlight_rows=f"count_if(asset_source = '{STREETLIGHTS.source}')",
        roadway_rows=f"count_if(asset_source = '{ROADWAY_LIGHTS.source}')",
        first_row=f"min(struct({', '.join(INPUT_ORDER + POSITION_COLUMNS)}))",
    ).filter("listed > 1")
    positions = lookup_join(
        valid_rows.select("asset_id", *POSITION_COLUMNS),
        measure(duplicate_ids),
        ["asset_id"],
    )
    return summarize(
        positions,
        ["asset_id", "streetlight_rows", "roadway_rows"],
        distinct_positions="count(DISTINCT asset_latitude, asset_longitude)",
        max_offset_ft=f"max({distance_ft('first_row.asset_latitude', 'first_row.asset_longitude', *POSITION_COLUMNS)})",
    )


def colocated_asset_pairs(
    registry: DataFrame, within_ft: float = SAME_POLE_FT
) -> DataFrame:
    """Return each pair of assets at most `within_ft` apart, with the lower asset index first."""
    pairs = find_points_in_range(registry, to_points(registry), within_ft, bundle=False)
    unique_pairs = pairs.filter("asset_index < point_id").selectExpr(
        "asset_index", "point_id AS other_index", "distance_ft"
    )
    keyed_pairs = with_role_asset_key(
        with_asset_key(unique_pairs, registry), registry, "other"
    )
    return keyed_pairs.select(*ASSET_KEY, "other_source", "other_id", "distance_ft")


def duplicate_asset_groups(run: SurveyRun, link_ft: float = SAME_POLE_FT) -> DataFrame:
    """Return assets that share a spatial cluster, with the cluster's tier computed from its pooled readings."""
    members = cluster_assets(
        run.registry.select("asset_index", *ASSET_KEY, *POSITION_COLUMNS), link_ft
    )
    groups = summarize(
        members.join(run.stats, "asset_index", "left"),
        ["cluster"],
        lead="min(struct(asset_index, asset_source, asset_id))",
        group_size="count(1)",
        group_observation_count="coalesce(sum(observation_count), 0)",
        group_low_count="coalesce(sum(low_performance_count), 0)",
    ).filter("group_size > 1")
    groups = groups.withColumn(
        "group_tier",
        tier_from_counts("group_observation_count", "group_low_count", run.settings),
    )
    return lookup_join(members, measure(groups), ["cluster"]).selectExpr(
        *ASSET_KEY,
        "lead.asset_source AS lead_source",
        "lead.asset_id AS lead_id",
        "group_size",
        "group_observation_count",
        "group_low_count",
        "group_tier",
    )
