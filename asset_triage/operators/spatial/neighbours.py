"""Radius joins that return all neighbours within a given distance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.functions.geo import haversine_to_ft
from asset_triage.functions.sql import double_literal
from asset_triage.operators.spatial.boxes import SITE_DISTANCE, BoundingBoxTree
from asset_triage.operators.spatial.cells import CellIndex, to_sites, site_haversine_sql
from asset_triage.scaling.checkpoints import measure
from asset_triage.scaling.columns import summarize


def to_points(assets: DataFrame) -> DataFrame:
    """Convert assets to the point schema, using `asset_index` as `point_id`."""
    return assets.selectExpr(
        "asset_index AS point_id",
        "asset_latitude AS latitude",
        "asset_longitude AS longitude",
    )


def find_points_in_range(
    assets: DataFrame, points: DataFrame, radius_ft: float, bundle: bool = True
) -> DataFrame:
    """Join each asset to the points within `radius_ft` of it.

    Args:
        points: Rows with `point_id`, `latitude` and `longitude`.
        bundle: In crowded cells, allow points in range of the asset and of each other to collapse into
            one row: the point with the lowest id, with the count as `weight`. This is enough for counts
            and connected components, and avoids one row per pair. If false, every weight is 1.

    Returns:
        A DataFrame with `asset_index`, `point_id`, `latitude`, `longitude`, `distance_ft` and `weight`.
    """
    point_cols = ["point_id", "latitude", "longitude"]
    sites = to_sites(assets)
    points = points.select(*point_cols)
    cell_index = CellIndex.covering(sites, radius_ft)
    pairs = (
        cell_index.probe(points)
        .selectExpr(*point_cols, "_cosine", "explode(_candidates) AS site")
        .selectExpr(
            "site.asset_index",
            *point_cols,
            f"{haversine_to_ft(site_haversine_sql('site'))} AS distance_ft",
            "1L AS weight",
        )
        .filter(f"distance_ft <= {double_literal(radius_ft)}")
    )
    if not cell_index.has_crowded_cells:
        return pairs

    crowded_points = cell_index.crowded_points(points)
    if bundle:
        crowded_points = summarize(
            crowded_points,
            ["latitude", "longitude"],
            point_id="min(point_id)",
            weight="count(1)",
        )
    sized_points = measure(crowded_points)
    if not sized_points.rows:
        return pairs

    # Swap the build and probe sides for crowded cells: index the points and query with each asset.
    tree = BoundingBoxTree(
        sized_points.table.selectExpr("*", f"struct({', '.join(point_cols)}) AS site")
    )
    tree_pairs = tree.within(
        cell_index.near_crowds(sites).select("site.*"), radius_ft, bundle
    )
    return pairs.unionByName(
        tree_pairs.selectExpr(
            "asset_index", "site.*", f"{SITE_DISTANCE} AS distance_ft", "weight"
        )
    )


def count_in_range(assets: DataFrame, points: DataFrame, radius_ft: float) -> DataFrame:
    """Return a `points_in_range` count per `asset_index`, omitting assets with no points within `radius_ft`."""
    pairs = find_points_in_range(
        assets, points.selectExpr("0L AS point_id", "latitude", "longitude"), radius_ft
    )
    return summarize(pairs, ["asset_index"], points_in_range="sum(weight)")
