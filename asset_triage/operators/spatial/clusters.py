"""Single-linkage clustering of assets by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.functions.geo import z_order
from asset_triage.operators.spatial.neighbours import to_points, find_points_in_range
from asset_triage.scaling.components import connected_components


def cluster_assets(assets: DataFrame, max_distance_ft: float) -> DataFrame:
    """Add a `cluster` label per connected component, where edges join assets within `max_distance_ft`."""
    pairs = find_points_in_range(assets, to_points(assets), max_distance_ft)
    edges = pairs.selectExpr(
        "asset_index AS a",
        "point_id AS b",
        f"{z_order('latitude', 'longitude')} AS place",
    )
    labels = connected_components(edges).withColumnRenamed("node", "asset_index")
    labelled = assets.join(labels, "asset_index", "left")
    return labelled.selectExpr("*", "coalesce(label, asset_index) AS cluster").drop(
        "label"
    )
