"""Hierarchical spatial joins whose cost is independent of site density and distance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from asset_triage.functions.geo import (
    feet_to_radians,
    distance_ft,
    unit_vector,
    z_order,
)
from asset_triage.functions.sql import double_literal
from asset_triage.scaling.checkpoints import SizedTable, checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import fits_broadcast, lookup_join
from asset_triage.scaling.ordering import number_rows

FAN_OUT = 16

# Distances below are chord lengths on the unit sphere. This tolerance, a few micrometres on the ground,
# exceeds their rounding error; the haversine distance always determines the final result.
_EPSILON = 1e-12


def _vector_norm_sql(component_template: str) -> str:
    """Return SQL for the Euclidean norm of a vector, substituting each axis for `{a}` in `component_template`."""
    return (
        "sqrt("
        + " + ".join(f"pow({component_template.format(a=axis)}, 2)" for axis in "xyz")
        + ")"
    )


_MIN_BOX_DISTANCE = _vector_norm_sql("greatest(min_{a} - {a}, {a} - max_{a}, 0)")
_MAX_BOX_DISTANCE = _vector_norm_sql("greatest({a} - min_{a}, max_{a} - {a})")
_MEMBER_DISTANCE = _vector_norm_sql("member_{a} - {a}")
_BOX_DIAGONAL = _vector_norm_sql("max_{a} - min_{a}")
SITE_DISTANCE = distance_ft("latitude", "longitude", "site.latitude", "site.longitude")


class BoundingBoxTree:
    """A bounding box hierarchy with one table per level, a fan-out of 16, and sites as leaves.

    A search joins its queries to each level in turn and prunes boxes that cannot contain a
    match. Sites are packed along a Z-order curve, so boxes on a level hold equal numbers of sites.

    Args:
        sites: Rows with a `site` struct containing `latitude` and `longitude`, and an optional `weight` column.
    """

    def __init__(self, sites: DataFrame):
        vector = unit_vector("site.latitude", "site.longitude")
        leaf_boxes = sites.selectExpr(
            "site",
            "weight" if "weight" in sites.columns else "1L AS weight",
            *[
                f"{value} AS {prefix}_{axis}"
                for axis, value in vector.items()
                for prefix in ("min", "max", "member")
            ],
        )
        level = number_rows(
            leaf_boxes, [z_order("site.latitude", "site.longitude"), "site"], "box"
        )
        self._levels = [level]
        while level.rows > FAN_OUT:
            level = measure(_build_parent_boxes(level.table))
            self._levels.insert(0, level)

    def shortlist(
        self,
        points: DataFrame,
        group_keys: Sequence[str],
        k: int = 1,
        give_up_beyond: int | None = None,
    ) -> DataFrame:
        """Return, per group of points, every `site` that could be among the `k` nearest to any of them.

        Args:
            group_keys: Columns to group the points by. More compact groups yield fewer candidates.
            give_up_beyond: Maximum candidates per group. Groups that exceed it are dropped, and the
                caller must search their points individually.
        """
        vector = unit_vector("latitude", "longitude")
        extents = {
            f"{agg}_{axis}": f"{agg}({value})"
            for axis, value in vector.items()
            for agg in ("min", "max")
        }
        # Search from each group's centre. `width` is at least twice the distance from there to any of its points.
        groups = summarize(points, group_keys, **extents).selectExpr(
            *group_keys,
            *[f"(min_{axis} + max_{axis}) / 2 AS {axis}" for axis in "xyz"],
            f"{_BOX_DIAGONAL} AS width",
        )

        # Each box has a representative site (`member`). The k-th nearest one bounds the k-th neighbour's distance.
        partition_by = f"PARTITION BY {', '.join(group_keys)}"
        upper_bound = f"min(to_member) OVER ({partition_by})"
        if k > 1:
            unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            upper_bound = f"nth_value(to_member, {k}) OVER ({partition_by} ORDER BY to_member {unbounded_frame})"
        may_contain_match = f"gap <= bound + width + {double_literal(_EPSILON)}"
        query_cols = [*groups.columns, "box"]
        frontier = _start_at_root(groups).selectExpr("*", "double('inf') AS bound")
        for level in self._levels:
            frontier = (
                _expand_child_boxes(frontier.select(*query_cols, "bound"), level)
                .selectExpr(
                    *query_cols,
                    "bound",
                    "site",
                    f"{_MEMBER_DISTANCE} AS to_member",
                    f"{_MIN_BOX_DISTANCE} AS gap",
                )
                .filter(may_contain_match)
                .selectExpr(
                    *query_cols, "site", "gap", f"least(bound, {upper_bound}) AS bound"
                )
                .filter(may_contain_match)
            )
            if give_up_beyond is not None:
                frontier = frontier.selectExpr(
                    "*", f"count(1) OVER ({partition_by}) AS boxes"
                )
                frontier = frontier.filter(f"boxes <= {give_up_beyond}")
        return frontier.select(*group_keys, "site")

    def within(self, points: DataFrame, radius_ft: float, bundle: bool) -> DataFrame:
        """Join each point to every `site` within `radius_ft`, along with the site's `weight`.

        Args:
            bundle: Collapse each box that is fully in range and no wider than the radius into
                one row with its minimum site and total weight.
        """
        chord = 2 * math.sin(feet_to_radians(radius_ft) / 2)
        can_collapse = f"greatest({_MAX_BOX_DISTANCE}, {_BOX_DIAGONAL}) <= {double_literal(chord - _EPSILON)}"
        queries = points.selectExpr(
            "*",
            *[f"{v} AS {a}" for a, v in unit_vector("latitude", "longitude").items()],
        )

        match_dfs = []
        frontier = _start_at_root(queries)
        for level in self._levels:
            frontier = _expand_child_boxes(
                frontier.select(*queries.columns, "box"), level
            )
            frontier = frontier.filter(
                f"{_MIN_BOX_DISTANCE} <= {double_literal(chord + _EPSILON)}"
            )
            if bundle and level is not self._levels[-1]:
                frontier = checkpoint(frontier)
                match_dfs.append(frontier.filter(can_collapse))
                frontier = frontier.filter(f"NOT {can_collapse}")
        match_dfs.append(
            frontier.filter(f"{SITE_DISTANCE} <= {double_literal(radius_ft)}")
        )
        return reduce(
            DataFrame.union,
            [df.select(*points.columns, "site", "weight") for df in match_dfs],
        )


def _build_parent_boxes(boxes: DataFrame) -> DataFrame:
    aggregates = {"site": "min(site)", "weight": "sum(weight)"}
    for axis in "xyz":
        aggregates[f"min_{axis}"] = f"min(min_{axis})"
        aggregates[f"max_{axis}"] = f"max(max_{axis})"
        aggregates[f"member_{axis}"] = f"min_by(member_{axis}, box)"
    return summarize(
        boxes, [f"box DIV {FAN_OUT} AS parent"], **aggregates
    ).withColumnRenamed("parent", "box")


def _start_at_root(queries: DataFrame) -> DataFrame:
    """Assign every query to the root box. Using `explode` prevents constant folding of the join key."""
    return queries.selectExpr("*", "explode(array(0L)) AS box")


def _expand_child_boxes(frontier: DataFrame, level: SizedTable) -> DataFrame:
    """Expand each row into one row per child of its `box`."""
    frontier = frontier.withColumnRenamed("box", "parent")
    children = SizedTable(
        level.table.selectExpr("*", f"box DIV {FAN_OUT} AS parent"),
        level.rows,
        level.size,
    )
    # Checkpoint before a shuffle join, which reads its input twice: first to detect skewed keys, then to join.
    return lookup_join(
        frontier if fits_broadcast(children) else checkpoint(frontier),
        children,
        ["parent"],
    )
