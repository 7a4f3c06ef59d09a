"""Nearest-neighbour joins. Distance ties are broken by the lowest `asset_index`."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from asset_triage.functions.geo import haversine_to_ft
from asset_triage.functions.sql import double_literal, identifier
from asset_triage.operators.spatial import cells
from asset_triage.operators.spatial.boxes import SITE_DISTANCE, BoundingBoxTree
from asset_triage.operators.spatial.cells import (
    POINT_COSINE,
    CellIndex,
    to_sites,
    site_haversine_sql,
)
from asset_triage.operators.spatial.grid import Grid
from asset_triage.operators.spatial.tiles import PairedCellIndex
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import evaluate_once, summarize
from asset_triage.scaling.joins import fits_broadcast, sample_keys
from asset_triage.scaling.ordering import top_n_per_group

# Minimum and maximum number of candidate distances to unroll in the query plan. The minimum is also
# roughly the most that fit in a whole-stage codegen method that the JVM will still JIT-compile.
_UNROLL_SIZES = (6, 16)

# In unbounded joins, all points in a cell of this grid share one search.
_SHARED_SEARCH_GRID = Grid(radius_ft=150.0)

_POSITION_COLUMNS = ["latitude", "longitude"]


@dataclass(frozen=True)
class _NeighbourColumns:
    """Output columns for one neighbour rank (nearest or second-nearest asset)."""

    site_fields: Mapping[str, str]
    distance: str

    def columns(self, site: str, distance_ft: str) -> dict[str, str]:
        """Map each output column to its SQL expression, given expressions for the site and its distance."""
        return {name: f"{site}.{field}" for name, field in self.site_fields.items()} | {
            self.distance: distance_ft
        }


class AssetIndex:
    """A reusable spatial index of assets for nearest-neighbour joins within a radius.

    Args:
        carry: Asset columns to add to each matched point, besides `asset_index`.
        rivals: Also return the second-nearest asset in range, as `rival_index` and `rival_distance_ft`.
    """

    def __init__(
        self,
        assets: DataFrame,
        radius_ft: float,
        carry: Sequence[str] = (),
        rivals: bool = False,
    ):
        self._radius = double_literal(radius_ft)
        self._places = [
            _NeighbourColumns(
                {name: name for name in ("asset_index", *carry)}, "matched_distance_ft"
            )
        ]
        if rivals:
            self._places.append(
                _NeighbourColumns({"rival_index": "asset_index"}, "rival_distance_ft")
            )
        self._sites = _prune_colocated_assets(assets, carry, len(self._places))
        self.cells = CellIndex.covering(self._sites, radius_ft)

    @cached_property
    def _boxes(self) -> BoundingBoxTree:
        return BoundingBoxTree(self.cells.near_crowds(self._sites))

    def nearest(
        self,
        points: DataFrame,
        keep_unmatched: bool = False,
        sample: DataFrame | None = None,
        positions: DataFrame | None = None,
    ) -> DataFrame:
        """Join each point to its nearest asset in range, adding `asset_index` and `matched_distance_ft`.

        Args:
            keep_unmatched: Keep points with no asset in range, with nulls in the new columns.
            sample: A sample of the points; see `lookup_join`.
            positions: The coordinates of all points (or a superset), if the caller has a cheaper
                source for them. Only read if a cell is crowded.
        """
        how = "left" if keep_unmatched else "inner"
        matched = _join_k_nearest(
            points,
            self.cells,
            lambda: self._boxes,
            self._places,
            how,
            sample,
            positions,
        )
        if not keep_unmatched:
            matched = matched.filter(f"matched_distance_ft <= {self._radius}")
        return _nullify_beyond_radius(
            matched, points.columns, self._places, self._radius
        )


def join_nearest_within(
    points: DataFrame, assets: DataFrame, radius_ft: float, carry: Sequence[str] = ()
) -> DataFrame:
    """Join each point to its nearest asset within `radius_ft`, dropping unmatched points."""
    return AssetIndex(assets, radius_ft, carry).nearest(points)


def join_nearest_in_both(
    points: DataFrame,
    first: DataFrame,
    second: DataFrame,
    radius_ft: float,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Left join each point to its nearest asset within `radius_ft` in each of two asset sets.

    The match from `first` is `first_index`; the match from `second` is `asset_index` with `matched_distance_ft`.
    Both searches share one shuffle of the full point rows. Only points in crowded cells are searched twice.

    Args:
        sample: A sample of the points; see `lookup_join`.
    """
    cell_index = PairedCellIndex(first, second, radius_ft)
    neighbours = [
        _NeighbourColumns({"asset_index": "asset_index"}, "matched_distance_ft")
    ]

    def alias_first_match(matched: DataFrame, *extra_exprs: str) -> DataFrame:
        return matched.selectExpr(
            *map(identifier, points.columns), "asset_index AS first_index", *extra_exprs
        )

    def select_nearest(df: DataFrame) -> DataFrame:
        haversines_sql = _candidate_haversines_sql(
            cell_index.longest, cell_index.mean_length
        )
        with_haversines = df.selectExpr("*", POINT_COSINE).selectExpr(
            "*", f"{haversines_sql} AS _apart"
        )
        point_cols = df.drop("_candidates").columns
        return _nullify_beyond_radius(
            _select_nearest_candidates(with_haversines, neighbours),
            point_cols,
            neighbours,
            double_literal(radius_ft),
        )

    matched = select_nearest(
        alias_first_match(
            select_nearest(cell_index.probe(points, sample)),
            "_other_candidates AS _candidates",
        )
    )
    if not cell_index.has_crowded_cells:
        return matched
    crowded_points = checkpoint(cell_index.crowded_points(points, sample))
    first_lookup, second_lookup = (
        AssetIndex(assets, radius_ft) for assets in cell_index.near_crowds()
    )
    first_matches = alias_first_match(
        first_lookup.nearest(crowded_points, keep_unmatched=True)
    )
    return matched.unionByName(
        second_lookup.nearest(
            first_matches,
            keep_unmatched=True,
            positions=crowded_points.select(*_POSITION_COLUMNS),
        )
    )


def join_nearest_unbounded(
    points: DataFrame, assets: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join each point to its nearest asset with no distance limit, adding `distance_ft`.

    The tree search runs once per occupied cell rather than once per point. Each point then
    selects its nearest asset from the cell's candidates.
    """
    points = checkpoint(points)
    tree = BoundingBoxTree(_prune_colocated_assets(assets, carry, places=1))
    keyed_points = points.selectExpr(
        "latitude",
        "longitude",
        f"{_SHARED_SEARCH_GRID.cell_of('latitude', 'longitude')} AS _cell",
    )
    candidate_lists = summarize(
        tree.shortlist(keyed_points, ["_cell"], give_up_beyond=cells.CELL_CAPACITY),
        ["_cell"],
        sites="sort_array(collect_list(site))",
    )
    occupied_cells = (
        keyed_points.select("_cell").distinct().join(candidate_lists, "_cell", "left")
    )
    cell_index = CellIndex(
        _SHARED_SEARCH_GRID,
        occupied_cells.selectExpr("_cell", "coalesce(sites, array()) AS _candidates"),
    )
    neighbour = _NeighbourColumns(
        {name: name for name in ("asset_index", *carry)}, "distance_ft"
    )
    return _join_k_nearest(points, cell_index, lambda: tree, [neighbour])


def _prune_colocated_assets(
    assets: DataFrame, carry: Sequence[str], places: int
) -> DataFrame:
    """Return sites for the `places` lowest-indexed assets at each location; the rest can never be selected."""
    return to_sites(
        top_n_per_group(
            assets, ["asset_latitude", "asset_longitude"], ["asset_index"], places
        ),
        carry,
    )


def _join_k_nearest(
    points: DataFrame,
    cell_index: CellIndex,
    get_tree: Callable[[], BoundingBoxTree],
    places: Sequence[_NeighbourColumns],
    how: str = "inner",
    sample: DataFrame | None = None,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Add the output columns for each neighbour rank in `places`, in one pass over the points.

    Crowded cells are searched first, once per distinct position in them. `get_tree` is called
    only if there is such a position.
    """
    fallback_index = None
    if cell_index.has_crowded_cells:
        positions = positions or points.select(*_POSITION_COLUMNS)
        sample = sample or sample_keys(positions)
        if not fits_broadcast(cell_index.crowded_cells):
            # Several shuffle joins read the sample. Checkpoint it so that each does not rescan the points.
            sample = checkpoint(sample)
        crowded_positions = measure(
            cell_index.crowded_points(positions, sample).distinct()
        )
        if crowded_positions.rows:
            fallback_index = cell_index.for_positions(
                _search_box_tree(crowded_positions.table, get_tree(), len(places))
            )

    max_length = max(
        cell_index.longest, fallback_index.longest if fallback_index else 0
    )
    joined = cell_index.probe(points, how, sample, fallback_index)
    return _select_nearest_candidates(
        joined.selectExpr(
            "*",
            f"{_candidate_haversines_sql(max_length, cell_index.mean_length)} AS _apart",
        ),
        places,
    )


def _candidate_haversines_sql(max_length: int, mean_length: float) -> str:
    """Return SQL for an array of haversines from a point to its `_candidates`, possibly padded with nulls.

    Spark interprets `transform`, at three times the cost of generated code, so the loop is
    unrolled for all but the rare long candidate lists.
    """
    min_unroll, max_unroll = _UNROLL_SIZES

    def unroll(length: int) -> str:
        return f"array({', '.join(site_haversine_sql(f'get(_candidates, {i})') for i in range(length))})"

    if max_length <= min_unroll:
        return unroll(max(max_length, 1))
    unroll_size = max(min_unroll, min(round(2.5 * mean_length), max_unroll))
    transform_sql = f"transform(_candidates, site -> {site_haversine_sql('site')})"
    return f"if(array_size(_candidates) > {unroll_size}, {transform_sql}, {unroll(unroll_size)})"


def _select_nearest_candidates(
    df: DataFrame, places: Sequence[_NeighbourColumns]
) -> DataFrame:
    # Candidates are sorted by `asset_index`, so taking the first minimum breaks ties by lowest index.
    argmin = "int(array_position(_apart, array_min(_apart)))"
    nearest_exprs = f"get(_candidates, {argmin} - 1)", haversine_to_ft(
        "array_min(_apart)"
    )
    remaining = f"concat(slice(_apart, 1, {argmin} - 1), array(NULL), slice(_apart, {argmin} + 1, array_size(_apart)))"
    for neighbour in places[:-1]:
        df = evaluate_once(df, **neighbour.columns(*nearest_exprs), _apart=remaining)
    return evaluate_once(df, **places[-1].columns(*nearest_exprs)).drop(
        "_candidates", "_cosine", "_apart"
    )


def _nullify_beyond_radius(
    matched: DataFrame,
    point_cols: Sequence[str],
    places: Sequence[_NeighbourColumns],
    radius: str,
) -> DataFrame:
    """Select `point_cols` and each neighbour's columns, setting the latter to null beyond `radius`."""
    neighbour_exprs = [
        f"if({neighbour.distance} <= {radius}, {name}, NULL) AS {name}"
        for neighbour in places
        for name in (*neighbour.site_fields, neighbour.distance)
    ]
    return matched.selectExpr(*map(identifier, point_cols), *neighbour_exprs)


def _search_box_tree(
    positions: DataFrame, tree: BoundingBoxTree, places: int
) -> DataFrame:
    """Return the nearest sites for each position, up to `places` rows per position."""
    candidates = tree.shortlist(positions, _POSITION_COLUMNS, places).selectExpr(
        "*", f"{SITE_DISTANCE} AS feet"
    )
    return top_n_per_group(
        candidates, _POSITION_COLUMNS, ["feet", "site.asset_index"], places
    )
