"""Spatial index of candidate assets per grid cell."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from asset_triage.functions.geo import haversine
from asset_triage.operators.spatial.grid import Grid
from asset_triage.scaling.checkpoints import SizedTable, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import fits_broadcast, lookup_join
from asset_triage.scaling.ordering import top_n_per_group

# Maximum candidates per cell. A cell that exceeds it is marked as crowded, and the
# caller falls back to `BoundingBoxTree` to match the points in it.
CELL_CAPACITY = 256
# Precomputed point column required by `site_haversine_sql`.
POINT_COSINE = "cos(radians(latitude)) AS _cosine"

_IS_CROWDED = "array_size(_candidates) <=> 0"
# Synthetic cell key for a single position. It is negative, so it cannot collide with a grid key. Hash
# collisions between positions only merge their candidate lists and do not affect the result.
_OWN_CELL = "xxhash64(latitude, longitude) | shiftleft(1L, 63)"


def to_sites(assets: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert each asset to a `site` struct that sorts by `asset_index` and includes the `carry` columns."""
    return assets.selectExpr(f"{site_struct_sql('asset_index', carry)} AS site")


def site_struct_sql(index_col: str, carry: Sequence[str] = ()) -> str:
    """Return SQL for the struct used by `to_sites`, taking `asset_index` from `index_col`."""
    fields = [
        f"{index_col} AS asset_index",
        "asset_latitude AS latitude",
        "asset_longitude AS longitude",
        "cos(radians(asset_latitude)) AS cosine",
        *carry,
    ]
    return f"struct({', '.join(fields)})"


def site_haversine_sql(site: str) -> str:
    """Return SQL for the haversine between a site and a point returned by `CellIndex.probe`."""
    return haversine(
        "latitude",
        "longitude",
        f"{site}.latitude",
        f"{site}.longitude",
        f"_cosine * {site}.cosine",
    )


class CellIndex:
    """A lookup table from `_cell` to `_candidates`, an array of sites that is empty for crowded cells.

    The join yields one row per point, so the best candidate can be selected within that row
    without shuffling the points again.
    """

    def __init__(self, grid: Grid, candidate_lists: DataFrame):
        self._grid = grid
        self._lists = measure(
            candidate_lists,
            crowded=f"count_if({_IS_CROWDED})",
            longest="coalesce(max(array_size(_candidates)), 0)",
            mean_length="coalesce(avg(array_size(_candidates)), 0)",
        )
        self.longest: int = self._lists.metrics["longest"]
        self.mean_length: float = self._lists.metrics["mean_length"]
        self.has_crowded_cells: bool = self._lists.metrics["crowded"] > 0

    @classmethod
    def covering(cls, sites: DataFrame, radius_ft: float) -> CellIndex:
        """Build an index that assigns each site to every cell within `radius_ft` of it."""
        grid = Grid(radius_ft)
        entries = grid.cover(sites, "site.latitude", "site.longitude")
        # Keeping one entry over capacity is enough to detect a crowded cell.
        entries = top_n_per_group(
            entries, ["_cell"], ["site.asset_index"], CELL_CAPACITY + 1
        )
        candidates_sql = (
            f"if(count(1) > {CELL_CAPACITY}, array(), sort_array(collect_list(site)))"
        )
        return cls(grid, summarize(entries, ["_cell"], _candidates=candidates_sql))

    def for_positions(self, candidates: DataFrame) -> CellIndex:
        """Build a fallback index for crowded cells from a few candidate `site` rows per position."""
        lookup = summarize(
            candidates,
            [f"{_OWN_CELL} AS _cell"],
            _candidates="sort_array(collect_set(site))",
        )
        return CellIndex(self._grid, lookup)

    @property
    def is_broadcast(self) -> bool:
        """Whether the index is small enough to broadcast, which avoids shuffling the points."""
        return fits_broadcast(self._lists)

    @cached_property
    def crowded_cells(self) -> SizedTable:
        """The `_cell` keys of all crowded cells."""
        return measure(self._lists.table.filter(_IS_CROWDED).select("_cell"))

    def probe(
        self,
        points: DataFrame,
        how: str = "inner",
        sample: DataFrame | None = None,
        fallback_index: CellIndex | None = None,
    ) -> DataFrame:
        """Join each point to the `_candidates` of its cell.

        Args:
            fallback_index: Index built by `for_positions`. If omitted, points in crowded cells are dropped.
        """
        lookup = self._lists
        keyed_points = self._placed(points)
        sample = self._placed(sample)
        if fallback_index:
            fallback = fallback_index._lists
            lookup = SizedTable(
                lookup.table.union(fallback.table),
                lookup.rows + fallback.rows,
                lookup.size + fallback.size,
            )
            keyed_points = self._split_crowds(keyed_points, sample)
            sample = sample and self._split_crowds(sample, sample)
        joined = lookup_join(keyed_points, lookup, ["_cell"], how, sample)
        joined = joined.selectExpr("* EXCEPT (_cell)", POINT_COSINE)
        return joined.filter(f"NOT {_IS_CROWDED}") if self.has_crowded_cells else joined

    def crowded_points(
        self, points: DataFrame, sample: DataFrame | None = None
    ) -> DataFrame:
        """Return the points that fall in crowded cells."""
        joined = lookup_join(
            self._placed(points),
            self.crowded_cells,
            ["_cell"],
            sample=self._placed(sample),
        )
        return joined.drop("_cell")

    def near_crowds(self, sites: DataFrame) -> DataFrame:
        """Filter the sites passed to `covering` to those that may be in range of a point in a crowded cell."""
        entries = self._grid.cover(sites, "site.latitude", "site.longitude")
        return (
            lookup_join(entries, self.crowded_cells, ["_cell"])
            .select("site")
            .distinct()
        )

    def _placed(self, points: DataFrame | None) -> DataFrame | None:
        return points and points.selectExpr(
            "*", f"{self._grid.cell_of('latitude', 'longitude')} AS _cell"
        )

    def _split_crowds(
        self, keyed_points: DataFrame, sample: DataFrame | None
    ) -> DataFrame:
        """Replace `_cell` with a per-position key for points in crowded cells."""
        flags = replace(
            self.crowded_cells,
            table=self.crowded_cells.table.selectExpr("_cell", "true AS _crowded"),
        )
        flagged = lookup_join(keyed_points, flags, ["_cell"], "left", sample)
        return flagged.selectExpr(
            "* EXCEPT (_cell, _crowded)", f"if(_crowded, {_OWN_CELL}, _cell) AS _cell"
        )
