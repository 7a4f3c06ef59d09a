"""Coarse spatial prefilter that excludes positions far from any asset without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.functions.geo import is_valid_coordinate
from asset_triage.operators.spatial.grid import Grid

# Cells are at least twice this wide, which caps the global grid at about 22,000 cells.
_MIN_RADIUS_FT = 250_000.0


class RegionFilter:
    """A filter on the coarse grid cells that may contain a position within `radius_ft` of an asset."""

    def __init__(self, assets: DataFrame, radius_ft: float):
        self._grid = Grid(max(radius_ft, _MIN_RADIUS_FT))
        cells = (
            self._grid.cover(assets, "asset_latitude", "asset_longitude")
            .select("_cell")
            .distinct()
        )
        self._cells = sorted(cell for (cell,) in cells.collect())

    def hold(self, latitude: str, longitude: str) -> str:
        """Return a SQL predicate that is true for every position with an asset in range and false for most others."""
        if not self._cells:
            return "false"
        cell_literals = ", ".join(f"{cell}L" for cell in self._cells)
        return f"if({is_valid_coordinate(latitude, longitude)}, {self._grid.cell_of(latitude, longitude)} IN ({cell_literals}), false)"
