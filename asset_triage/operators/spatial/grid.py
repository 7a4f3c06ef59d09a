"""Global grid with approximately equal-area cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from asset_triage.functions.geo import feet_to_radians
from asset_triage.functions.sql import double_literal

# In degrees. Keeps band and column indices within 32 bits each, even for a radius of 0.
_MIN_CELL_SIZE = 1e-6


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands, each two radii high, with fewer columns per band toward the poles.

    A circle of the given radius intersects about four cells at any latitude. Columns wrap at the
    antimeridian.
    """

    radius_ft: float

    @property
    def _reach(self) -> float:
        """The radius in degrees, padded so that rounding never excludes a point on the boundary."""
        return math.degrees(feet_to_radians(self.radius_ft)) * (1 + 1e-9) + 1e-11

    @property
    def _side(self) -> str:
        return double_literal(max(2 * self._reach, _MIN_CELL_SIZE))

    def cell_of(self, latitude: str, longitude: str) -> str:
        """Return SQL for the key of the cell containing a point."""
        band = self._band(latitude)
        num_columns = self._columns_in(band)
        return self._key(band, self._column(longitude, num_columns), num_columns)

    def cover(self, df: DataFrame, latitude: str, longitude: str) -> DataFrame:
        """Explode each row into one row per `_cell` within the radius of its position."""
        radius_deg = double_literal(self._reach)
        south = self._band(f"greatest({latitude} - {radius_deg}, -90)")
        north = self._band(f"least({latitude} + {radius_deg}, 90)")
        half_width = f"""if(abs({latitude}) + {radius_deg} >= 90, 180,
            degrees(asin(least(sin(radians({radius_deg})) / cos(radians({latitude})), 1))))"""
        west = self._column(f"{longitude} - _half_width", "_columns")
        east = self._column(f"{longitude} + _half_width", "_columns")
        cell_key = self._key("_band", "_column", "_columns")
        return (
            df.selectExpr("*", f"explode(sequence({south}, {north})) AS _band")
            .selectExpr(
                "*",
                f"{self._columns_in('_band')} AS _columns",
                f"{half_width} AS _half_width",
            )
            .selectExpr(
                "*",
                f"explode(sequence({west}, least({east}, {west} + _columns - 1))) AS _column",
            )
            .selectExpr(
                "* EXCEPT (_band, _columns, _half_width, _column)",
                f"{cell_key} AS _cell",
            )
        )

    def _band(self, latitude: str) -> str:
        return f"floor(({latitude} + 90) / {self._side})"

    def _columns_in(self, band: str) -> str:
        # Approximate cos(latitude) with a parabola. Both sides of a join must compute the same
        # column count, and unlike `cos`, the parabola is bit-identical on every machine.
        scaled_latitude = f"({band} + 0.5D) * {self._side} / 90 - 1"
        return (
            f"greatest(floor(360 / {self._side} * (1 - pow({scaled_latitude}, 2))), 1)"
        )

    @staticmethod
    def _column(longitude: str, num_columns: str) -> str:
        return f"floor(({longitude} + 180) / 360 * {num_columns})"

    @staticmethod
    def _key(band: str, column: str, num_columns: str) -> str:
        return f"(shiftleft({band}, 32) + pmod({column}, {num_columns}))"
