"""Match raw survey rows to the assets in a registry."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, Row

from asset_triage.operators.cleaning import (
    clean_readings,
    mark_eligible,
    parse_fields,
    filter_valid_coordinates,
)
from asset_triage.operators.registry import ASSET_KEY, POSITION_COLUMNS
from asset_triage.operators.spatial.grid import Grid
from asset_triage.operators.spatial.nearest import AssetIndex, join_nearest_in_both
from asset_triage.scaling.checkpoints import measure, working_copy
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import sample_keys, lookup_join
from asset_triage.settings import DEFAULT_SETTINGS

_COORDINATES = ("latitude", "longitude")


class Matcher:
    """Cleans raw rows and matches each to the nearest asset within `max_distance_ft`.

    The registry is indexed once at construction, and the index is reused for every load or batch.

    Args:
        carry: Registry columns to add to each match, besides `asset_index`. Jobs that aggregate
            leave this empty and join the registry afterwards.
        rivals: Whether to also return the second-nearest asset in range.
    """

    def __init__(
        self,
        registry: DataFrame,
        max_distance_ft: float = DEFAULT_SETTINGS.max_distance_ft,
        carry: Sequence[str] = (),
        rivals: bool = False,
    ):
        self.registry = registry
        self.max_distance_ft = max_distance_ft
        self.index = AssetIndex(registry, max_distance_ft, carry, rivals)
        self._grid = Grid(max_distance_ft)

    @property
    def basis(self) -> str:
        """A fingerprint of the registry and match radius. Aggregates with different fingerprints must not be merged."""
        return f"{self._census.lights} lights, checksum {self._census.checksum}, {float(self.max_distance_ft)} ft"

    @property
    def last_index(self) -> int:
        """The maximum `asset_index` that a match can have."""
        return self._census.last_index or 0

    @cached_property
    def _census(self) -> Row:
        checksum_expr = (
            f"bit_xor(xxhash64(asset_index, {', '.join(ASSET_KEY + POSITION_COLUMNS)}))"
        )
        return summarize(
            self.registry,
            [],
            lights="count(1)",
            last_index="max(asset_index)",
            checksum=checksum_expr,
        ).first()

    def matches(self, raw: DataFrame) -> DataFrame:
        """Return eligible readings that have an asset in range, with `asset_index` and `matched_distance_ft`."""
        return self._match(raw, clean_readings, keep_unmatched=False)

    def outcomes(self, raw: DataFrame) -> DataFrame:
        """Return every raw row with `eligible` and the match columns, which are null for unmatched rows."""
        return self._match(raw, mark_eligible, keep_unmatched=True)

    def computed_once(self, raw: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager that avoids recomputing expensive input, such as CSV scans, during matching.

        Salting and dense cells each need an extra pass over the positions. Only in those cases is `raw`
        materialized to a temporary copy, which is deleted on exit.
        """
        single_pass = (
            self.index.cells.is_broadcast and not self.index.cells.has_crowded_cells
        )
        return nullcontext(raw) if single_pass else working_copy(raw, "survey-rows")

    def position_sample(self, raw: DataFrame) -> DataFrame | None:
        """Sample the two coordinate columns to detect skewed cells. Return None for a broadcast join."""
        if self.index.cells.is_broadcast:
            return None
        return _sample_positions(raw)

    def rows_near(self, raw: DataFrame, assets: DataFrame) -> DataFrame:
        """Return the raw rows in the grid cells around `assets`, a superset of the rows within match range."""
        cells_df = (
            self._grid.cover(assets.select(*POSITION_COLUMNS), *POSITION_COLUMNS)
            .select("_cell")
            .distinct()
        )
        parsed_columns = [f"_{name}" for name in _COORDINATES]
        valid_df = filter_valid_coordinates(
            parse_fields(raw, _COORDINATES, "_"), *parsed_columns
        )
        keyed_df = valid_df.selectExpr(
            "*", f"{self._grid.cell_of(*parsed_columns)} AS _cell"
        )
        return lookup_join(keyed_df, measure(cells_df), ["_cell"]).drop(
            "_cell", *parsed_columns
        )

    def _match(
        self,
        raw: DataFrame,
        clean_fn: Callable[[DataFrame], DataFrame],
        keep_unmatched: bool,
    ) -> DataFrame:
        points_df = clean_fn(raw)
        positions_df = (
            _select_valid_positions(raw) if self.index.cells.has_crowded_cells else None
        )
        return self.index.nearest(
            points_df, keep_unmatched, self.position_sample(raw), positions_df
        )


def match_to_both_registries(
    raw: DataFrame,
    first_registry: DataFrame,
    second_registry: DataFrame,
    max_distance_ft: float,
    fields: Sequence[str],
) -> DataFrame:
    """Match eligible readings to two registries, returning coordinates, `fields` and the `join_nearest_in_both` columns."""
    points_df = clean_readings(raw).select(*_COORDINATES, *fields)
    return join_nearest_in_both(
        points_df,
        first_registry,
        second_registry,
        max_distance_ft,
        _sample_positions(raw),
    )


def _sample_positions(raw: DataFrame) -> DataFrame:
    return _select_valid_positions(sample_keys(raw.select(*_COORDINATES)))


def _select_valid_positions(raw: DataFrame) -> DataFrame:
    """Return the valid positions in `raw`, reading only the coordinate columns."""
    return filter_valid_coordinates(
        parse_fields(raw.select(*_COORDINATES), _COORDINATES)
    )
