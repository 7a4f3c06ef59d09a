"""Cell index over two asset sets, co-partitioned with the points it is joined to."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame

from asset_triage.functions.sql import double_literal, identifier
from asset_triage.operators.spatial import cells
from asset_triage.operators.spatial.grid import Grid
from asset_triage.scaling.bundles import repartition_packed
from asset_triage.scaling.checkpoints import SizedTable, checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import (
    lookup_join,
    salt_join_sides,
    get_shuffle_partitions,
)

# Scale the partition count with the number of asset locations, so that each task's candidate lists
# fit in memory and its points need no sorting.
SPOTS_PER_TASK = 50_000

# A tile is a block of cells, 16 bands by 16 columns. Each tile goes to one task unless it is skewed.
_TILE = f"_cell & ~{15 << 32 | 15}L AS _tile"

_ASSET_COORDINATES = ("asset_latitude", "asset_longitude")
_COORDINATES = ("latitude", "longitude")
# Fixed-point scale used by GPS receivers. Higher-precision coordinates are also preserved, but take more bytes.
_STEPS_PER_DEGREE = double_literal(1e7)


class PairedCellIndex:
    """A spatial index of the candidates from two asset sets for each grid cell.

    Locations present in both sets are shuffled once, and the candidate lists are never shuffled, persisted
    or broadcast. The query plan is the same at every input size, so its cost scales linearly.
    """

    def __init__(self, first: DataFrame, second: DataFrame, radius_ft: float):
        self._grid = Grid(radius_ft)
        all_assets = first.selectExpr(
            *_ASSET_COORDINATES, "asset_index AS _first", "NULL AS _second"
        ).union(
            second.selectExpr(
                *_ASSET_COORDINATES, "NULL AS _first", "asset_index AS _second"
            )
        )
        # Deduplicate co-located assets within each set, since only the lowest index can be selected.
        locations = measure(
            summarize(
                all_assets,
                _ASSET_COORDINATES,
                _first="min(_first)",
                _second="min(_second)",
            )
        )
        self._least_tasks = math.ceil(locations.rows / SPOTS_PER_TASK)
        self._entries = self._grid.cover(locations.table, *_ASSET_COORDINATES)
        site_counts = summarize(
            self._entries, ["_cell"], sites="greatest(count(_first), count(_second))"
        )
        self._lengths = site_counts.selectExpr(
            "*", f"sites > {cells.CELL_CAPACITY} AS _crowded"
        )
        self.longest, self.mean_length, self.has_crowded_cells = (
            self._lengths.selectExpr(
                "coalesce(max(sites) FILTER (WHERE NOT _crowded), 0)",
                "coalesce(avg(sites) FILTER (WHERE NOT _crowded), 0)",
                "count_if(_crowded) > 0",
            ).first()
        )

    def probe(self, points: DataFrame, sample: DataFrame | None = None) -> DataFrame:
        """Join points to `_candidates` (first set) and `_other_candidates` (second set), excluding `crowded_points`.

        Args:
            sample: A sample of the points; see `lookup_join`.
        """
        num_partitions = max(
            get_shuffle_partitions(points.sparkSession), self._least_tasks
        )
        sample = self._placed(sample)
        salted_points, salted_entries = salt_join_sides(
            self._outside_crowds(self._placed(points), sample).selectExpr("*", _TILE),
            self._outside_crowds(self._entries).selectExpr("*", _TILE),
            ["_tile"],
            num_partitions,
            sample and sample.selectExpr(_TILE),
        )
        candidate_lists = summarize(
            salted_entries.repartitionById(num_partitions, "_salt"),
            ["_cell", "_salt"],
            _candidates=_cell_sites_sql("_first"),
            _other_candidates=_cell_sites_sql("_second"),
        )
        keyed_points = self._placed(
            _shuffle_points(salted_points.drop("_cell", "_tile"), num_partitions)
        )
        return keyed_points.join(
            candidate_lists.hint("shuffle_hash"), ["_cell", "_salt"], "left"
        ).drop("_cell", "_salt")

    def crowded_points(
        self, points: DataFrame, sample: DataFrame | None = None
    ) -> DataFrame:
        """Return the points in cells that exceed `CELL_CAPACITY` for either asset set."""
        joined = lookup_join(
            self._placed(points),
            self._crowded_cells,
            ["_cell"],
            sample=self._placed(sample),
        )
        return joined.drop("_cell", "_crowded")

    def near_crowds(self) -> list[DataFrame]:
        """Return, for each set, the assets that could be the nearest in-range match for a point in a crowded cell."""
        locations = checkpoint(
            lookup_join(self._entries, self._crowded_cells, ["_cell"])
            .drop("_cell")
            .distinct()
        )
        return [
            locations.filter(f"{index_col} IS NOT NULL").selectExpr(
                f"{index_col} AS asset_index", *_ASSET_COORDINATES
            )
            for index_col in ("_first", "_second")
        ]

    @cached_property
    def _crowded_cells(self) -> SizedTable:
        return measure(self._lengths.filter("_crowded").drop("sites"))

    def _outside_crowds(
        self, df: DataFrame, sample: DataFrame | None = None
    ) -> DataFrame:
        if not self.has_crowded_cells:
            return df
        flagged = lookup_join(df, self._crowded_cells, ["_cell"], "left", sample)
        return flagged.filter("_crowded IS NULL").drop("_crowded")

    def _placed(self, points: DataFrame | None) -> DataFrame | None:
        return points and points.selectExpr(
            "*", f"{self._grid.cell_of(*_COORDINATES)} AS _cell"
        )


def _cell_sites_sql(index_col: str) -> str:
    """Return SQL that collects a cell's sites with a non-null `index_col` into a sorted array."""
    return f"sort_array(collect_list({cells.site_struct_sql(index_col)}) FILTER (WHERE {index_col} IS NOT NULL))"


def _shuffle_points(points: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle each point to the partition given by `_salt`, preserving its values.

    Doubles compress poorly, so each coordinate is encoded as the high 16 bits of its fixed-point value
    (shared by nearby points), the low 16 bits, and a residual (usually zero). The encoding is lossless
    because subtracting such close doubles is exact.
    """
    other_cols = [
        identifier(name) for name in points.columns if name not in _COORDINATES
    ]
    encode_exprs, decode_exprs = [], []
    for name in _COORDINATES:
        fixed_point = f"int(rint({name} * {_STEPS_PER_DEGREE}))"
        encode_exprs += [
            f"smallint(shiftright({fixed_point}, 16)) AS _upper_{name}",
            f"smallint(({fixed_point} & 65535) - 32768) AS _lower_{name}",
            f"{name} - {fixed_point} / {_STEPS_PER_DEGREE} AS _rest_{name}",
        ]
        decoded_fixed_point = f"(_upper_{name} * 65536 + _lower_{name} + 32768)"
        decode_exprs.append(
            f"{decoded_fixed_point} / {_STEPS_PER_DEGREE} + _rest_{name} AS {name}"
        )
    shared_cols = [f"_upper_{name}" for name in _COORDINATES]
    shuffled = repartition_packed(
        points.selectExpr(*other_cols, *encode_exprs),
        num_partitions,
        "_salt",
        shared_cols,
    )
    return shuffled.selectExpr(*other_cols, *decode_exprs)
