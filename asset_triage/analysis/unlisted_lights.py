"""Detect lights missing from the registry using bright unmatched readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.analysis.coverage import IS_UNMATCHED
from asset_triage.analysis.reading_quality import try_repairs
from asset_triage.functions.clock import utc_date
from asset_triage.functions.geo import distance_ft, wrap_longitude
from asset_triage.functions.numbers import is_positive_finite
from asset_triage.functions.sql import double_literal
from asset_triage.operators.spatial.grid import Grid
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import summarize

# Readings are aggregated into grid cells about 20 ft wide, matching the error of a GPS fix.
_CELL_GRID = Grid(radius_ft=10.0)
# Sentinel values that devices report for a missing coordinate. Once these are excluded, no cell contains
# longitudes from both sides of the antimeridian, so a simple mean gives its position.
_IS_PLACEHOLDER = "latitude IN (-90, 0, 90) OR longitude IN (-180, 0, 180)"


def unregistered_light_locations(
    run: SurveyRun,
    smoothing_radius_ft: float = 45.0,
    spacing_ft: float = 80.0,
    min_positions: int = 4,
    min_lux: float = 2.0,
) -> DataFrame:
    """Return candidate light locations at local brightness peaks in the unmatched readings.

    A peak must be observed on at least two days. Peaks that match a registered light after a
    coordinate swap or sign flip are excluded as coordinate errors.

    Args:
        smoothing_radius_ft: Radius over which brightness and position are averaged.
        spacing_ft: If two peaks are within this distance, only the brighter one is kept.
        min_positions: Minimum number of distinct lit positions. A stuck device reports only one.
        min_lux: Minimum mean brightness. Filters out spillover from registered lights and
            outlier fixes on dark roads.

    Returns:
        Each candidate's `latitude`, `longitude` and `mean_lux_capped`, plus the `reading_count`,
        `position_count`, `first_seen_on` and `last_seen_on` of its lit readings.
    """
    cells = checkpoint(_aggregate_unmatched_cells(run))
    candidates = summarize(
        _with_neighbours(cells.filter("lit_positions > 0"), cells, smoothing_radius_ft),
        ["spot", "latitude", "longitude"],
        north="sum(other.lux * (other.latitude - latitude)) / sum(other.lux)",
        east=f"sum(other.lux * {wrap_longitude('other.longitude - longitude')}) / sum(other.lux)",
        mean_lux_capped="sum(other.lux) / sum(other.positions)",
        reading_count="sum(other.lit_readings)",
        position_count="sum(other.lit_positions)",
        first_seen_on="min(other.first_on)",
        last_seen_on="max(other.last_on)",
        # A pseudocount of two zero-lux positions keeps a few bright outliers from outranking a well-sampled peak.
        strength="round(sum(other.lux) / (sum(other.positions) + 2), 9)",
    )
    candidates = checkpoint(
        candidates.filter(
            f"position_count >= {min_positions} AND mean_lux_capped >= {double_literal(min_lux)}"
        ).filter("first_seen_on < last_seen_on")
    )

    non_maxima = _with_neighbours(candidates, candidates, spacing_ft).filter(
        "(other.strength, other.spot) > (strength, spot)"
    )
    coordinate_errors = try_repairs(
        candidates.select("spot", "latitude", "longitude"), run.matcher.index
    ).filter("reaches_light")
    return candidates.join(
        non_maxima.select("spot").union(coordinate_errors.select("spot")),
        "spot",
        "anti",
    ).selectExpr(
        "latitude + north AS latitude",
        f"{wrap_longitude('longitude + east')} AS longitude",
        "mean_lux_capped",
        "reading_count",
        "position_count",
        "first_seen_on",
        "last_seen_on",
    )


def _aggregate_unmatched_cells(run: SurveyRun) -> DataFrame:
    """Aggregate unmatched readings by grid cell (`spot`), weighting each distinct position equally in `lux`."""
    is_lit = f"low_performance = 0 AND {is_positive_finite('lux_mean_capped')}"
    lit_date = f"if({is_lit}, {utc_date('recorded_at')}, NULL)"
    positions = summarize(
        run.outcomes.filter(f"{IS_UNMATCHED} AND NOT ({_IS_PLACEHOLDER})"),
        ["latitude", "longitude"],
        lit_readings=f"count_if({is_lit})",
        mean_lux=f"avg(if({is_lit}, lux_mean_capped, 0))",
        first_on=f"min({lit_date})",
        last_on=f"max({lit_date})",
    )
    return summarize(
        positions,
        [f"{_CELL_GRID.cell_of('latitude', 'longitude')} AS spot"],
        latitude="avg(latitude)",
        longitude="avg(longitude)",
        positions="count(1)",
        lit_positions="count_if(mean_lux > 0)",
        lit_readings="sum(lit_readings)",
        lux="sum(mean_lux)",
        first_on="min(first_on)",
        last_on="max(last_on)",
    )


def _with_neighbours(
    centres: DataFrame, cells: DataFrame, radius_ft: float
) -> DataFrame:
    """Join each centre to every cell within `radius_ft`, returning the cell as the struct `other`.

    Cells do not overlap, so the radius bounds the join fan-out regardless of the number of readings.
    """
    grid = Grid(radius_ft)
    neighbours = cells.selectExpr(
        "struct(*) AS other", f"{grid.cell_of('latitude', 'longitude')} AS _cell"
    )
    distance = distance_ft("latitude", "longitude", "other.latitude", "other.longitude")
    return (
        grid.cover(centres, "latitude", "longitude")
        .join(neighbours, "_cell")
        .filter(f"{distance} <= {double_literal(radius_ft)}")
    )
