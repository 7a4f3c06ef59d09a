"""Survey coverage analysis: under-surveyed assets and unmatched readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.operators.cleaning import clean_readings
from asset_triage.operators.registry import ASSET_KEY, POSITION_COLUMNS
from asset_triage.operators.spatial.nearest import join_nearest_unbounded
from asset_triage.operators.spatial.neighbours import count_in_range
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import summarize

IS_UNMATCHED = "eligible AND asset_index IS NULL"


def survey_coverage_gaps(run: SurveyRun) -> DataFrame:
    """Return assets with too few matches, classified as `unvisited`, `shadowed` (by a nearer asset) or `thin`."""
    min_observations = run.settings.min_observations
    match_stats = summarize(
        run.matches,
        ["asset_index"],
        observation_count="count(1)",
        last_recorded_at="max(recorded_at)",
    )
    gaps = checkpoint(
        run.registry.select("asset_index", *ASSET_KEY, *POSITION_COLUMNS)
        .join(match_stats, "asset_index", "left")
        .fillna(0, "observation_count")
        .filter(f"observation_count < {min_observations}")
    )
    in_range_counts = count_in_range(
        gaps, clean_readings(run.raw), run.settings.max_distance_ft
    )
    return gaps.join(in_range_counts, "asset_index", "left").selectExpr(
        *ASSET_KEY,
        *POSITION_COLUMNS,
        "observation_count",
        f"{min_observations} - observation_count AS readings_needed",
        "coalesce(points_in_range, 0) AS readings_in_range",
        """CASE WHEN points_in_range IS NULL THEN 'unvisited'
                WHEN observation_count = 0 THEN 'shadowed'
                ELSE 'thin' END AS gap_kind""",
        "last_recorded_at",
    )


def unmatched_reading_cells(run: SurveyRun, cells_per_degree: int = 1000) -> DataFrame:
    """Return grid cells with unmatched readings. Lit cells suggest assets missing from the inventories."""
    return summarize(
        run.outcomes.filter("eligible"),
        [
            f"int(floor(latitude * {cells_per_degree})) AS cell_lat",
            f"int(floor(longitude * {cells_per_degree})) AS cell_lon",
        ],
        eligible_count="count(1)",
        unmatched_count=f"count_if({IS_UNMATCHED})",
        lit_count=f"count_if({IS_UNMATCHED} AND low_performance = 0)",
        mean_lux_capped=f"avg(if({IS_UNMATCHED}, lux_mean_capped, NULL))",
    ).filter("unmatched_count > 0")


def nearest_asset_any_distance(run: SurveyRun) -> DataFrame:
    """Join each unmatched reading to its nearest asset, with no distance limit."""
    reading_columns = ["reading_id", "latitude", "longitude"]
    unmatched = run.outcomes.filter(IS_UNMATCHED).select(*reading_columns)
    return join_nearest_unbounded(unmatched, run.registry, ASSET_KEY).select(
        *reading_columns, *ASSET_KEY, "distance_ft"
    )
