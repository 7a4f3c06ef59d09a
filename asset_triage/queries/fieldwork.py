"""Queries for maintenance planners and field crews."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from asset_triage.analysis import history, planning, tracks
from asset_triage.operators.scoring import rank_flagged
from asset_triage.queries.inputs import load_run

SECOND_SURVEY_START = datetime(2025, 4, 1, tzinfo=UTC)


def roadway_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the roadways by their flagged lights."""
    run = load_run(spark, data_dir)
    return planning.roadway_priorities(run.registry, run.scored)


def fixture_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flag rates by fixture, to guide lamp replacement."""
    return planning.fixture_rollup(load_run(spark, data_dir).scored)


def top_assets_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 worst flagged lights in each map area."""
    return planning.top_assets_per_area(rank_flagged(load_run(spark, data_dir).scored))


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flagged lights by web map tile."""
    return planning.map_tile_counts(rank_flagged(load_run(spark, data_dir).scored))


def nearest_working_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest working light to each flagged light, to show which faults leave an area unlit."""
    return planning.nearest_working_light(load_run(spark, data_dir).ranked)


def flagged_work_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring flagged lights into work zones, one per crew visit."""
    return planning.flagged_work_zones(rank_flagged(load_run(spark, data_dir).scored))


def flagged_asset_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest low readings for each flagged light."""
    return planning.flagged_asset_evidence(load_run(spark, data_dir))


def field_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample stratified by source and tier, to verify the ranking on site."""
    return planning.field_check_sample(load_run(spark, data_dir).ranked)


def monthly_asset_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each light's low share by month."""
    return history.monthly_asset_trend(load_run(spark, data_dir))


def tier_transitions(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_SURVEY_START
) -> DataFrame:
    """Count the lights whose tier worsened, improved or stayed the same between two survey periods."""
    return history.tier_transitions(load_run(spark, data_dir), split_at)


def ongoing_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lights that were dark on each of their latest survey days, with the start of each outage."""
    return history.ongoing_outages(load_run(spark, data_dir))


def outage_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outage durations per inventory, accounting for ongoing (right-censored) outages."""
    return history.outage_duration_curve(load_run(spark, data_dir))


def dark_road_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous road segments that a drive measured as dark, whether or not a light is listed there."""
    return tracks.dark_road_stretches(load_run(spark, data_dir))


def drive_by_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the separate drive-by passes that contribute to each light's score."""
    return history.drive_by_passes(load_run(spark, data_dir))
