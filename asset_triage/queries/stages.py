"""Queries that expose each intermediate stage of the ranking pipeline for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_triage.layers import ROADWAY_LIGHTS, STREETLIGHTS, Layer
from asset_triage.operators import cleaning, registry, scoring, summaries
from asset_triage.operators.registry import ASSET_KEY, POSITION_COLUMNS
from asset_triage.queries.inputs import load_readings, load_run
from asset_triage.scaling.columns import summarize
from asset_triage.sources.tables import read_layers

_ROW_ID_COLUMNS = ("asset_source", "source_row", "asset_id")
_SCORE_COLUMNS = (*ASSET_KEY, "observation_count", "pct_low_performance")
_SUM_COLUMNS = ("lux_mean_sum", "lux_mean_capped_sum", "distance_ft_sum")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose five measured fields all parse as numbers, without checking coordinate ranges."""
    numeric_df = cleaning.coerce_numeric(
        load_readings(spark, data_dir), cleaning.MEASURED_FIELDS
    )
    return numeric_df.select("reading_id", *cleaning.MEASURED_FIELDS)


def reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of zero and low readings and their percentages of all raw rows."""
    return summaries.compute_reading_profile(
        cleaning.mark_eligible(load_readings(spark, data_dir))
    )


def observed_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the cap and cutoff that were applied upstream."""
    return summaries.infer_upstream_thresholds(
        cleaning.clean_readings(load_readings(spark, data_dir))
    )


def standardize_layer(
    spark: SparkSession, data_dir: str, layer: Layer = STREETLIGHTS
) -> DataFrame:
    """Return one inventory with standardized column names."""
    standardized_df = registry.standardize_layer(
        read_layers(spark, data_dir, [layer])[layer], layer
    )
    return standardized_df.select(
        *_ROW_ID_COLUMNS, *POSITION_COLUMNS, *layer.attributes
    )


def exclude_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter service meters out of the roadway inventory."""
    return registry.exclude_service_meters(
        standardize_layer(spark, data_dir, ROADWAY_LIGHTS)
    )


def union_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows from both inventories."""
    return registry.union_layers(read_layers(spark, data_dir)).drop("source_file")


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory rows with numeric, in-range coordinates."""
    return registry.filter_valid_positions(union_layers(spark, data_dir)).select(
        *_ROW_ID_COLUMNS, *POSITION_COLUMNS
    )


def dedupe_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the inventories to one valid row per light."""
    return registry.get_valid_assets(read_layers(spark, data_dir)).select(
        *_ROW_ID_COLUMNS, *POSITION_COLUMNS
    )


def asset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the five counters for each matched light in a single pass over all readings."""
    run = load_run(spark, data_dir)
    return registry.with_asset_key(run.stats, run.registry).drop("asset_index")


def asset_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low-performance rate and means for each matched light, keyed by asset index."""
    return scoring.compute_asset_metrics(load_run(spark, data_dir).stats).drop(
        *_SUM_COLUMNS
    )


def attach_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the registry's matched lights to their metrics."""
    run = load_run(spark, data_dir)
    return scoring.attach_metrics(
        run.registry, scoring.compute_asset_metrics(run.stats)
    ).drop(*_SUM_COLUMNS)


def flag_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance flag for each matched light."""
    return load_run(spark, data_dir).scored.select(*_SCORE_COLUMNS, "asset_flag")


def severity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity tier for each matched light."""
    return load_run(spark, data_dir).scored.select(
        *_SCORE_COLUMNS, "severity_tier", "severity_rank"
    )


def critical_high_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged lights in the Critical and High tiers."""
    return scoring.filter_critical_high_assets(load_run(spark, data_dir).scored).select(
        *_SCORE_COLUMNS, *POSITION_COLUMNS, "severity_tier"
    )


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after cleaning and after matching."""
    return summaries.compute_match_funnel(
        summarize(load_run(spark, data_dir).outcomes, [], **summaries.MATCH_PROFILE)
    )


def asset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lights that are matched, rated, flagged and in each tier."""
    return summaries.compute_asset_totals(load_run(spark, data_dir).scored)
