"""Sensitivity analysis of the ranking under different settings and sets of lights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_triage.analysis import sensitivity
from asset_triage.layers import PRIVATE_LIGHTS, PUBLIC_LAYERS
from asset_triage.operators.registry import asset_registry
from asset_triage.queries.inputs import load_run
from asset_triage.sources.tables import read_layers


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match rate and flagged lights at distance tolerances from 25 to 200 ft."""
    return sensitivity.tolerance_sweep(load_run(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maintenance backlog for different minimum observation counts and flag thresholds."""
    return sensitivity.threshold_sweep(load_run(spark, data_dir))


def contested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous matches where neighbouring lights are candidates for the same readings."""
    return sensitivity.contested_matches(load_run(spark, data_dir))


def lux_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize measured lux by distance from the pole for each tier."""
    return sensitivity.lux_by_distance_band(load_run(spark, data_dir))


def service_meter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of including service meters as match candidates."""
    with_meters_df = asset_registry(read_layers(spark, data_dir), keep_meters=True)
    return sensitivity.service_meter_impact(load_run(spark, data_dir), with_meters_df)


def private_layer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank with private lights as a third layer and compare each light against the public-only baseline."""
    with_private_df = asset_registry(
        read_layers(spark, data_dir, (*PUBLIC_LAYERS, PRIVATE_LIGHTS))
    )
    return sensitivity.extended_ranking(load_run(spark, data_dir), with_private_df)
