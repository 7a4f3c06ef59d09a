"""Distributions, fitted models and quick estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_triage.analysis import (
    calibration,
    confidence,
    distributions,
    flag_risk,
    unlisted_lights,
)
from asset_triage.queries.inputs import load_run
from asset_triage.scaling.checkpoints import new_scratch_path
from asset_triage.sinks.editions import publish_table


def asset_lux_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lux percentiles per light, to distinguish failed lamps from dim or uneven ones."""
    return distributions.asset_lux_percentiles(load_run(spark, data_dir))


def approx_survey_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of lux and match distance per delivery."""
    return distributions.approx_survey_quantiles(load_run(spark, data_dir))


def approx_assets_surveyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lights surveyed per delivery, and the cumulative coverage."""
    return distributions.approx_assets_surveyed(load_run(spark, data_dir))


def sampled_run_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate and upstream profile on a 10% random sample of the survey."""
    return distributions.sampled_run_preview(load_run(spark, data_dir))


def device_gain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sensors whose lux readings are biased low or high."""
    return calibration.device_gain_check(load_run(spark, data_dir))


def asset_position_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each light's position from its readings, to find inaccurate inventory positions."""
    return calibration.asset_position_refinement(load_run(spark, data_dir))


def shrunk_low_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a shrinkage estimate of the low share that is usable even for lights with few readings."""
    return calibration.shrunk_low_share(load_run(spark, data_dir))


def ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the confidence in each light's flag and rank, given the few nights on which it was surveyed."""
    return confidence.ranking_confidence(load_run(spark, data_dir))


def lux_falloff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lux falloff with distance for healthy lamps, per fixture."""
    return calibration.lux_falloff_fit(load_run(spark, data_dir))


def flag_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the flag probability of each light, surveyed or not, and publish it with the holdout metrics."""
    model_result = flag_risk.flag_risk_model(load_run(spark, data_dir))
    return publish_table(
        model_result.predictions,
        output_dir or new_scratch_path(spark, "flag-risk"),
        "flag_risk",
        **model_result.quality,
    )


def unregistered_light_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate positions of lights that no inventory lists."""
    return unlisted_lights.unregistered_light_locations(load_run(spark, data_dir))
