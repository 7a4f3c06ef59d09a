"""Queries for the maintenance ranking and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_triage.operators import cleaning, reports, summaries
from asset_triage.operators.matching import Matcher
from asset_triage.operators.registry import ASSET_KEY
from asset_triage.operators.scoring import rank_flagged
from asset_triage.plans.report_run import RANKING_REPORT, publish_reports
from asset_triage.plans.survey_run import require_matches
from asset_triage.queries.inputs import load_readings, load_registry, load_run
from asset_triage.scaling.checkpoints import new_scratch_path
from asset_triage.settings import DEFAULT_SETTINGS, Settings


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed readings that are eligible for matching."""
    readings_df = cleaning.clean_readings(load_readings(spark, data_dir))
    return readings_df.select(
        "reading_id",
        "device_id",
        "recorded_at",
        "delivered_on",
        *cleaning.MEASURED_FIELDS,
    )


def asset_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both inventories into one registry, removing service meters, invalid positions and duplicate IDs."""
    return load_registry(spark, data_dir)


def match_readings(
    spark: SparkSession,
    data_dir: str,
    max_distance_ft: float = DEFAULT_SETTINGS.max_distance_ft,
) -> DataFrame:
    """Match each eligible reading to the nearest light within `max_distance_ft`."""
    run = load_run(spark, data_dir)
    return (
        Matcher(run.registry, max_distance_ft, carry=ASSET_KEY)
        .matches(run.raw)
        .select(
            "reading_id",
            "asset_index",
            *ASSET_KEY,
            "low_performance",
            "lux_mean",
            "lux_mean_capped",
            "matched_distance_ft",
        )
    )


def ranked_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all surveyed lights by how consistently they underperform."""
    run = load_run(spark, data_dir)
    return reports.ranked_assets(require_matches(run.ranked, run.settings))


def top_flagged_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 worst flagged lights, with metrics rounded for display."""
    return reports.top_flagged(load_run(spark, data_dir).scored)


def example_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked light as a worked example."""
    return reports.example_asset(load_run(spark, data_dir).scored)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 31-row run summary: expected profile, match funnel, asset totals and settings."""
    run = load_run(spark, data_dir)
    profile_df, scored_df = run.profile_and_scores()
    return reports.build_risk_summary(
        summaries.compute_match_funnel(profile_df),
        summaries.compute_asset_totals(scored_df),
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the survey's zero and low reading rates, cap and cutoff with the expected upstream values."""
    return reports.validation_report(
        summaries.compute_reading_profile(
            cleaning.mark_eligible(load_readings(spark, data_dir))
        )
    )


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the surveyed lights in each severity tier."""
    return summaries.tier_counts(load_run(spark, data_dir).scored)


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streetlights and roadway lights by flag rate, tiers and observation counts."""
    return summaries.source_summary(load_run(spark, data_dir).scored)


def top_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart series for the 20 worst flagged lights."""
    return reports.top_chart_series(load_run(spark, data_dir).scored)


def flagged_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map marker with a colour and popup for each flagged light."""
    return reports.map_layer(load_run(spark, data_dir).scored)


def flagged_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged light as a GeoJSON feature with its rank and metrics, for GIS tools and web maps."""
    return reports.build_map_features(rank_flagged(load_run(spark, data_dir).scored))


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial center point for the map of flagged lights."""
    return summaries.map_center(load_run(spark, data_dir).scored)


def table_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all reports and return a listing of the outputs."""
    return publish_reports(
        load_run(spark, data_dir), output_dir or new_scratch_path(spark, "reports")
    ).listing()


def custom_settings_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance_ft: float = 50.0,
    min_observations: int = 10,
    flag_threshold: float = 0.60,
) -> DataFrame:
    """Publish all reports with custom settings (stricter by default) and return the published ranking."""
    run = load_run(
        spark, data_dir, Settings(max_distance_ft, min_observations, flag_threshold)
    )
    published = publish_reports(run, output_dir or new_scratch_path(spark, "reports"))
    return (
        published.read(RANKING_REPORT)
        .select(*reports.RANKING_COLUMNS)
        .orderBy("rank_overall")
    )
