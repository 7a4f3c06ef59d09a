"""Data quality checks for readings and inventories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from asset_triage.analysis import coverage, inventory_quality, reading_quality, tracks
from asset_triage.operators.cleaning import MEASURED_FIELDS
from asset_triage.plans.stored_tables import quarantine_readings
from asset_triage.queries.inputs import load_readings, load_registry, load_run
from asset_triage.scaling.checkpoints import new_scratch_path
from asset_triage.sources.tables import read_layers, read_table


def rejected_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows dropped during cleaning and return each with its invalid field and rejection reason."""
    raw_df = read_table(spark, data_dir, "lux_readings")
    quarantine_df = quarantine_readings(
        raw_df, output_dir or new_scratch_path(spark, "quarantine")
    )
    return quarantine_df.select(
        "reading_id", "device_id", "delivered_on", "bad_field", "reason", "raw_value"
    )


def numeric_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the parse results for each numeric input field."""
    fields_by_table = {
        "lux_readings": MEASURED_FIELDS,
        "streetlights": ("lat_", "long_"),
        "roadway_lights": ("lat_", "long_"),
    }
    profiles = [
        reading_quality.numeric_field_profile(
            read_table(spark, data_dir, table), table, fields
        )
        for table, fields in fields_by_table.items()
    ]
    return reduce(DataFrame.union, profiles)


def upstream_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivery for readings that violate the upstream cap and cutoff rules."""
    return reading_quality.upstream_rule_audit(load_readings(spark, data_dir))


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery, including its late-arriving and re-sent rows."""
    return reading_quality.delivery_validation(load_readings(spark, data_dir))


def device_match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, eligible and matched rows per sensor."""
    return reading_quality.device_match_funnel(load_run(spark, data_dir))


def coordinate_fault_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify match failures that swapped coordinates or a missing sign would explain."""
    return reading_quality.coordinate_fault_diagnosis(load_run(spark, data_dir))


def repeated_readings_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lights whose observation count or tier is affected by duplicate readings."""
    return reading_quality.repeated_readings_impact(load_run(spark, data_dir))


def frequent_gps_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent GPS positions, such as those from parked or frozen sensors."""
    return reading_quality.frequent_gps_fixes(load_readings(spark, data_dir))


def gps_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transient GPS jumps in each sensor's track and the lights they were matched to."""
    return tracks.gps_jump_audit(load_run(spark, data_dir))


def asset_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each inventory row in the registry build."""
    return inventory_quality.asset_row_audit(read_layers(spark, data_dir))


def conflicting_asset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate asset IDs and the distance between their positions."""
    return inventory_quality.conflicting_asset_ids(read_layers(spark, data_dir))


def colocated_asset_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lights close enough to be duplicate records of the same pole."""
    return inventory_quality.colocated_asset_pairs(load_registry(spark, data_dir))


def duplicate_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group colocated lights and score each group as a single site."""
    return inventory_quality.duplicate_asset_groups(load_run(spark, data_dir))


def survey_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lights that need more survey drives."""
    return coverage.survey_coverage_gaps(load_run(spark, data_dir))


def unmatched_reading_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unmatched readings by grid cell."""
    return coverage.unmatched_reading_cells(load_run(spark, data_dir))


def nearest_asset_any_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest light to each unmatched reading, with no distance limit."""
    return coverage.nearest_asset_any_distance(load_run(spark, data_dir))
