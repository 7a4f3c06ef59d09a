"""Input loaders shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_triage.operators.registry import asset_registry
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.parallel import run_concurrently
from asset_triage.settings import DEFAULT_SETTINGS, Settings
from asset_triage.sources.file_scan import FileScan
from asset_triage.sources.reading_files import scan_reading_files
from asset_triage.sources.tables import read_layers, read_table
from asset_triage.sources.workbooks import scan_asset_workbooks


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings, dropping the potentially long crew remarks to keep them out of checkpoints."""
    return read_table(spark, data_dir, "lux_readings").drop("remarks")


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset registry from both public inventories."""
    return asset_registry(read_layers(spark, data_dir))


def load_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> SurveyRun:
    """Create a survey run over all readings, listing their files and building the registry concurrently."""
    inputs = run_concurrently(
        spark,
        lambda: load_readings(spark, data_dir),
        lambda: load_registry(spark, data_dir),
    )
    return SurveyRun(*inputs, settings)


def load_reading_files(spark: SparkSession, data_dir: str) -> FileScan:
    """Scan the uploaded survey files."""
    return scan_reading_files(read_table(spark, data_dir, "reading_files"))


def load_workbooks(spark: SparkSession, data_dir: str) -> FileScan:
    """Scan the uploaded inventory workbooks."""
    return scan_asset_workbooks(read_table(spark, data_dir, "asset_workbooks"))


def load_uploads(spark: SparkSession, data_dir: str) -> list[FileScan]:
    """List the survey files and decode the workbooks concurrently, returning both scans."""
    return run_concurrently(
        spark,
        lambda: load_reading_files(spark, data_dir),
        lambda: load_workbooks(spark, data_dir),
    )
