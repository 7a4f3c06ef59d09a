"""Persistence for the registry and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_triage.operators.cleaning import get_rejected_readings
from asset_triage.operators.registry import (
    REGISTRY_COLUMNS,
    refresh_registry,
    get_valid_assets,
)
from asset_triage.plans.report_run import report_rejected_files
from asset_triage.sinks.editions import (
    load_current_snapshot,
    begin_snapshot,
    publish_table,
)
from asset_triage.sources.file_scan import FileScan
from asset_triage.sources.workbooks import workbook_layers

REGISTRY_TABLE = "registry"
QUARANTINE_TABLE = "quarantine"


def store_registry(registry: DataFrame, folder: str) -> DataFrame:
    """Publish a registry in `folder`, and return the stored table."""
    return publish_table(registry, folder, REGISTRY_TABLE)


def load_stored_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Load the registry that was last published in `folder`."""
    return (
        load_current_snapshot(spark, folder)
        .read(REGISTRY_TABLE)
        .select(*REGISTRY_COLUMNS)
    )


def refresh_stored_registry(workbooks: FileScan, folder: str) -> DataFrame:
    """Upsert a newer export into the stored registry, and return it with each light's `change`.

    The previous registry stays current until the new one is fully written.
    """
    with begin_snapshot(workbooks.rows.sparkSession, folder) as pending:
        report_rejected_files(workbooks.refused, f"{pending.folder}/refused_files")
        exported_assets = get_valid_assets(workbook_layers(workbooks.rows))
        pending.replace(
            REGISTRY_TABLE,
            refresh_registry(pending.read(REGISTRY_TABLE), exported_assets),
        )
        return pending.publish().read(REGISTRY_TABLE)


def quarantine_readings(raw_readings: DataFrame, folder: str) -> DataFrame:
    """Overwrite `<folder>/quarantine` with the full rejected rows and their rejection reasons."""
    spark = raw_readings.sparkSession
    rejected = get_rejected_readings(raw_readings)
    with begin_snapshot(spark, folder) as pending:
        rejected.write.parquet(f"{pending.folder}/{QUARANTINE_TABLE}")
        return spark.read.schema(rejected.schema).parquet(
            pending.present([QUARANTINE_TABLE]).locate(QUARANTINE_TABLE)
        )
