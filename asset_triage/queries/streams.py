"""Queries that run a streaming job over all available data and return its latest published table.

Reusing an `output_dir` resumes from where the previous call stopped. Pass `arrivals` to read from
a custom stream instead of the source table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from asset_triage.operators.matching import Matcher
from asset_triage.operators.registry import ASSET_KEY
from asset_triage.operators.reports import RANKING_COLUMNS
from asset_triage.queries.inputs import load_readings, load_registry
from asset_triage.scaling.checkpoints import new_scratch_path
from asset_triage.sinks.editions import Snapshot, load_current_snapshot
from asset_triage.sources.tables import table_path
from asset_triage.streaming import files, readings
from asset_triage.streaming.backfill import (
    replay_deliveries,
    run_available_now,
    table_as_stream,
)


def stream_asset_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update each light's five counters as readings arrive."""
    snapshot = _run(spark, data_dir, output_dir, arrivals, readings.keep_counters)
    return snapshot.read(readings.COUNTERS).drop("asset_index")


def incremental_asset_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Maintain the `stream_asset_stats` counters with a streaming aggregation in Spark's state store."""
    snapshot = _run(
        spark, data_dir, output_dir, arrivals, readings.keep_counters_in_state
    )
    return snapshot.read(readings.COUNTERS).drop("asset_index")


def stream_ranked_assets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Republish the ranking as readings arrive. The result is empty until a reading has matched."""
    snapshot = _run(spark, data_dir, output_dir, arrivals, readings.keep_ranking)
    if readings.RANKING in snapshot.tables:
        return snapshot.read(readings.RANKING).select(*RANKING_COLUMNS)
    return readings.rank_counters(snapshot, load_registry(spark, data_dir)).select(
        *RANKING_COLUMNS
    )


def stream_validation_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Update the match funnel and observed upstream profile as readings arrive."""
    return _run(spark, data_dir, output_dir, arrivals, readings.keep_profile).read(
        readings.PROFILE
    )


def stream_survey_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Track hourly survey progress per sensor, including late data and deduplicating re-sent readings."""
    snapshot = _run(
        spark,
        data_dir,
        output_dir,
        arrivals,
        readings.keep_progress,
        schema=readings.READING_SCHEMA,
    )
    return snapshot.read(readings.HOURS)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Validate, clean and match survey files as they are uploaded, and return the ingestion ledger."""
    source_options = {"table": "reading_files", "schema": files.FILE_SCHEMA}
    snapshot = _run(
        spark,
        data_dir,
        output_dir,
        arrivals,
        files.ingest_files,
        **source_options,
        carry=ASSET_KEY,
    )
    return snapshot.read(files.LEDGER).drop("missing_columns")


def stream_flag_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert each time a delivery sets or clears a light's flag."""
    matcher = Matcher(load_registry(spark, data_dir))
    output_path = output_dir or new_scratch_path(spark, "stream")
    replay_deliveries(
        load_readings(spark, data_dir),
        f"delivered_on date, {readings.MEASURED_SCHEMA}",
        f"{output_path}/inbox",
        lambda stream_df: readings.log_flag_changes(stream_df, matcher, output_path),
    )
    return (
        load_current_snapshot(spark, output_path)
        .read(readings.ALERTS)
        .drop("asset_index")
    )


def _run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    arrivals: DataFrame | None,
    job: Callable[
        [DataFrame, Matcher, str], DataStreamWriter | Sequence[DataStreamWriter]
    ],
    table: str = "lux_readings",
    schema: str = readings.MEASURED_SCHEMA,
    carry: Sequence[str] = (),
) -> Snapshot:
    stream_df = (
        table_as_stream(spark, table_path(data_dir, table), schema)
        if arrivals is None
        else arrivals
    )
    output_path = output_dir or new_scratch_path(spark, "stream")
    run_available_now(
        job(
            stream_df, Matcher(load_registry(spark, data_dir), carry=carry), output_path
        )
    )
    return load_current_snapshot(spark, output_path)
