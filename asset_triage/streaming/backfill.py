"""Backfill a streaming job from an existing table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from asset_triage.operators.validation import require_columns
from asset_triage.sinks.files import Folder
from asset_triage.sources.tables import split_into_loads

BYTES_PER_BATCH = 64 * 1024**3


def run_available_now(writers: DataStreamWriter | Sequence[DataStreamWriter]) -> None:
    """Process all available data, then stop. Multiple writers run sequentially."""
    for writer in [writers] if isinstance(writers, DataStreamWriter) else writers:
        writer.trigger(availableNow=True).start().awaitTermination()


def table_as_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream a Parquet file or directory in place, reading the columns in the DDL `schema`.

    Each micro-batch reads whole files up to `bytes_per_batch`, and always at least one file.
    """
    _conform_to_schema(spark.read.parquet(path), schema)
    # Spark can only stream a single file through a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def replay_deliveries(
    readings: DataFrame,
    schema: str,
    landing_dir: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_loads: int = 3,
) -> None:
    """Append deliveries to `landing_dir` in incremental loads, running `job` after each load.

    Use this for jobs that need complete deliveries in order. Deliveries written by an earlier call are skipped.
    """
    spark = readings.sparkSession
    pending_df = _conform_to_schema(readings, schema)
    if Folder(spark, landing_dir).exists(""):
        loaded_dates = (
            spark.read.schema(schema)
            .parquet(landing_dir)
            .select("delivered_on")
            .distinct()
        )
        # Safe to collect: there is only one row per delivery date.
        pending_df = pending_df.filter(
            ~pending_df.delivered_on.isin([day for (day,) in loaded_dates.collect()])
        )
    for load_df in split_into_loads(pending_df, "delivered_on", num_loads):
        load_df.write.parquet(landing_dir, mode="append")
        run_available_now(job(spark.readStream.schema(schema).parquet(landing_dir)))


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    target_schema = StructType.fromDDL(schema)
    return require_columns(df, target_schema.names, "Streamed table").to(target_schema)
