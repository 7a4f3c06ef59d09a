"""Incrementally ingest survey CSV files uploaded to a table or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from asset_triage.operators.cleaning import MEASURED_FIELDS, get_rejected_readings
from asset_triage.operators.matching import Matcher
from asset_triage.plans.counter_table import require_compatible_matcher
from asset_triage.scaling.checkpoints import cached
from asset_triage.scaling.columns import summarize
from asset_triage.sinks.editions import Draft, load_current_snapshot
from asset_triage.sources.file_scan import OK, FileScan
from asset_triage.sources.reading_files import scan_reading_files
from asset_triage.sources.reading_folders import scan_new_files
from asset_triage.streaming.batches import build_batch_writer

FILE_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp, csv_text string"

# Published table names.
LEDGER = "ledger"
MATCHES = "matches"
REFUSED_FILES = "refused_files"
REJECTED_RECORDS = "rejected_records"
UPLOADS = "uploads"

_COUNTS = {
    "record_count": "count(1)",
    "rejected_count": "count_if(NOT eligible)",
    "matched_count": "count(asset_index)",
    "unmatched_count": "count_if(eligible AND asset_index IS NULL)",
}


def ingest_files(stream: DataFrame, matcher: Matcher, folder: str) -> DataStreamWriter:
    """Validate, clean and match each file in a `FILE_SCHEMA` stream exactly once.

    Matched readings are appended to `MATCHES`. Rejected files are quarantined with their text, and
    rejected records with their rejection reason. `LEDGER` gets one row of counts per file.
    """
    return build_batch_writer(
        stream,
        matcher,
        folder,
        lambda df, pending: _ingest_scan(df, scan_reading_files(df), matcher, pending),
    )


def ingest_folder(
    spark: SparkSession,
    upload_dir: str,
    matcher: Matcher,
    folder: str,
    files_at_once: int = 1000,
) -> None:
    """Ingest the files in `upload_dir` that are not yet in `folder`, using the same logic as `ingest_files`.

    Large files are split across tasks, and empty files are rejected like any other invalid file. `UPLOADS`
    and `REFUSED_FILES` record each file's path. Only move a file into `upload_dir` once it is fully written.
    """
    snapshot = load_current_snapshot(spark, folder)
    require_compatible_matcher(snapshot, matcher)
    ingested_df = snapshot.read(UPLOADS) if UPLOADS in snapshot.tables else None
    for scan in scan_new_files(
        spark,
        upload_dir,
        ingested_df,
        snapshot.facts.get("files", 0) + 1,
        files_at_once,
    ):
        with snapshot.draft() as pending:
            files_df = pending.append(
                UPLOADS, scan.files.select("file_id", "path", "file_name")
            )
            _ingest_scan(files_df, scan, matcher, pending)
            snapshot = pending.publish(
                files=pending.facts.get("files", 0) + files_df.count(),
                basis=matcher.basis,
            )


def watch_uploads(
    spark: SparkSession, upload_dir: str, matcher: Matcher, folder: str
) -> DataStreamWriter:
    """Return a writer that runs `ingest_folder` on every trigger, once a minute by default.

    Polling is driven by a rate source because Spark's file sources ignore zero-byte files.
    """
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.foreachBatch(
        lambda *_: ingest_folder(spark, upload_dir, matcher, folder)
    )
    return writer.trigger(processingTime="1 minute").option(
        "checkpointLocation", f"{folder}/_clock"
    )


def _ingest_scan(
    files_df: DataFrame, scan: FileScan, matcher: Matcher, pending: Draft
) -> None:
    def compute_outcomes(df: DataFrame) -> DataFrame:
        result_df = matcher.outcomes(df.withColumn("raw", F.struct(*MEASURED_FIELDS)))
        return result_df.withColumn("raw", F.expr("if(eligible, NULL, raw)"))

    with matcher.computed_once(scan.rows) as readings, cached(
        compute_outcomes(readings)
    ) as outcomes:
        pending.append(
            MATCHES, outcomes.filter("asset_index IS NOT NULL").drop("eligible", "raw")
        )
        pending.append(
            REJECTED_RECORDS,
            get_rejected_readings(
                outcomes.filter("NOT eligible").select("file_id", "raw.*")
            ),
        )
        file_stats_df = scan.verdicts.join(
            summarize(outcomes, ["file_id"], **_COUNTS), "file_id", "left"
        )
        ledger_df = pending.append(
            LEDGER, file_stats_df.drop("file_kind").fillna(0, list(_COUNTS))
        )
    rejected_df = ledger_df.filter(f"status != '{OK}'").select(
        "file_id", "status", "missing_columns"
    )
    pending.append(REFUSED_FILES, files_df.join(rejected_df, "file_id"))
