"""A persistent, typed table of every uploaded survey record, so that downstream jobs never reparse a file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from asset_triage.functions.sql import string
from asset_triage.operators.cleaning import (
    MEASURED_FIELDS,
    is_eligible_sql,
    parse_fields,
)
from asset_triage.operators.validation import require_columns
from asset_triage.scaling.checkpoints import measure
from asset_triage.scaling.joins import lookup_join
from asset_triage.sinks.editions import Snapshot, load_current_snapshot
from asset_triage.sources.file_scan import OK, FILE_STATUS_COLUMNS, FileScan
from asset_triage.sources.reading_files import scan_reading_files
from asset_triage.sources.reading_folders import scan_new_files

log = logging.getLogger(__name__)

_RECORDS_TABLE = "records"
_FILES_TABLE = "files"

# A cast alone would also accept dates without a time, padding, signs and the year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_DEVICE_ID_PATTERN = r"\A\d{1,18}\z"


class SurveyArchive:
    """The records of all survey files that were loaded into `folder`, and the status of each file.

    A load parses its files directly into the table, and publishes their records and statuses
    atomically. An interrupted load therefore neither loses nor duplicates a record, and can simply
    be retried. Stored records are never copied or rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def records(self) -> DataFrame:
        """Return all records, as typed by `cast_records`. A `SurveyRun` accepts them as its readings."""
        return self._edition().read(_RECORDS_TABLE)

    def files(self) -> DataFrame:
        """Return the status of every submitted file, with its `path` if it came from a folder."""
        return self._edition().read(_FILES_TABLE)

    def refused(self) -> DataFrame:
        """Return the statuses of the rejected files, which produced no records."""
        return self.files().filter(f"status != '{OK}'")

    def counts(self) -> dict[str, int]:
        """Return the counts of submitted and rejected files, and of stored and eligible records."""
        return self._edition().facts.get("counts", {})

    def load(self, uploads: DataFrame) -> None:
        """Ingest a table of unique `file_id`, `file_name` and `csv_text`.

        A previously submitted id, whether accepted or rejected, is skipped without reading its text.
        """
        uploads = require_columns(
            uploads, ("file_id", "file_name", "csv_text"), "Survey files"
        )
        snapshot = self._edition()
        if _FILES_TABLE in snapshot.tables:
            incoming_ids = uploads.select("file_id")
            known_ids = snapshot.read(_FILES_TABLE).select("file_id")
            joined = incoming_ids.join(
                known_ids.selectExpr("*", "true AS is_known"), "file_id", "left"
            )
            new_count, duplicate_count = joined.selectExpr(
                "count_if(is_known IS NULL)", "count(is_known)"
            ).first()
            if not new_count:
                return
            if duplicate_count:
                uploads = lookup_join(
                    uploads,
                    measure(incoming_ids.join(known_ids, "file_id", "anti")),
                    ["file_id"],
                )
        self._store(scan_reading_files(uploads, detailed=True), snapshot)

    def load_folder(self, upload_dir: str, files_at_once: int = 1000) -> None:
        """Ingest the files under `upload_dir` whose paths are new, assigning the next ids in path order.

        Move a file into the folder only after it is fully written.
        """
        snapshot = self._edition()
        known_files = (
            snapshot.read(_FILES_TABLE) if _FILES_TABLE in snapshot.tables else None
        )
        first_id = snapshot.facts.get("last_file_id", 0) + 1
        for scan in scan_new_files(
            self._spark, upload_dir, known_files, first_id, files_at_once, detailed=True
        ):
            snapshot = self._store(scan, snapshot)

    def _edition(self) -> Snapshot:
        return load_current_snapshot(self._spark, self._folder)

    def _store(self, scan: FileScan, edition: Snapshot) -> Snapshot:
        record_observation = Observation()
        file_observation = Observation()
        records = cast_records(scan.rows).observe(
            record_observation,
            F.count("*").alias("records"),
            F.count_if("eligible").alias("eligible_records"),
        )
        path_expr = "path" if "path" in scan.files.columns else "string(NULL) AS path"
        files = scan.files.selectExpr(*FILE_STATUS_COLUMNS, path_expr).observe(
            file_observation,
            F.count("*").alias("files"),
            F.count_if(F.col("status") != OK).alias("refused_files"),
            F.max("file_id").alias("last_file_id"),
        )
        with edition.draft() as pending:
            pending.append(_RECORDS_TABLE, records, merge=False)
            pending.append(_FILES_TABLE, files)
            batch_metrics = file_observation.get | record_observation.get
            last_id = max(
                batch_metrics.pop("last_file_id") or 0,
                pending.facts.get("last_file_id", 0),
            )
            totals = {
                name: count + pending.facts.get("counts", {}).get(name, 0)
                for name, count in batch_metrics.items()
            }
            if batch_metrics["refused_files"]:
                log.warning(
                    "%d survey files were refused; see SurveyArchive.refused()",
                    batch_metrics["refused_files"],
                )
            return pending.publish(counts=totals, last_file_id=last_id)


def cast_records(records: DataFrame) -> DataFrame:
    """Cast the columns of a detailed scan to their types. Unparseable values become null, and no row is dropped.

    Measured fields keep their values even when out of range, and `eligible` indicates whether
    `clean_readings` keeps the record. `recorded_at` must be `yyyy-MM-ddTHH:mm:ss` in UTC, `device_id` must have
    1 to 18 digits, and neither may be padded. `remarks` is passed through unchanged.
    """
    return parse_fields(records, MEASURED_FIELDS).selectExpr(
        "file_id",
        "record_no",
        "shape",
        f"if(recorded_at RLIKE {string(_TIMESTAMP_PATTERN)}, try_cast(recorded_at || 'Z' AS timestamp), NULL) AS recorded_at",
        f"if(device_id RLIKE {string(_DEVICE_ID_PATTERN)}, try_cast(device_id AS bigint), NULL) AS device_id",
        *MEASURED_FIELDS,
        f"{is_eligible_sql()} AS eligible",
        "remarks",
    )
