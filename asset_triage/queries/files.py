"""Queries over uploaded survey files and inventory workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_triage.plans.follow_up import OUTCOMES_REPORT, run_follow_up
from asset_triage.plans.readiness import check_readiness
from asset_triage.plans.report_run import (
    RANKING_REPORT,
    publish_reports,
    report_rejected_files,
    run_from_files,
)
from asset_triage.plans.survey_archive import SurveyArchive
from asset_triage.queries.inputs import (
    load_reading_files,
    load_run,
    load_uploads,
    load_workbooks,
)
from asset_triage.scaling.checkpoints import new_scratch_path
from asset_triage.settings import DEFAULT_SETTINGS, Settings
from asset_triage.sinks.editions import load_current_snapshot
from asset_triage.sources.tables import read_table, split_into_loads


def input_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each uploaded file, including any rejection reason."""
    return load_reading_files(spark, data_dir).verdicts.union(
        load_workbooks(spark, data_dir).verdicts
    )


def scan_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings from all valid survey files and report the rejected files."""
    scan = load_reading_files(spark, data_dir)
    report_rejected_files(scan.refused, new_scratch_path(spark, "refused-files"))
    return scan.rows


def survey_archive_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load survey files into a persistent typed table in arrival order and return its records."""
    archive = SurveyArchive(
        spark, output_dir or new_scratch_path(spark, "survey-archive")
    )
    for batch_df in split_into_loads(
        read_table(spark, data_dir, "reading_files"), "arrived_at"
    ):
        archive.load(batch_df)
    return archive.records()


def scan_asset_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows from all valid inventory workbooks and report the rejected workbooks."""
    scan = load_workbooks(spark, data_dir)
    report_rejected_files(scan.refused, new_scratch_path(spark, "refused-files"))
    return scan.rows


def run_readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a go/no-go result for the upload, with the stage reached by the survey and each inventory."""
    return check_readiness(*load_uploads(spark, data_dir))


def file_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Publish all reports from the uploaded files and return the published ranking."""
    output_path = output_dir or new_scratch_path(spark, "reports")
    published = run_from_files(
        *load_uploads(spark, data_dir), output_path, settings, strict
    )
    return published.read(RANKING_REPORT).orderBy("rank_overall")


def follow_up_survey_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish reports from the uploads and classify flagged lights as cleared, failing, new or unverified."""
    output_path = output_dir or new_scratch_path(spark, "reports")
    if "reports" not in load_current_snapshot(spark, output_path).facts:
        publish_reports(load_run(spark, data_dir), output_path)
    return run_follow_up(*load_uploads(spark, data_dir), output_path).read(
        OUTCOMES_REPORT
    )
