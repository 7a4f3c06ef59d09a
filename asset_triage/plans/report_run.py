"""The end-to-end job: rank the lights and publish every report at `<output_dir>/<folder>/<report>`."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asset_triage.errors import InputError
from asset_triage.layers import ROADWAY_LIGHTS, STREETLIGHTS
from asset_triage.operators import reports, summaries
from asset_triage.operators.matching import Matcher
from asset_triage.operators.registry import asset_registry
from asset_triage.operators.scoring import rank_assets
from asset_triage.plans.readiness import has_usable_files, build_readiness_error
from asset_triage.plans.survey_run import SurveyRun, require_matches
from asset_triage.scaling.checkpoints import new_scratch_path
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.parallel import run_concurrently
from asset_triage.settings import DEFAULT_SETTINGS, Settings
from asset_triage.sinks.csv_tables import read_csv, write_csv
from asset_triage.sinks.editions import (
    Draft,
    Snapshot,
    load_current_snapshot,
    begin_snapshot,
)
from asset_triage.sinks.files import Folder
from asset_triage.sources.file_scan import FileScan
from asset_triage.sources.reading_folders import scan_readings
from asset_triage.sources.workbooks import (
    read_workbook_folders,
    scan_asset_workbooks,
    workbook_layers,
)

log = logging.getLogger(__name__)

RANKING_REPORT = "asset_level_ranked"
RISK_SUMMARY_REPORT = "asset_risk_summary"
TIER_SUMMARY_REPORT = "severity_tier_summary"
MAP_LAYER_REPORT = "flagged_map_layer"
REJECTED_FILES_REPORT = "refused_files"

_FIXED_PATHS = ("tables", "figures", REJECTED_FILES_REPORT)
# Matches the Spark and Hadoop errors for a file whose header or contents changed after it was written.
_CORRUPT_FILE_ERROR_PATTERN = "CSV header|ChecksumException"
# Metrics used to reconcile the reports: for each report, SQL for the metric name and for the value to sum.
_RECONCILIATION_METRICS = {
    RISK_SUMMARY_REPORT: ("metric", "value"),
    RANKING_REPORT: ("'ranked_observations'", "observation_count"),
    TIER_SUMMARY_REPORT: ("'tiered_assets'", "asset_count"),
}


@dataclass(frozen=True)
class Report:
    """A table to publish, built lazily when the writer calls `plan`.

    A report of bounded size sets `sorted_by` to its sort column, and is written as a single file.
    """

    folder: str
    name: str
    plan: Callable[[], DataFrame]
    sorted_by: str | None = None


# Builds extra reports from the pending snapshot, the ranking and the registry.
ExtraReportsFactory = Callable[[Draft, DataFrame, DataFrame], list[Report]]


@dataclass(frozen=True)
class PublishedReports:
    """The reports of a completed run."""

    edition: Snapshot

    @property
    def counts(self) -> dict[str, int]:
        """Counts of total, eligible and matched rows, and of matched and flagged lights."""
        return self.edition.facts["counts"]

    @property
    def names(self) -> list[str]:
        """The names of the reports that the run wrote."""
        return list(self.edition.facts["reports"])

    def read(self, name: str) -> DataFrame:
        """Read a report with the schema it was written with. Row order is not guaranteed."""
        return _read_report(self.edition, name, self.edition.facts["reports"][name])

    def listing(self) -> DataFrame:
        """Return `folder`, `report`, `row_count` and `column_count` for each report, as read back at publish time."""
        values_sql = ", ".join(
            f"('{entry['folder']}', '{name}', {entry['rows']}L, {entry['columns']})"
            for name, entry in self.edition.facts["reports"].items()
        )
        return self.edition.root.spark.sql(f"VALUES {values_sql}").toDF(
            "folder", "report", "row_count", "column_count"
        )

    def faults(self) -> dict[str, str]:
        """Reread every report, and return those that are `missing` or have `changed` since they were published.

        Other tools also write to shared folders, and an interrupted folder move on an object store leaves
        only some of the files. Row order is not checked.
        """
        results = run_concurrently(
            self.edition.root.spark,
            *[partial(self._fault, name) for name in self.names],
        )
        return {
            name: fault
            for name, fault in zip(self.names, results, strict=True)
            if fault
        }

    def _fault(self, name: str) -> str | None:
        entry = self.edition.facts["reports"][name]
        files = Folder(
            self.edition.root.spark, self.edition.locate(entry["folder"])
        ).list(name)
        if not any(file.endswith(".csv") for file in files):
            return "missing"
        try:
            actual = (
                self.read(name)
                .selectExpr("count(1) AS rows", "coalesce(sum(hash(*)), 0) AS checksum")
                .first()
            )
        except Py4JJavaError as error:
            if not re.search(_CORRUPT_FILE_ERROR_PATTERN, str(error)):
                raise
            return "changed"
        return (
            None
            if actual == (entry["rows"], entry.get("checksum", actual.checksum))
            else "changed"
        )


def published_reports(spark: SparkSession, output_dir: str) -> PublishedReports:
    """Return the reports that were last published in `output_dir`.

    If their run was interrupted while moving them to the fixed paths, this completes the remaining moves.
    """
    snapshot = load_current_snapshot(spark, output_dir)
    if "reports" not in snapshot.facts:
        raise LookupError(f"No reports are published in {output_dir}")
    return PublishedReports(snapshot)


def run_from_folders(
    spark: SparkSession,
    readings: str,
    streetlights: str,
    roadway_lights: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> PublishedReports:
    """Scan survey CSV files and inventory workbooks, then call `run_from_files`. Each path is a file or a folder."""
    layer_paths = {STREETLIGHTS: streetlights, ROADWAY_LIGHTS: roadway_lights}
    scans = run_concurrently(
        spark,
        lambda: scan_readings(spark, readings),
        lambda: scan_asset_workbooks(read_workbook_folders(spark, layer_paths)),
    )
    return run_from_files(*scans, output_dir, settings, strict)


def run_from_files(
    readings: FileScan,
    workbooks: FileScan,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
    more_reports: ExtraReportsFactory | None = None,
) -> PublishedReports:
    """Run the job on scanned files.

    Rejected files are listed alongside the reports. If the run fails, they may be the cause,
    so they are listed in the shared scratch folder instead.

    Args:
        strict: Also fail if an inventory has no usable file, rather than rank only the other inventory.

    Raises:
        InputError: No light is valid or no reading matches. Nothing is written to `output_dir` in that case.
    """
    spark = readings.rows.sparkSession
    rejected_files = readings.refused.union(workbooks.refused)
    try:
        if strict and not has_usable_files(readings, workbooks):
            raise InputError("An input has no usable file")
        registry = asset_registry(
            workbook_layers(workbooks.rows), allow_empty_layers=True
        )
        matcher = Matcher(registry, settings.max_distance_ft)
        with matcher.computed_once(readings.rows) as raw_readings:
            ranked, profile = _rank_and_profile(
                SurveyRun(raw_readings, registry, settings, matcher)
            )
    except InputError as error:
        report_rejected_files(rejected_files, new_scratch_path(spark, "refused-files"))
        if strict:
            raise build_readiness_error(readings, workbooks, settings) from error
        raise
    with begin_snapshot(spark, output_dir) as pending:
        extra_reports = more_reports(pending, ranked, registry) if more_reports else []
        written_reports, _ = run_concurrently(
            spark,
            lambda: write_reports(
                spark,
                [*_build_reports(ranked, profile, settings), *extra_reports],
                pending.folder,
            ),
            lambda: report_rejected_files(
                rejected_files,
                f"{pending.folder}/{REJECTED_FILES_REPORT}",
                pending.root.path(REJECTED_FILES_REPORT),
            ),
        )
        return _publish(written_reports, pending)


def publish_reports(run: SurveyRun, output_dir: str) -> PublishedReports:
    """Write, validate and publish all reports of a run, replacing those of any previous run.

    Reports identical to the published ones are discarded, so an unchanged rerun uses no extra disk space.

    Raises:
        InputError: No reading matches a light. No report is written in that case.
    """
    spark = run.raw.sparkSession
    tables = _build_reports(*_rank_and_profile(run), run.settings)
    with begin_snapshot(spark, output_dir) as pending:
        return _publish(write_reports(spark, tables, pending.folder), pending)


def report_rejected_files(
    rejected_files: DataFrame, folder: str, published_path: str | None = None
) -> None:
    """Write the statuses of rejected files as CSV, and log a warning if there are any."""
    observation = Observation()
    write_csv(rejected_files.observe(observation, F.count("*").alias("files")), folder)
    if count := observation.get["files"]:
        log.warning(
            "%d input files were refused; the reasons are in %s",
            count,
            published_path or folder,
        )


def write_reports(
    spark: SparkSession, tables: Sequence[Report], folder: str
) -> dict[Report, DataFrame]:
    """Write each report as CSV under `folder`, and return a DataFrame per report that reads it back."""

    def write_report(report: Report) -> DataFrame:
        df = report.plan()
        path = f"{folder}/{report.folder}/{report.name}"
        write_csv(
            (
                df.coalesce(1).sortWithinPartitions(report.sorted_by)
                if report.sorted_by
                else df
            ),
            path,
        )
        return read_csv(spark, path, df.schema)

    # Write concurrently: most reports have only a few rows, so planning and scheduling overhead dominates.
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *[partial(write_report, report) for report in tables]
            ),
            strict=True,
        )
    )


def _rank_and_profile(run: SurveyRun) -> tuple[DataFrame, DataFrame]:
    """Return the ranking and the profile of the readings. Fail if the ranking is empty."""
    profile, scored = run.profile_and_scores()
    return require_matches(rank_assets(scored), run.settings), profile


def _publish(
    written_reports: Mapping[Report, DataFrame], pending: Draft
) -> PublishedReports:
    entries, metrics = _summarize_written_reports(written_reports)
    counts = _reconcile(entries, metrics)
    published = PublishedReports(
        pending.present(_FIXED_PATHS, reports=entries, counts=counts)
    )
    log.info(
        "Published %d reports in %s: %s", len(entries), pending.root.path(), counts
    )
    return published


def _build_reports(
    ranked: DataFrame, profile: DataFrame, settings: Settings
) -> list[Report]:
    def build_risk_report() -> DataFrame:
        return reports.build_risk_summary(
            summaries.compute_match_funnel(profile),
            summaries.compute_asset_totals(ranked, settings),
            settings,
        )

    def bind_ranking(
        report_fn: Callable[..., DataFrame], *args: int
    ) -> Callable[[], DataFrame]:
        return partial(report_fn, ranked, *args)

    tables = [
        Report("tables", RANKING_REPORT, bind_ranking(reports.ranked_assets)),
        Report(
            "tables",
            "top20_underperforming_assets",
            bind_ranking(reports.top_flagged, settings.top_k),
            "rank",
        ),
        Report(
            "tables",
            "example_asset_metrics",
            bind_ranking(reports.example_asset),
            "rank",
        ),
        Report("tables", RISK_SUMMARY_REPORT, build_risk_report, "line_no"),
        Report(
            "tables",
            TIER_SUMMARY_REPORT,
            bind_ranking(summaries.tier_counts),
            "severity_tier",
        ),
        Report(
            "tables",
            "validation_template",
            partial(reports.validation_report, profile, settings),
            "line_no",
        ),
        Report(
            "tables",
            "asset_source_summary",
            bind_ranking(summaries.source_summary),
            "asset_source",
        ),
    ]
    if ranked.filter("asset_flag").isEmpty():
        return tables
    return [
        *tables,
        Report(
            "figures",
            "top_chart_series",
            bind_ranking(reports.top_chart_series, settings.top_k),
            "bar_position",
        ),
        Report("figures", MAP_LAYER_REPORT, bind_ranking(reports.map_layer)),
        Report(
            "figures", "map_center", bind_ranking(summaries.map_center), "mapped_assets"
        ),
    ]


def _summarize_written_reports(
    written_reports: Mapping[Report, DataFrame],
) -> tuple[dict[str, dict[str, Any]], dict[str, float]]:
    """Read all written reports in one job, and return their manifest entries and the `_RECONCILIATION_METRICS`."""

    def select_metric_rows(report: Report) -> DataFrame:
        metric_sql, value_sql = _RECONCILIATION_METRICS.get(
            report.name, ("string(NULL)", "NULL")
        )
        # The hash forces the reader to parse every column and validate the whole header.
        return written_reports[report].selectExpr(
            f"'{report.name}'", metric_sql, f"double({value_sql})", "hash(*)"
        )

    metric_rows = reduce(
        DataFrame.union, map(select_metric_rows, written_reports)
    ).toDF("report", "metric", "value", "hash")
    totals = summarize(
        metric_rows,
        ["report", "metric"],
        rows="count(1)",
        value="sum(value)",
        hash="sum(hash)",
    ).collect()
    entries = {
        report.name: {
            "folder": report.folder,
            "rows": sum(row.rows for row in totals if row.report == report.name),
            "checksum": sum(row.hash for row in totals if row.report == report.name),
            "columns": len(df.columns),
            "schema": df.schema.jsonValue(),
        }
        for report, df in written_reports.items()
    }
    return entries, {row.metric: row.value for row in totals}


def _reconcile(
    entries: dict[str, dict[str, Any]], found: dict[str, float]
) -> dict[str, int]:
    """Check that the written reports are consistent with each other, and return the run's summary counts."""
    checks = {
        "matched readings": (
            found["ranked_observations"],
            found["matched_rows_within_tolerance"],
        ),
        "ranked lights": (found["tiered_assets"], entries[RANKING_REPORT]["rows"]),
        "flagged lights": (
            found["flagged_assets_count"],
            entries.get(MAP_LAYER_REPORT, {"rows": 0})["rows"],
        ),
    }
    for label, (left, right) in checks.items():
        if left != right:
            raise RuntimeError(
                f"The written reports disagree on the {label}: {left} against {right}"
            )
    return {
        "total_rows": int(found["total_input_rows"]),
        "eligible_rows": int(found["eligible_rows_for_join"]),
        "matched_rows": int(found["matched_rows_within_tolerance"]),
        "matched_assets": int(found["total_assets_with_matches"]),
        "flagged_assets": int(found["flagged_assets_count"]),
    }


def _read_report(edition: Snapshot, name: str, entry: dict[str, Any]) -> DataFrame:
    path = f"{edition.locate(entry['folder'])}/{name}"
    return read_csv(edition.root.spark, path, StructType.fromJson(entry["schema"]))
