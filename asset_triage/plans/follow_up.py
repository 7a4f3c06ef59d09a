"""Republish the reports after a follow-up survey, and report the outcome for each flagged light."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.operators.registry import ASSET_KEY
from asset_triage.operators.scoring import INSUFFICIENT
from asset_triage.plans.report_run import (
    RANKING_REPORT,
    PublishedReports,
    Report,
    published_reports,
    run_from_files,
)
from asset_triage.settings import DEFAULT_SETTINGS, Settings
from asset_triage.sinks.editions import Draft
from asset_triage.sources.file_scan import FileScan

OUTCOMES_REPORT = "follow_up_outcomes"
_PREVIOUS_RANKING_TABLE = "earlier_ranking"


def run_follow_up(
    readings: FileScan,
    workbooks: FileScan,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> PublishedReports:
    """Replace the reports in `output_dir` with those of the follow-up survey, including `OUTCOMES_REPORT`.

    The replaced ranking is stored with them as the baseline. A rerun compares against that baseline
    again, never against its own output.

    Raises:
        InputError: An inventory has no usable workbook, or no reading matches. The reports are left unchanged.
    """
    published = published_reports(readings.rows.sparkSession, output_dir)

    def build_outcome_reports(
        pending: Draft, ranked: DataFrame, registry: DataFrame
    ) -> list[Report]:
        if OUTCOMES_REPORT not in published.names:
            pending.replace(_PREVIOUS_RANKING_TABLE, published.read(RANKING_REPORT))
        outcomes = compute_follow_up_outcomes(
            pending.read(_PREVIOUS_RANKING_TABLE), ranked, registry
        )
        return [
            Report(
                "tables",
                OUTCOMES_REPORT,
                lambda: outcomes.orderBy("outcome", "rank_overall", "previous_rank"),
            )
        ]

    return run_from_files(
        readings,
        workbooks,
        output_dir,
        settings,
        strict=True,
        more_reports=build_outcome_reports,
    )


def compute_follow_up_outcomes(
    previous_ranking: DataFrame, current_ranking: DataFrame, current_registry: DataFrame
) -> DataFrame:
    """Return each light flagged in either ranking, with its `outcome` and its rank, tier and low share in both."""
    ranking_columns = ["rank_overall", "severity_tier", "pct_low_performance"]
    previous_columns = ["previous_rank", "previous_tier", "previous_low_share"]
    join_keys = list(ASSET_KEY)
    joined = (
        current_registry.selectExpr(*join_keys, "true AS exported")
        .join(
            current_ranking.select(*join_keys, "asset_flag", *ranking_columns),
            join_keys,
            "left",
        )
        .join(
            previous_ranking.select(*join_keys, "asset_flag", *ranking_columns).toDF(
                *join_keys, "previous_flag", *previous_columns
            ),
            join_keys,
            "full",
        )
    )
    outcome_sql = f"""CASE WHEN asset_flag AND previous_flag THEN 'still_flagged'
                       WHEN asset_flag THEN 'newly_flagged'
                       WHEN exported IS NULL THEN 'not_in_export'
                       WHEN severity_tier IS NULL OR severity_tier = '{INSUFFICIENT}' THEN 'unverified'
                       ELSE 'cleared' END"""
    return joined.filter("asset_flag OR previous_flag").selectExpr(
        *join_keys, f"{outcome_sql} AS outcome", *ranking_columns, *previous_columns
    )
