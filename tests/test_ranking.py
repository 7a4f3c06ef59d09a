import json

import pytest

from asset_triage import Settings, SurveyRun
from asset_triage.operators import reports, summaries
from asset_triage.operators.cleaning import mark_eligible
from asset_triage.operators.scoring import rank_top_assets
from asset_triage.queries.inputs import load_run
from tests.builders import (
    make_reading,
    readings,
    make_run_from_counts,
    make_street_registry,
    make_readings_at_light,
)


def collect_ranking(run):
    return run.ranked.select("asset_id", "severity_tier", "asset_flag").collect()


def test_tier_boundaries_are_inclusive_and_unsurveyed_lights_are_excluded(spark):
    run = make_run_from_counts(
        spark, [(19, 19), (2, 20), (3, 20), (6, 20), (10, 20), (0, 0)]
    )
    assert collect_ranking(run) == [
        ("4", "Critical", True),
        ("3", "High", True),
        ("2", "Moderate", False),
        ("1", "Low", False),
        ("0", "Insufficient data", False),
    ]


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        (0.60, [("0", "Critical", False), ("1", "Low", False)]),
        (0.10, [("0", "Critical", True), ("1", "High", True)]),
    ],
)
def test_only_high_tier_boundary_depends_on_flag_threshold(spark, threshold, expected):
    assert (
        collect_ranking(
            make_run_from_counts(
                spark, [(11, 20), (2, 20)], Settings(flag_threshold=threshold)
            )
        )
        == expected
    )


def test_ties_break_by_lower_lux_then_more_observations_then_asset_index(spark):
    run = make_run_from_counts(
        spark, [(10, 20, 2 + 1e-12), (10, 20, 2), (20, 40, 2), (10, 20, 1), (11, 20, 9)]
    )
    expected = [(1, "4"), (2, "3"), (3, "2"), (4, "0"), (5, "1")]
    assert run.ranked.select("rank_overall", "asset_id").collect() == expected
    assert (
        rank_top_assets(run.scored, 4).select("rank_overall", "asset_id").collect()
        == expected[:4]
    )


def test_only_example_report_has_rows_when_no_assets_are_flagged(spark):
    ranked_df = make_run_from_counts(spark, [(0, 20), (1, 20)]).ranked
    for build_report in (
        reports.top_flagged,
        reports.top_chart_series,
        reports.map_layer,
        summaries.map_center,
    ):
        assert build_report(ranked_df).collect() == []
    assert reports.example_asset(ranked_df).select(
        "rank", "asset_id", "asset_flag"
    ).collect() == [(1, "1", False)]


def test_report_values_are_rounded_and_formatted(spark):
    ranked_df = make_run_from_counts(spark, [(17, 32, -0.0001), (0, 33)]).ranked
    assert reports.top_flagged(ranked_df).first().underperforming_pct == 53.12
    assert summaries.source_summary(ranked_df).first().median_observation_count == 32.5
    assert reports.map_layer(ranked_df).first().popup.split("<br>")[5:] == [
        "% underperforming: 53.12%",
        "Mean lux capped: -0.000",
        "Mean match distance ft: 0.00",
    ]


def test_profile_percentages_use_raw_row_count_and_zero_lux_yields_null_cutoff(spark):
    def collect_metrics(rows):
        profile = summaries.compute_reading_profile(
            mark_eligible(readings(spark, rows))
        )
        return dict(
            reports.validation_report(profile).select("metric", "value").collect()
        )

    metrics = collect_metrics(
        [make_reading(lux=0, low=1)] * 2
        + [make_reading()] * 6
        + [make_reading(999, lux=0, low=1)] * 2
    )
    assert (
        metrics["observed_zero_readings_pct"],
        metrics["observed_cutoff_value_used_lux"],
    ) == (20.0, None)
    metrics = collect_metrics([])
    assert (
        metrics["observed_low_performance_count"],
        metrics["observed_zero_readings_pct"],
    ) == (0.0, None)


def test_risk_summary_has_null_percentages_when_no_readings_match(spark):
    profile, scored_df = SurveyRun(
        readings(spark, make_readings_at_light(5, 1, 3)), make_street_registry(spark, 1)
    ).profile_and_scores()
    summary_df = reports.build_risk_summary(
        summaries.compute_match_funnel(profile),
        summaries.compute_asset_totals(scored_df),
    )
    metrics = dict(summary_df.select("metric", "value").collect())
    assert metrics["unmatched_rows_beyond_tolerance"] == 3
    assert metrics["flagged_assets_pct_of_assets_with_matches"] is None


@pytest.mark.parametrize(
    "wrong", [{"max_distance_ft": -1}, {"flag_threshold": float("nan")}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="must be 0 or more"):
        Settings(**wrong)


def test_readings_are_scanned_once_and_partially_aggregated_before_single_shuffle(
    spark, data_dir, capsys
):
    load_run(spark, data_dir).stats.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1
    assert (
        "<latitude:string,longitude:string,lux_mean:string,lux_mean_capped:string,low_performance:string>"
        in plan
    )
    assert plan.count("hashpartitioning(") == 1
    assert "partial_count" in plan
    assert not any(
        slow_operator in plan
        for slow_operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )
