"""Tests that compare estimates and models with exact results and held-out ground truth."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from asset_triage import SurveyRun
from asset_triage.analysis.flag_risk import flag_risk_model
from asset_triage.analysis.reading_quality import frequent_gps_fixes
from asset_triage.analysis.unlisted_lights import unregistered_light_locations
from asset_triage.operators.cleaning import MEASURED_FIELDS
from asset_triage.queries import estimates, quality
from tests.builders import (
    haversine_feet,
    make_reading,
    readings,
    make_run_from_counts,
    make_street_registry,
)


@pytest.fixture(scope="module")
def matches(expected):
    return expected.table("matches").to_pandas()


def test_approx_quantiles_are_within_rank_error(spark, data_dir, matches):
    rows = estimates.approx_survey_quantiles(spark, data_dir).collect()
    assert len(rows) == matches.delivered_on.nunique() * 3 * 4
    for row in rows:
        values = matches[matches.delivered_on == row.delivered_on][row.measure]
        assert row.reading_count == len(values)
        assert (values < row.estimate - 1e-6).sum() <= (
            row.permille / 1000 + 0.002
        ) * len(values) + 1
        assert (values <= row.estimate + 1e-6).sum() >= (
            row.permille / 1000 - 0.002
        ) * len(values) - 1


def test_approx_distinct_asset_counts_are_within_five_percent(spark, data_dir, matches):
    rows = estimates.approx_assets_surveyed(spark, data_dir).collect()
    assert sum(row.matched_rows for row in rows) == len(matches)
    for row in rows:
        delivery_asset_count = matches[
            matches.delivered_on == row.delivered_on
        ].asset_index.nunique()
        cumulative_asset_count = matches[
            matches.delivered_on <= row.delivered_on
        ].asset_index.nunique()
        assert (row.assets_in_delivery, row.assets_so_far) == pytest.approx(
            (delivery_asset_count, cumulative_asset_count), rel=0.05
        )


def test_preview_is_within_sampling_error(spark, data_dir, expected, matches):
    clean_pdf = expected.table("clean_readings").to_pandas()
    total = expected.table("parsed_readings").num_rows
    exact_counts = {
        "eligible": len(clean_pdf),
        "matched": len(matches),
        "zero": sum(clean_pdf.lux_mean_capped == 0),
        "low": sum(clean_pdf.low_performance > 0),
    }
    rows = estimates.sampled_run_preview(spark, data_dir).collect()
    assert [row.metric for row in rows] == list(exact_counts)
    for row in rows:
        assert row.total_rows == total
        assert abs(row.sample_rows - total / 10) <= 1.5 * math.sqrt(total)
        assert abs(row.estimate - exact_counts[row.metric] / total) <= 2.5 / math.sqrt(
            row.sample_rows
        )


def test_frequent_fixes_match_exact_counts(spark, data_dir, expected):
    counts = Counter(
        (row["latitude"], row["longitude"]) for row in expected.rows("clean_readings")
    )
    total = counts.total()
    expected_fixes = [
        (*position, count, total)
        for position, count in counts.items()
        if count >= total / 1000
    ]
    assert sorted(quality.frequent_gps_fixes(spark, data_dir).collect()) == sorted(
        expected_fixes
    )


def test_frequent_fixes_stay_within_error_bound_when_sparse_among_unique_values(spark):
    latitude_expr = "CASE WHEN id % 1000 = 0 THEN 1 WHEN id % 2500 = 1 THEN 2 ELSE 10 + id / 1e6 END AS latitude"
    constant_exprs = [f"'0' AS {field}" for field in MEASURED_FIELDS[1:]]
    [fix] = frequent_gps_fixes(
        spark.range(0, 500_000, numPartitions=7).selectExpr(
            latitude_expr, *constant_exprs
        )
    ).collect()
    assert fix.latitude == 1
    assert 500 <= fix.estimated_count < 500 * 1.3


def test_frequent_fixes_group_by_numeric_value_not_raw_string(spark):
    raw_df = readings(
        spark,
        [
            make_reading("0", "-0.0"),
            make_reading("-0", "0e3"),
            make_reading(1, 1),
            make_reading(2, 2),
        ],
    )
    assert frequent_gps_fixes(raw_df, share=0.5).collect() == [(0.0, 0.0, 2, 4)]
    assert frequent_gps_fixes(readings(spark, [make_reading("north")])).collect() == []


def test_flag_risk_returns_valid_probabilities_for_single_class_labels(spark):
    risk = flag_risk_model(make_run_from_counts(spark, [(0, 20), (0, 0), (1, 3)]))
    assert risk.quality["area_under_roc"] is None
    assert [0 <= row.flag_probability <= 1 for row in risk.predictions.collect()] == [
        True
    ] * 3


def test_detects_one_light_across_antimeridian_and_ignores_gps_artefacts(spark):
    def make_two_day_readings(positions):
        days = [datetime(2025, 1, day, tzinfo=UTC) for day in (1, 2)]
        return [
            make_reading(*position, recorded_at=day)
            for position in positions
            for day in days
        ]

    offsets = [n * 1e-5 for n in (-3, -2, -1, 1, 2, 3)]
    antimeridian_fixes = [
        (40, math.copysign(180, offset) - offset) for offset in offsets
    ]
    clamped_fixes = [(50 + offset, math.copysign(180, offset)) for offset in offsets]
    sign_flipped_fixes = [(-10 + offset, 20) for offset in offsets]
    stuck_fixes = [(60, 60)] * 50
    run = SurveyRun(
        readings(
            spark,
            make_two_day_readings(
                antimeridian_fixes + clamped_fixes + sign_flipped_fixes + stuck_fixes
            ),
        ),
        make_street_registry(spark, 1),
    )
    [light] = unregistered_light_locations(run).collect()
    assert haversine_feet(light.latitude, light.longitude, 40, 180) < 1
