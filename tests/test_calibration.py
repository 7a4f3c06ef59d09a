"""Tests for model fits and percentiles with hand-computed expected values. All rows are synthetic."""

import math

import pytest

from asset_triage.analysis import calibration, distributions
from tests.builders import (
    CITY,
    latitude_north,
    make_run_from_counts,
    make_run,
    make_readings_at_offset,
)
from tests.compare import assert_same_rows


def test_device_gain_is_relative_to_shared_light_mean_and_one_for_isolated_device(
    spark,
):
    included_rows = (
        make_readings_at_offset(0, lux=2)
        + make_readings_at_offset(0, lux=6, device_id=2)
        + make_readings_at_offset(1000, total=2, lux=9, device_id=3)
    )
    excluded_rows = (
        make_readings_at_offset(0, lux=0)
        + make_readings_at_offset(0, lux="inf")
        + make_readings_at_offset(0, device_id=None)
        + make_readings_at_offset(500, device_id=4)
    )
    gains_df = calibration.device_gain_check(
        make_run(spark, included_rows + excluded_rows, lights=(0, 1000))
    )
    assert_same_rows(
        gains_df.collect(), [(1, 1, 1, 0.5), (2, 1, 1, 1.5), (3, 2, 1, 1.0)]
    )


def test_position_refinement_requires_twenty_bright_readings_and_rematches(spark):
    # The first iteration shifts the light by 30 ft, which brings the reading at 125 ft into range.
    bright_rows = (
        make_readings_at_offset(0, total=10, lux=1)
        + make_readings_at_offset(40, total=10, lux=3)
        + make_readings_at_offset(125, lux=10)
    )
    run = make_run(
        spark, bright_rows + make_readings_at_offset(1010, 1, 20), lights=(0, 1000)
    )
    assert_same_rows(
        calibration.asset_position_refinement(run).collect(),
        [(CITY, "0", 21, latitude_north(49), 20.0, 49.0)],
    )


def test_prior_is_estimated_from_lights_with_at_least_twenty_readings(spark):
    # Shares 0.2 and 0.6 have mean 0.4 and variance 0.04, giving a prior strength of five readings.
    assert_same_rows(
        calibration.shrunk_low_share(
            make_run_from_counts(spark, [(4, 20), (12, 20), (19, 19)])
        )
        .drop("asset_source")
        .collect(),
        [
            ("0", 20, 0.2, 0.4, 5.0, 0.24),
            ("1", 20, 0.6, 0.4, 5.0, 0.56),
            ("2", 19, 1.0, 0.4, 5.0, 0.875),
        ],
    )


def test_prior_strength_is_zero_when_shares_are_equal(spark):
    shares_df = calibration.shrunk_low_share(
        make_run_from_counts(spark, [(2, 20), (3, 30), (4, 40), (1, 1)])
    )
    assert_same_rows(
        shares_df.select("prior_strength", "shrunk_share").collect(),
        [(0.0, 0.1)] * 3 + [(0.0, 1.0)],
    )


@pytest.mark.parametrize(
    ("count", "span_ft", "fit"),
    [(20, 95, (2.0, -0.01, 1.0)), (19, 95, (None,) * 3), (20, 0.99, (None,) * 3)],
)
def test_falloff_fit_requires_twenty_lit_readings_spanning_one_foot(
    spark, count, span_ft, fit
):
    distances = [span_ft * step / (count - 1) for step in range(count)]
    rows = [
        row
        for distance_ft in distances
        for row in make_readings_at_offset(
            distance_ft, lux=math.exp(2 - 0.01 * distance_ft)
        )
    ]
    run = make_run(
        spark,
        rows
        + make_readings_at_offset(50, lux=0)
        + make_readings_at_offset(1000, 3, 20),
        lights=(0, 1000),
    )
    assert_same_rows(
        calibration.lux_falloff_fit(run).collect(), [(CITY, "(none)", count, *fit)]
    )


def test_quartiles_interpolate_between_adjacent_values(spark):
    rows = [
        row
        for lux in (20, 0, -1, 4, 0, 10)
        for row in make_readings_at_offset(0, lux=lux)
    ]
    assert_same_rows(
        distributions.asset_lux_percentiles(
            make_run(spark, rows + make_readings_at_offset(1000), lights=(0, 1000))
        ).collect(),
        [(CITY, "0", 6, 2, 0.0, 2.0, 8.5, 20.0), (CITY, "1", 1, 0, 5.0, 5.0, 5.0, 5.0)],
    )
