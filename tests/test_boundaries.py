"""Small boundary-condition tests with hand-computed expected values. All readings are synthetic."""

from datetime import UTC, date, datetime, timedelta

from asset_triage.analysis import history, planning, tracks
from tests.builders import CITY, latitude_north, make_reading, make_run
from tests.compare import assert_same_rows

MIDNIGHT = datetime(2025, 2, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def make_gps_fix(seconds, offset_ft=0, low=1, device=1):
    return make_reading(
        latitude_north(offset_ft), low=low, recorded_at=at(seconds), device_id=device
    )


def make_daily_readings(*state_sequences):
    """Build readings for lights 1,000 ft apart from one state string per light.

    Each character is one day: "d" (dark), "g" (good), "h" (half dark) or "." (not surveyed).
    """
    low_flags_by_state = {"d": [1], "g": [1, 0, 0], "h": [1, 0], ".": []}
    return [
        make_gps_fix(day * SECONDS_PER_DAY, 1000 * light_index, low)
        for light_index, daily_states in enumerate(state_sequences)
        for day, state in enumerate(daily_states)
        for low in low_flags_by_state[state]
    ]


def test_gps_jump_requires_consistent_neighbours_close_in_time(spark):
    trips = [
        [(-60, 20_000), (0, 10), (0, 30), (60, 19_000)],
        [(-60.001, 20_000), (0, 10), (60, 19_000)],
        [(-0.5, 500), (0, 576), (0.5, 500)],
        [(-0.5, 500), (0, 574), (0.5, 500)],
        [(0, 0), (1, 200), (2, 400)],
    ]
    rows = [
        make_gps_fix(*point, device=device)
        for device, trip in enumerate(trips)
        for point in trip
    ]
    jumps_df = tracks.gps_jump_audit(make_run(spark, rows * 2)).select(
        "device_id", "offset_ft", "asset_id"
    )
    assert_same_rows(jumps_df.collect(), [(0, 18_990.0, "0"), (2, 76.0, None)])


def test_dark_stretch_spans_hours_and_splits_on_gap_or_lit_reading(spark):
    overnight_rows = [make_gps_fix(60 * (step - 100), 9 * step) for step in range(250)]
    trips = [
        [(0, 0), (1, 99), (2, 198), (3, 297)],
        [(0, 0), (1, 99), (2, 200), (3, 299), (4, 398)],
        [(0, 0), (1, 99), (62, 198), (63, 297), (64, 396)],
        [(0, 0), (1, 99), (2, 198), (2, 198, 0), (3, 297), (4, 396)],
    ]
    rows = overnight_rows + [
        make_gps_fix(*point, device=2 + n)
        for n, trip in enumerate(trips)
        for point in trip
    ]
    actual = (
        tracks.dark_road_stretches(make_run(spark, rows, lights=(0, 900)))
        .toArrow()
        .to_pylist()
    )
    expected = (
        1,
        at(-6000),
        at(8940),
        latitude_north(0),
        20.0,
        latitude_north(2241),
        20.0,
        250,
        2241.0,
        250 - 12 - 23,
        2,
    )
    assert_same_rows([row.values() for row in actual], [expected])


def test_outages_require_three_dark_days_and_are_censored_while_ongoing(spark):
    run = make_run(
        spark,
        make_daily_readings("dddg", "gd.hd", "ddd..gdd", "ddg"),
        lights=(0, 1000, 2000, 3000),
    )
    assert_same_rows(
        history.outage_duration_curve(run).collect(),
        [(CITY, 3, 3, 1, 1, 2 / 3), (CITY, 5, 1, 1, 0, 0.0)],
    )
    expected_dates = [date(2025, 2, day) for day in (2, 5, 1)]
    assert history.ongoing_outages(run).collect() == [
        (CITY, "1", 3, *expected_dates, "Insufficient data")
    ]


def test_exact_one_minute_gap_continues_pass_and_midnight_starts_new_month(spark):
    run = make_run(
        spark, [make_gps_fix(-60), make_gps_fix(0, low=0), make_gps_fix(60.001, low=0)]
    )
    passes_df = history.drive_by_passes(run).select(
        "pass_count", "low_pass_count", "largest_pass_readings"
    )
    assert passes_df.collect() == [(2, 1, 2)]
    trend_rows = (
        history.monthly_asset_trend(run).drop("asset_source", "asset_id").collect()
    )
    assert_same_rows(
        trend_rows,
        [
            (date(2025, 1, 1), 1, 1, 1.0, None, 1.0),
            (date(2025, 2, 1), 2, 0, 0.0, 1.0, 1 / 3),
        ],
    )


def test_rollup_returns_total_row_when_no_readings_match(spark):
    rollup_df = planning.fixture_rollup(make_run(spark, [make_gps_fix(0, 101)]).scored)
    assert rollup_df.collect() == [("total", "(all)", "(all)", 0, 0, 0, 0, None, None)]
