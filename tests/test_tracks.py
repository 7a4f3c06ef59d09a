"""Tests for shuffle behavior and invalid-row handling in the track analyses. All readings are synthetic."""

from pyspark.sql import functions as F

from asset_triage import SurveyRun
from asset_triage.analysis import tracks
from tests.builders import (
    make_registry_at_offsets,
    latitude_north,
    make_reading,
    readings,
    make_run,
)
from tests.compare import assert_same_rows
from tests.test_boundaries import at, make_gps_fix

INVALID_READINGS = [
    make_gps_fix(0, -900, device=None),
    make_reading(latitude_north(-900), recorded_at=None),
    make_reading(None, recorded_at=at(0)),
    make_reading(latitude_north(-900), lux="ERR", recorded_at=at(0)),
    make_reading(latitude_north(-900), low=None, recorded_at=at(0)),
]


def checkpointed(monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = tracks.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(tracks, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def test_gps_jump_audit_shuffles_readings_once(spark, monkeypatch):
    checkpointed_dfs = checkpointed(monkeypatch)
    assert (
        tracks.gps_jump_audit(
            make_run(spark, [make_gps_fix(-1), make_gps_fix(0, 500), make_gps_fix(1)])
        ).count()
        == 1
    )
    assert (
        checkpointed_dfs[0]
        .select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_gps_jump_audit_ignores_duplicates_and_invalid_rows_at_hour_boundary(spark):
    trip = [
        make_gps_fix(-1),
        make_gps_fix(-1, 700),
        make_gps_fix(0, 500),
        make_gps_fix(0, 500, low=0),
        make_gps_fix(0, 800),
        make_gps_fix(1),
    ]
    jumps_df = tracks.gps_jump_audit(make_run(spark, (trip + INVALID_READINGS) * 2))
    assert_same_rows(
        jumps_df.select("device_id", "offset_ft", "asset_id").collect(),
        [(1, 500.0, None)],
    )
    for rows in ([], INVALID_READINGS):
        assert tracks.gps_jump_audit(make_run(spark, rows)).isEmpty()


def test_repeated_timestamps_do_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(tracks, "_CROWDED_LEG_ROWS", 1000)
    same_timestamp_fixes = [make_gps_fix(0, 500 + step) for step in range(5000)]
    raw_df = readings(
        spark,
        [
            make_gps_fix(-1),
            *same_timestamp_fixes,
            make_gps_fix(1),
            make_gps_fix(100, device=2),
        ],
    )
    partitioned_df = tracks._partition_by_time_bucket(
        raw_df, 60, ["latitude", "longitude"]
    )
    assert (
        max(
            row_count
            for _, row_count in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 7
    )
    jumps_df = tracks.gps_jump_audit(
        SurveyRun(raw_df, make_registry_at_offsets(spark, 500))
    )
    assert_same_rows(
        jumps_df.select("device_id", "offset_ft", "asset_id").collect(),
        [(1, 500.0, "0")],
    )


def test_dark_road_stretches_matches_only_positions_in_candidate_stretches(
    spark, monkeypatch
):
    intermittent_fixes = [
        make_gps_fix(step, 50 * step, low=int(step % 3 > 0)) for step in range(301)
    ]
    run = make_run(
        spark,
        intermittent_fixes
        + [make_gps_fix(1000 + step, 90 * step) for step in range(5)],
    )
    queried_dfs = []
    original_nearest = run.matcher.index.nearest

    def nearest_spy(points, **kwargs):
        queried_dfs.append(points)
        return original_nearest(points, **kwargs)

    monkeypatch.setattr(run.matcher.index, "nearest", nearest_spy)
    stretches_df = tracks.dark_road_stretches(run).select(
        "fix_count", "length_ft", "unmatched_fixes", "assets_passed"
    )
    assert_same_rows(stretches_df.collect(), [(5, 360.0, 3, 1)])
    assert queried_dfs[0].count() == 5 and not {"at", "link_ft"} & set(
        queried_dfs[0].columns
    )


def test_dark_road_stretches_span_hour_boundary_despite_duplicates_and_invalid_rows(
    spark, as_if_large
):
    def make_trip(device):
        stretch = [
            make_gps_fix(step - device, 90 * step, device=device) for step in range(5)
        ]
        return [
            make_gps_fix(-500, device=device),
            *stretch,
            make_gps_fix(500, device=device),
            make_gps_fix(900, device=device),
        ]

    short_stretch = [make_gps_fix(step - 2, 90 * step, device=9) for step in range(4)]
    rows = (
        [row for device in range(6) for row in make_trip(device)]
        + short_stretch
        + INVALID_READINGS
    )
    stretches_df = tracks.dark_road_stretches(
        make_run(spark, rows * 2, lights=(0, 400))
    )
    metrics_df = stretches_df.select(
        "device_id", "fix_count", "length_ft", "unmatched_fixes", "assets_passed"
    )
    assert_same_rows(
        metrics_df.collect(), [(device, 5, 360.0, 2, 2) for device in range(6)]
    )
    for rows in ([], INVALID_READINGS):
        assert tracks.dark_road_stretches(make_run(spark, rows)).isEmpty()
