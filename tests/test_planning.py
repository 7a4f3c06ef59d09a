"""Tests for crew and planning reports, using synthetic data and hand-calculated expected results."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256

from asset_triage import ROADWAY_LIGHTS, STREETLIGHTS, SurveyRun, asset_registry
from asset_triage.analysis import history, planning
from tests.builders import (
    CITY,
    ROADS,
    make_inventory,
    make_inventory_row,
    make_reading,
    readings,
    make_run_from_counts,
    make_run,
    make_readings_at_offset,
    make_readings_at_light,
)
from tests.compare import assert_same_rows

APRIL = datetime(2025, 4, 1, tzinfo=UTC)


def test_roadway_and_fixture_grouping_ignores_case_and_padding_but_not_accents(spark):
    names = ["Rue Été", " RUE ÉTÉ ", "rue ete", " ", None]
    lights = [
        make_inventory_row(str(n), 10 + n, roadway=name, fixture_type=name)
        for n, name in enumerate(names)
    ]
    rows = (
        make_readings_at_light(0, 6, 20, lux=1)
        + make_readings_at_light(1, 30, 60, lux=5)
        + make_readings_at_light(2, 10, 10, lux=0)
    )
    run = SurveyRun(
        readings(spark, rows),
        asset_registry(make_inventory(spark, ROADWAY_LIGHTS, *lights)),
    )
    assert_same_rows(
        planning.roadway_priorities(run.registry, run.scored).collect(),
        [
            ("rue été", 1, 2, 2, 2, 0.45, "1"),
            ("(none)", 2, 2, 0, 0, None, None),
            ("rue ete", 3, 1, 1, 0, 1.0, "2"),
        ],
    )
    expected = [
        ("fixture", ROADS, "rue été", 2, 2, 2, 1, 1.0, 4.0),
        ("fixture", ROADS, "rue ete", 1, 0, 0, 0, None, 0.0),
        ("source", ROADS, "(all)", 3, 2, 2, 1, 1.0, 320 / 90),
        ("total", "(all)", "(all)", 3, 2, 2, 1, 1.0, 320 / 90),
    ]
    assert_same_rows(planning.fixture_rollup(run.scored).collect(), expected)


def test_area_indexes_are_floored_and_tiles_are_clamped_to_map_bounds(spark):
    light_specs = [
        (-0.001, -0.001, 6),
        (-0.009, -0.009, 10),
        (90, 180, 20),
        (10, 20, 5),
    ]
    inventory = make_inventory(
        spark,
        STREETLIGHTS,
        *[make_inventory_row(str(n), *spec[:2]) for n, spec in enumerate(light_specs)],
    )
    rows = [
        make_reading(latitude, longitude, low=int(n < low_count))
        for latitude, longitude, low_count in light_specs
        for n in range(20)
    ]
    ranked_df = SurveyRun(readings(spark, rows), asset_registry(inventory)).ranked
    assert_same_rows(
        planning.top_assets_per_area(ranked_df, k=1).collect(),
        [
            (-1, -1, 1, 2, CITY, "1", 2, "Critical", 0.5),
            (9000, 18_000, 1, 1, CITY, "2", 1, "Critical", 1.0),
        ],
    )
    assert_same_rows(
        planning.map_tile_counts(ranked_df, zooms=[6]).collect(),
        [(6, 31, 32, 1, 1, 2, -0.005, -0.005), (6, 63, 0, 1, 0, 1, 90.0, 180.0)],
    )


def test_work_zones_link_within_250_ft_and_working_lights_count_within_500_ft(spark):
    low_counts_by_offset = {0: 6, 249.99: 20, 499.98: 10, 750: 8, 249.98: 5}
    rows = [
        row
        for offset_ft, low_count in low_counts_by_offset.items()
        for row in make_readings_at_offset(offset_ft, low_count, 20)
    ]
    ranked_df = make_run(
        spark,
        rows + make_readings_at_offset(760, total=19),
        lights=(*low_counts_by_offset, 760),
    ).ranked
    assert_same_rows(
        planning.flagged_work_zones(ranked_df).collect(),
        [(1, CITY, "1", 3, 2, 0.6), (3, CITY, "3", 1, 0, 0.4)],
    )
    assert_same_rows(
        planning.nearest_working_light(ranked_df)
        .drop("asset_source", "working_source")
        .collect(),
        [
            ("0", 4, "4", 249.98, 2),
            ("1", 1, "4", 0.01, 2),
            ("2", 2, "4", 250.0, 3),
            ("3", 3, None, None, 1),
        ],
    )


def test_evidence_returns_five_latest_distinct_low_readings(spark):
    seconds = [0, 1, 2, 3, 4, 4]
    low_rows = [
        make_reading(low=1, reading_id=n, recorded_at=APRIL + timedelta(seconds=s))
        for n, s in enumerate(seconds)
    ]
    excluded_rows = make_readings_at_offset(
        0, 4, 4, recorded_at=None
    ) + make_readings_at_offset(0, 0, 4, recorded_at=APRIL + timedelta(days=1))
    evidence_df = planning.flagged_asset_evidence(
        make_run(
            spark,
            low_rows * 2 + excluded_rows + make_readings_at_offset(1000, 1),
            lights=(0, 1000),
        )
    )
    actual = evidence_df.select("asset_id", "evidence_no", "reading_id").collect()
    assert_same_rows(
        actual, [("0", 1, 4), ("0", 2, 5), ("0", 3, 3), ("0", 4, 2), ("0", 5, 1)]
    )


def test_field_check_sample_selects_25_per_stratum_by_hash_and_assigns_weights(spark):
    sample_df = planning.field_check_sample(
        make_run_from_counts(spark, [(0, 1)] * 26 + [(0, 20)]).ranked
    )
    hash_ordered_ids = sorted(
        map(str, range(26)),
        key=lambda asset_id: sha256(f"{CITY}|{asset_id}".encode()).hexdigest(),
    )
    expected = [
        (asset_id, draw_no, 26, 1.04)
        for draw_no, asset_id in enumerate(hash_ordered_ids[:25], 1)
    ] + [("26", 1, 1, 1.0)]
    assert_same_rows(
        sample_df.select("asset_id", "draw_no", "stratum_size", "weight").collect(),
        expected,
    )


def test_split_timestamp_belongs_to_later_period(spark):
    repaired_light_rows = make_readings_at_offset(
        0, 10, 20, recorded_at=APRIL - timedelta(microseconds=1)
    ) + make_readings_at_offset(0, 2, 20, recorded_at=APRIL)
    run = make_run(
        spark,
        repaired_light_rows + make_readings_at_offset(1000, 20, 20, recorded_at=None),
        lights=(0, 1000, 2000),
    )
    assert_same_rows(
        history.tier_transitions(run, APRIL).collect(),
        [(CITY, "Critical", "Low", 1), (CITY, "Not surveyed", "Not surveyed", 2)],
    )
