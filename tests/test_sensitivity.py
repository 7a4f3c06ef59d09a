"""Sensitivity to parameters and asset registries, using synthetic rows and hand-computed expected results."""

import random
import re

import pytest
from pyspark.sql import functions as F

from asset_triage import ROADWAY_LIGHTS, STREETLIGHTS, SurveyRun, asset_registry
from asset_triage.analysis import sensitivity
from asset_triage.layers import PRIVATE_LIGHTS
from asset_triage.operators.spatial.cells import CELL_CAPACITY
from asset_triage.scaling.joins import BROADCAST_LIMIT_SETTING
from tests.builders import (
    CITY,
    ROADS,
    make_inventory,
    make_registry_at_offsets,
    make_inventory_row,
    latitude_north,
    make_reading,
    readings,
    make_run_from_counts,
    make_run,
    make_readings_at_offset,
    session_settings,
)
from tests.compare import assert_same_rows

INSUFFICIENT_DATA = "Insufficient data"


def test_wider_tolerance_both_raises_and_clears_flags(spark):
    diluted_readings = make_readings_at_offset(0, 6, 20) + make_readings_at_offset(
        149.99
    )
    undersampled_readings = make_readings_at_offset(
        1000, 19, 19
    ) + make_readings_at_offset(1025.01, 1)
    run = make_run(
        spark,
        diluted_readings
        + undersampled_readings
        + make_readings_at_offset(2199.99, 20, 20)
        + make_readings_at_offset(2200.01),
        lights=(0, 1000, 2000),
    )
    expected = [
        (25, 39, 39 / 62, 2, 1, 0, 1),
        (50, 40, 40 / 62, 2, 2, 0, 0),
        (100, 40, 40 / 62, 2, 2, 0, 0),
        (150, 41, 41 / 62, 2, 1, 0, 1),
        (200, 61, 61 / 62, 3, 2, 1, 1),
    ]
    assert_same_rows(sensitivity.tolerance_sweep(run).collect(), expected)


def test_threshold_sweep_minimums_and_thresholds_are_inclusive(spark):
    run = make_run_from_counts(spark, [(5, 10), (10, 20), (6, 20), (3, 20), (0, 50)])
    results = {row[:2]: row[2:] for row in sensitivity.threshold_sweep(run).collect()}
    assert len(results) == 15
    assert results[20, 30] == (2, 1, 1, 1, 1, 1, 0)
    assert results[20, 15] == (3, 1, 2, 0, 1, 1, 0)
    assert results[10, 50] == (2, 2, 0, 2, 1, 0, 0)
    assert results[10, 60] == (0, 2, 0, 2, 1, 0, 2)
    assert results[50, 10] == (0, 0, 0, 0, 1, 4, 0)


def test_contested_matches_report_only_second_nearest_light_in_range(spark):
    run = make_run(
        spark,
        make_readings_at_offset(25.01, 1)
        + make_readings_at_offset(24.99)
        + make_readings_at_offset(-40.01)
        + make_readings_at_offset(80),
        lights=(0, 60, 120),
    )
    pairs_df = sensitivity.contested_matches(run).drop("asset_source", "rival_source")
    assert_same_rows(
        pairs_df.collect(), [("0", "1", 2, 1, 1, 2 / 3), ("1", "2", 1, 0, 0, 1.0)]
    )


def test_distance_equal_to_tolerance_falls_in_last_band(spark):
    run = make_run(
        spark,
        make_readings_at_offset(9.99)
        + make_readings_at_offset(10)
        + make_readings_at_offset(90, lux=3)
        + make_readings_at_offset(99.999, 1, lux=0),
    )
    # Round the distances, since floating-point coordinates never land exactly on a band boundary.
    run.matches = run.matches.withColumn(
        "matched_distance_ft", F.round("matched_distance_ft", 2)
    )
    assert_same_rows(
        sensitivity.lux_by_distance_band(run).drop("asset_source").collect(),
        [
            (INSUFFICIENT_DATA, 0, 1, 0, 0.0, 5.0),
            (INSUFFICIENT_DATA, 10, 1, 0, 0.0, 5.0),
            (INSUFFICIENT_DATA, 90, 2, 1, 0.5, 1.5),
        ],
    )


def test_including_meters_reassigns_readings_from_light_to_meter(spark):
    city_inventory = make_inventory(
        spark,
        STREETLIGHTS,
        make_inventory_row("0"),
        make_inventory_row("1", latitude_north(1000)),
    )
    meter_inventory = make_inventory(
        spark,
        ROADWAY_LIGHTS,
        make_inventory_row("m", latitude_north(50), subtype="Service Meter"),
    )
    run = make_run(
        spark,
        make_readings_at_offset(0, 0, 14)
        + make_readings_at_offset(40, 6, 6)
        + make_readings_at_offset(1000),
        lights=(0, 1000),
    )
    assert_same_rows(
        sensitivity.service_meter_impact(
            run, asset_registry(city_inventory | meter_inventory, keep_meters=True)
        ).collect(),
        [
            (CITY, "0", False, 20, 6, "High", 14, 0, INSUFFICIENT_DATA),
            (ROADS, "m", True, 0, 0, None, 6, 6, INSUFFICIENT_DATA),
        ],
    )


def test_private_light_matches_nearer_readings_but_loses_ties(spark):
    private_inventory = make_inventory(
        spark,
        PRIVATE_LIGHTS,
        make_inventory_row("0", latitude_north(50)),
        make_inventory_row("1"),
    )
    extended_registry = asset_registry(
        make_inventory(spark, STREETLIGHTS, make_inventory_row("0")) | private_inventory
    )
    expected = [
        (1, "private_light", "0", 20, 20, 1.0, True, "Critical", None, None),
        (2, CITY, "0", 20, 0, 0.0, False, "Low", 40, "Critical"),
    ]
    run = make_run(
        spark, make_readings_at_offset(0, 0, 20) + make_readings_at_offset(40, 20, 20)
    )
    assert_same_rows(
        sensitivity.extended_ranking(run, extended_registry).collect(), expected
    )


@pytest.fixture
def reading_shuffles(as_if_large, monkeypatch, capsys):
    """Capture the input columns of each shuffle of unaggregated readings in a comparison's query plans."""
    shuffles = []
    original_checkpoint = sensitivity.checkpoint

    def checkpoint_spy(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns))
            for columns in exchange_inputs
            if "low_performance#" in columns
        )
        return original_checkpoint(df)

    monkeypatch.setattr(sensitivity, "checkpoint", checkpoint_spy)
    return shuffles


def test_meter_impact_shuffles_once_without_lux_even_if_meter_and_light_share_id(
    spark, reading_shuffles
):
    layers = make_inventory(
        spark,
        ROADWAY_LIGHTS,
        make_inventory_row("a", latitude_north(1000), subtype="Service Meter"),
        make_inventory_row("a"),
    )
    run = SurveyRun(
        readings(
            spark,
            make_readings_at_offset(0, 6, 20)
            + make_readings_at_offset(1000, 1, 2)
            + make_readings_at_offset(1100.01),
        ),
        asset_registry(layers),
    )
    actual = sensitivity.service_meter_impact(
        run, asset_registry(layers, keep_meters=True)
    ).collect()
    assert_same_rows(
        actual, [(ROADS, "a", True, 20, 6, "High", 2, 1, INSUFFICIENT_DATA)]
    )
    assert [
        columns & {"lux_mean", "lux_mean_capped"} for columns in reading_shuffles
    ] == [set()]


def test_dense_cell_in_one_registry_does_not_change_matches_in_either(spark):
    city_inventory = make_inventory(spark, STREETLIGHTS, make_inventory_row("0"))
    dense_meters = [
        make_inventory_row(
            str(i), latitude_north(50 + i / 100), subtype="Service Meter"
        )
        for i in range(CELL_CAPACITY + 1)
    ]
    registry_with_meters = asset_registry(
        city_inventory | make_inventory(spark, ROADWAY_LIGHTS, *dense_meters),
        keep_meters=True,
    )
    assert_same_rows(
        sensitivity.service_meter_impact(
            make_run(
                spark,
                make_readings_at_offset(0, 0, 14) + make_readings_at_offset(40, 6, 6),
            ),
            registry_with_meters,
        ).collect(),
        [
            (CITY, "0", False, 20, 6, "High", 14, 0, INSUFFICIENT_DATA),
            (ROADS, "0", True, 0, 0, None, 6, 6, INSUFFICIENT_DATA),
        ],
    )


def test_extended_ranking_shuffles_readings_once(spark, reading_shuffles):
    private_inventory = make_inventory(
        spark,
        PRIVATE_LIGHTS,
        make_inventory_row("0", latitude_north(50)),
        make_inventory_row("1"),
        make_inventory_row("2", latitude_north(5000)),
    )
    extended_registry = asset_registry(
        make_inventory(spark, STREETLIGHTS, make_inventory_row("0")) | private_inventory
    )
    expected = [
        (1, "private_light", "0", 20, 20, 1.0, True, "Critical", None, None),
        (2, CITY, "0", 20, 0, 0.0, False, "Low", 40, "Critical"),
        (3, "private_light", "2", 1, 0, 0.0, False, INSUFFICIENT_DATA, None, None),
    ]
    run = make_run(
        spark,
        make_readings_at_offset(0, 0, 20)
        + make_readings_at_offset(40, 20, 20)
        + make_readings_at_offset(5099.99)
        + make_readings_at_offset(5100.01),
    )
    assert_same_rows(
        sensitivity.extended_ranking(run, extended_registry).collect(), expected
    )
    assert len(reading_shuffles) == 1


def test_dense_cell_adds_no_shuffle_of_readings_in_other_cells(spark, reading_shuffles):
    street_offsets = range(0, 2_000_000, 1000)
    dense_offsets = [50 + i / 100 for i in range(CELL_CAPACITY + 1)]
    run = make_run(
        spark,
        make_readings_at_offset(0, 0, 14)
        + make_readings_at_offset(40, 6, 6)
        + make_readings_at_offset(1000, 20, 20),
        lights=street_offsets,
    )
    # Candidate lists for the dense area fit within this broadcast threshold; those for the whole street do not.
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        ranked_df = sensitivity.extended_ranking(
            run, make_registry_at_offsets(spark, *street_offsets, *dense_offsets)
        )
    actual = ranked_df.select(
        "rank_overall", "asset_id", "observation_count", "previous_observation_count"
    ).collect()
    assert_same_rows(actual, [(1, "1", 20, 20), (2, "2000", 6, None), (3, "0", 14, 20)])
    assert len(reading_shuffles) == 1


def shuffled_bytes(plan):
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size())
    )


def test_extended_ranking_shuffles_under_ten_bytes_per_reading(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(2)
    shuffle_sizes = []
    original_checkpoint = sensitivity.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        shuffle_sizes.append(shuffled_bytes(df._jdf.queryExecution().executedPlan()))
        return checkpointed_df

    def add_jitter(degrees):
        return round(degrees + rng.uniform(-1e-4, 1e-4), 6)

    monkeypatch.setattr(sensitivity, "checkpoint", checkpoint_spy)
    run = make_run(
        spark,
        [
            make_reading(add_jitter(10), add_jitter(20), rng.randrange(1600) / 64)
            for _ in range(20_000)
        ],
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_rows = sensitivity.extended_ranking(
            run, make_registry_at_offsets(spark, 0, 30)
        ).collect()
    assert sum(row.observation_count for row in ranked_rows) == 20_000
    assert 0 < sum(shuffle_sizes) / 20_000 < 10
