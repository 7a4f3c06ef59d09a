"""Tests for how many times a ranking scans the readings, which dominates its cost on a large survey."""

import pytest
from pyspark.sql import functions as F

from asset_triage import SurveyRun
from asset_triage.analysis import reading_quality
from asset_triage.operators.spatial.cells import CELL_CAPACITY
from asset_triage.scaling.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from tests.builders import (
    LARGE_DATA_CONF,
    make_registry_at_offsets,
    make_reading,
    readings,
    make_readings_at_offset,
    session_settings,
)


@pytest.mark.parametrize(
    ("broadcast_bytes", "crowded", "passes"),
    [
        (DEFAULT_BROADCAST_LIMIT, False, 1),
        (DEFAULT_BROADCAST_LIMIT, True, 2),
        (0, False, 2),
        (0, True, 3),
    ],
)
def test_salting_and_dense_cells_each_add_one_coordinate_only_scan(
    spark, tmp_path, broadcast_bytes, crowded, passes
):
    rows = make_readings_at_offset(0, total=100) + make_readings_at_offset(
        5000, total=100
    )
    readings(spark, rows).write.parquet(str(tmp_path / "readings"))
    read_counts = {
        column: spark.sparkContext.accumulator(0) for column in ("latitude", "lux_mean")
    }

    def track_reads(column):
        def count_read(value):
            read_counts[column].add(1)
            return value

        return F.udf(count_read, "string")(column)

    raw_df = spark.read.parquet(str(tmp_path / "readings")).coalesce(1)
    raw_df = raw_df.withColumns({column: track_reads(column) for column in read_counts})
    registry = make_registry_at_offsets(
        spark,
        5000,
        *[step / 100 for step in range(CELL_CAPACITY + 1 if crowded else 1)]
    )
    with session_settings(
        spark, LARGE_DATA_CONF | {BROADCAST_LIMIT_SETTING: str(broadcast_bytes)}
    ):
        ranked_rows = (
            SurveyRun(raw_df, registry)
            .ranked.select("asset_id", "observation_count")
            .collect()
        )
    assert sorted(ranked_rows) == [("0", 100), ("1", 100)]
    assert (read_counts["latitude"].value, read_counts["lux_mean"].value) == (
        passes * len(rows),
        len(rows),
    )


def test_fault_diagnosis_matches_readings_once_and_repairs_only_match_candidates(
    spark, tmp_path, monkeypatch, as_if_large
):
    unrepairable = [make_reading(50 + step / 100, 70) for step in range(100)]
    candidates = [
        make_reading(20, 10),
        make_reading(10, -20),
        make_reading(-10, 20),
        make_reading(-10.01, 20),
    ]
    rows = (
        make_readings_at_offset(0, total=50)
        + unrepairable
        + candidates
        + [make_reading(0, 0), make_reading(1e300, 20)]
    )
    readings(spark, rows).write.parquet(str(tmp_path / "readings"))
    read_count = spark.sparkContext.accumulator(0)
    repair_inputs = []
    original_try_repairs = reading_quality.try_repairs

    def count_read(value):
        read_count.add(1)
        return value

    def spy_try_repairs(points, index):
        repair_inputs.append(points)
        return original_try_repairs(points, index)

    monkeypatch.setattr(reading_quality, "try_repairs", spy_try_repairs)
    raw_df = (
        spark.read.parquet(str(tmp_path / "readings"))
        .coalesce(1)
        .withColumn("lux_mean", F.udf(count_read)("lux_mean"))
    )
    diagnosis_df = reading_quality.coordinate_fault_diagnosis(
        SurveyRun(raw_df, make_registry_at_offsets(spark, 0))
    ).drop("delivered_on")
    expected_fault_counts = dict.fromkeys(
        ["swapped", "longitude_sign", "latitude_sign", "zero_fix", "out_of_range"], 1
    )
    assert dict(diagnosis_df.collect()) == expected_fault_counts | {
        "matched": 50,
        "no_asset_nearby": 101,
    }
    assert read_count.value == len(rows)
    assert repair_inputs[0].filter("latitude IS NOT NULL").count() == len(candidates)
