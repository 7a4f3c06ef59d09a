from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest

from asset_triage import SurveyRun
from asset_triage.analysis.confidence import ranking_confidence
from tests.builders import (
    readings,
    session_settings,
    make_street_registry,
    make_readings_at_light,
)


def recorded_on(day, hour=12):
    return {"recorded_at": datetime(2025, 1, day, hour, tzinfo=UTC)}


def simulate_bootstrap(blocks_per_light, num_resamples):
    """Return each light's flag and rank in every bootstrap resample of its (matches, low, lux) blocks."""
    rng = np.random.default_rng(0)
    sums = [
        np.array(blocks)[
            rng.integers(len(blocks), size=(num_resamples, len(blocks)))
        ].sum(axis=1)
        for blocks in blocks_per_light
    ]
    count, low_count, lux_sum = np.moveaxis(np.array(sums), 2, 0)
    low_share = low_count / count
    tier = np.select(
        [count < 20, low_share >= 0.5, low_share >= 0.3, low_share >= 0.15],
        [5, 1, 2, 3],
        4,
    )
    order = np.lexsort([-count, (lux_sum / count).round(9), -low_share, tier], axis=0)
    return (count >= 20) & (low_share >= 0.3), order.argsort(axis=0) + 1


def test_flag_is_uncertain_for_conflicting_nights_but_not_single_night(
    spark, as_if_large
):
    consistent_nights = make_readings_at_light(
        0, 8, 10, **recorded_on(1)
    ) + make_readings_at_light(0, 8, 10, **recorded_on(2))
    conflicting_nights = make_readings_at_light(
        1, 10, 10, **recorded_on(1)
    ) + make_readings_at_light(1, 0, 10, recorded_at=None)
    single_night = make_readings_at_light(
        2, 0, 10, **recorded_on(1, 0)
    ) + make_readings_at_light(2, 2, 10, **recorded_on(1, 23))
    tied_lights = make_readings_at_light(
        3, 0, 5, **recorded_on(1)
    ) + make_readings_at_light(4, 0, 5, **recorded_on(2))
    run = SurveyRun(
        readings(
            spark, consistent_nights + conflicting_nights + single_night + tied_lights
        ),
        make_street_registry(spark, 6),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = sorted(ranking_confidence(run).drop("asset_source").collect())
    assert actual == [
        ("0", 1, True, 2, 1.0, 1, 2),
        ("1", 2, True, 2, pytest.approx(0.75, abs=0.1), 1, 3),
        ("2", 3, False, 1, 0.0, 2, 3),
        ("3", 4, False, 1, 0.0, 4, 4),
        ("4", 5, False, 1, 0.0, 5, 5),
    ]


def test_checkpoint_size_does_not_grow_with_resample_count(spark):
    rows = [
        row
        for light in range(20)
        for day in (1, 2, 3)
        for row in make_readings_at_light(
            light, day, 9, light + day, **recorded_on(day)
        )
    ]
    run = SurveyRun(readings(spark, rows), make_street_registry(spark, 20))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def measure_checkpoint_bytes(num_resamples):
        existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
        result_df = ranking_confidence(run, num_resamples)
        assert len(result_df.collect()) == 20
        return sum(
            path.stat().st_size
            for path in set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files
        )

    assert measure_checkpoint_bytes(5) >= measure_checkpoint_bytes(500) > 0


def test_returns_no_rows_when_no_readings_match(spark):
    run = SurveyRun(
        readings(spark, make_readings_at_light(5, 1, 1)), make_street_registry(spark, 1)
    )
    assert ranking_confidence(run).collect() == []
    with pytest.raises(ValueError, match="at least one redraw"):
        ranking_confidence(run, redraws=0)
