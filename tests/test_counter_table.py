from datetime import date

import pytest

from asset_triage import CounterTable, InputError, Matcher
from asset_triage.operators.registry import with_asset_key
from asset_triage.operators.scoring import aggregate_asset_stats
from asset_triage.queries import upkeep
from asset_triage.sinks.editions import Draft, load_current_snapshot
from tests.builders import (
    make_registry_at_offsets,
    latitude_north,
    make_reading,
    readings,
    make_street_registry,
    make_readings_at_light,
)
from tests.compare import assert_same_rows, assert_same_table

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))
DELIVERIES = {
    MARCH: make_readings_at_light(0, 1, 3, delivered_on=MARCH)
    + make_readings_at_light(1, 2, 2, delivered_on=MARCH),
    APRIL: make_readings_at_light(0, 0, 2, lux="inf", delivered_on=APRIL)
    + make_readings_at_light(2, 1, 1, delivered_on=APRIL),
    MAY: make_readings_at_light(9, 1, 1, delivered_on=MAY),
}


@pytest.fixture(scope="module")
def matcher(spark):
    return Matcher(make_street_registry(spark, 3))


@pytest.fixture
def table(matcher, tmp_path):
    return CounterTable(str(tmp_path), matcher)


def load(spark, *delivery_dates):
    return readings(
        spark,
        [row for delivery_date in delivery_dates for row in DELIVERIES[delivery_date]],
    )


def compute_batch_stats(matcher, raw_df):
    return with_asset_key(
        aggregate_asset_stats(matcher.matches(raw_df)), matcher.registry
    )


def test_out_of_order_duplicate_and_interrupted_merges_match_batch_result(
    spark, matcher, table, monkeypatch
):
    assert table.merge(load(spark, MAY, APRIL)) == {APRIL, MAY}
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Draft, "publish")
        table.merge(load(spark, MARCH))
    assert table.merge(load(spark, APRIL, MARCH)) == {MARCH}
    assert table.merge(load(spark, MAY)) == set()
    assert_same_table(
        table.counters(), compute_batch_stats(matcher, load(spark, *DELIVERIES))
    )


def test_withdraw_reverts_delivery_with_infinite_reading(spark, matcher, table):
    table.merge(load(spark, MARCH, APRIL))
    assert [table.withdraw(APRIL), table.withdraw(APRIL)] == [True, False]
    assert table.deliveries() == {MARCH}
    assert_same_table(
        table.counters(), compute_batch_stats(matcher, load(spark, MARCH))
    )
    table.merge(load(spark, APRIL))
    assert_same_table(
        table.counters(), compute_batch_stats(matcher, load(spark, MARCH, APRIL))
    )


def test_registry_change_requires_rescore_before_merge(spark, table, tmp_path):
    table.merge(load(spark, MARCH))
    updated_matcher = Matcher(make_street_registry(spark, 1))
    reopened_table = CounterTable(str(tmp_path), updated_matcher)
    with pytest.raises(InputError, match="another registry or tolerance"):
        reopened_table.merge(load(spark, APRIL))
    with pytest.raises(InputError, match="needs the deliveries of 2025-03-01"):
        reopened_table.rescore(load(spark, APRIL))
    assert [reopened_table.rescore(load(spark, *DELIVERIES)) for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_table(
        reopened_table.counters(),
        compute_batch_stats(updated_matcher, load(spark, MARCH)),
    )


def test_repeated_withdrawal_publishes_no_new_snapshot(spark, data_dir, tmp_path):
    first, second = (
        upkeep.withdraw_delivery(spark, data_dir, str(tmp_path)).collect()
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert load_current_snapshot(spark, str(tmp_path)).number == 2


def test_moving_one_light_rematches_only_nearby_readings(spark, tmp_path, monkeypatch):
    raw_df = readings(
        spark,
        [make_reading(latitude_north(offset_ft)) for offset_ft in range(-101, 6000, 7)],
    )
    CounterTable(
        str(tmp_path),
        Matcher(make_registry_at_offsets(spark, 0, 150, 390, 520, 3000, 5000, 700)),
    ).merge(raw_df)
    updated_matcher = Matcher(
        make_registry_at_offsets(spark, 0, 200, 390, 520, 3000, 5000)
    )
    expected_df = compute_batch_stats(updated_matcher, raw_df)
    original_matches = updated_matcher.matches
    input_counts = []
    monkeypatch.setattr(
        updated_matcher,
        "matches",
        lambda df: input_counts.append(df.count()) or original_matches(df),
    )
    table = CounterTable(str(tmp_path), updated_matcher)
    assert table.rescore(raw_df) and 0 < sum(input_counts) < raw_df.count() / 5
    assert_same_table(table.counters(), expected_df)
