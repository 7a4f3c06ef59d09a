import math

import pytest

from asset_triage import InputError
from asset_triage.operators.cleaning import (
    MEASURED_FIELDS,
    clean_readings,
    mark_eligible,
    get_rejected_readings,
)
from asset_triage.plans.stored_tables import QUARANTINE_TABLE, quarantine_readings
from tests.builders import make_df, make_reading, readings

VALID_READINGS = [
    make_reading(90, 180),
    make_reading(0, 0),
    make_reading(lux=-1),
    make_reading(lux="inf"),
    make_reading(),
    make_reading(),
]
# Synthetic, deliberately invalid rows, each with its expected (bad_field, reason, raw_value).
REJECTED_CASES = [
    (make_reading(90.0001, 0), ("latitude", "out_of_range", "90.0001")),
    (make_reading(0, "-inf", lux="ERR"), ("longitude", "out_of_range", "-inf")),
    (make_reading(lux="NaN"), ("lux_mean", "not_a_number", "NaN")),
    (make_reading(lux_mean_capped=" \t"), ("lux_mean_capped", "missing", " \t")),
    (make_reading(low=None), ("low_performance", "missing", None)),
    (make_reading(low="3e9"), ("low_performance", "not_a_number", "3e9")),
]


@pytest.fixture
def raw(spark):
    return readings(spark, VALID_READINGS + [row for row, _ in REJECTED_CASES])


def test_keeps_boundary_values_duplicates_and_extreme_lux(raw):
    assert sorted(row.reading_id for row in clean_readings(raw).collect()) == list(
        range(len(VALID_READINGS))
    )


def test_rejected_rows_report_first_validation_error(raw):
    errors_df = (
        get_rejected_readings(raw)
        .orderBy("reading_id")
        .select("bad_field", "reason", "raw_value")
    )
    assert errors_df.collect() == [error for _, error in REJECTED_CASES]


def test_mark_eligible_keeps_all_rows_and_nulls_ineligible_measurements(raw):
    marked_rows = mark_eligible(raw).select("eligible", *MEASURED_FIELDS).collect()
    assert [row[1:] for row in marked_rows if row.eligible] == clean_readings(
        raw
    ).select(*MEASURED_FIELDS).collect()
    assert [row[1:] for row in marked_rows if not row.eligible] == [(None,) * 5] * len(
        REJECTED_CASES
    )


def test_error_lists_missing_columns_in_sorted_order(raw):
    with pytest.raises(InputError, match="latitude, lux_mean$"):
        clean_readings(raw.drop("lux_mean").withColumnRenamed("latitude", "Latitude"))


def test_cleans_typed_input(spark):
    typed_df = make_df(
        spark,
        [(1.5, 2, 0.25, 0.25, True, "a"), (math.nan, 2, 0.25, 0.25, False, "b")],
        "latitude double, longitude int, lux_mean float, lux_mean_capped double, low_performance boolean, `a.b` string",
    )
    assert clean_readings(typed_df).collect() == [("a", 1.5, 2.0, 0.25, 0.25, 1)]


def test_rerun_overwrites_quarantine_table(spark, raw, tmp_path):
    quarantined_df = quarantine_readings(raw, str(tmp_path))
    assert quarantined_df.columns == [*raw.columns, "bad_field", "reason", "raw_value"]
    assert (
        quarantined_df.count()
        == spark.read.parquet(f"{tmp_path}/{QUARANTINE_TABLE}").count()
        == len(REJECTED_CASES)
    )
    quarantine_readings(readings(spark, VALID_READINGS), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/{QUARANTINE_TABLE}").count() == 0
