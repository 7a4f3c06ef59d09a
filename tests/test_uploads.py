"""Tests for the readiness check and the follow-up run, using small synthetic uploads."""

from pathlib import Path

import pytest

from asset_triage import ROADWAY_LIGHTS, STREETLIGHTS, InputError, publish_reports
from asset_triage.plans.follow_up import OUTCOMES_REPORT, run_follow_up
from asset_triage.plans.readiness import INPUT_NAMES, check_readiness
from asset_triage.plans.report_run import run_from_files
from asset_triage.scaling.checkpoints import get_checkpoint_dir
from asset_triage.sources.file_scan import FileScan
from asset_triage.sources.reading_files import scan_reading_files
from asset_triage.sources.workbooks import scan_asset_workbooks
from tests.builders import WORKBOOK_SCHEMA, make_df, make_run_from_counts, workbook
from tests.compare import read_csv_report

METER_WORKBOOK = (
    ROADWAY_LIGHTS.source,
    workbook([["ASSETID", "lat_", "long_", "SUBTYPE"], ["m", 1, 1, "Service Meter"]]),
)
CORRUPT_WORKBOOK = (ROADWAY_LIGHTS.source, b"no workbook")


def make_city_workbook(*light_ids):
    return STREETLIGHTS.source, workbook(
        [["FACILITYID", "lat_", "long_"], *[[str(n), 10 + n, 20] for n in light_ids]]
    )


def make_survey_csv(counts_by_light):
    lines = [
        f"{10 + light_id},20,1,1,{int(n < low)}"
        for light_id, (low, total) in counts_by_light.items()
        for n in range(total)
    ]
    return "\n".join(
        ["Latitude,Longitude,Lux_mean,Lux_mean_capped,low_performance", "junk", *lines]
    )


def scan_test_uploads(spark, surveys, workbooks):
    surveys_df = make_df(
        spark,
        [(n, "", text) for n, text in enumerate(surveys)],
        "file_id long, file_name string, csv_text string",
    )
    workbooks_df = make_df(
        spark,
        [(n, source, "", content) for n, (source, content) in enumerate(workbooks)],
        WORKBOOK_SCHEMA,
    )
    return scan_reading_files(surveys_df), scan_asset_workbooks(workbooks_df)


@pytest.mark.parametrize(
    ("workbooks", "of_readings", "of_city", "of_roads", "allowed"),
    [
        (
            [make_city_workbook(0, 1), METER_WORKBOOK, CORRUPT_WORKBOOK],
            (3, "ok"),
            (1, 0, 2, 2, 1, "ok"),
            (2, 1, 1, 0, 0, "no_usable_row"),
            True,
        ),
        (
            [make_city_workbook(0), ("readings", b"")],
            (3, "ok"),
            (1, 0, 1, 1, 1, "ok"),
            (0, 0, 0, 0, 0, "no_usable_file"),
            False,
        ),
        (
            [make_city_workbook(1), METER_WORKBOOK],
            (0, "no_match"),
            (1, 0, 1, 1, 0, "no_match"),
            (1, 0, 1, 0, 0, "no_usable_row"),
            False,
        ),
        (
            [],
            (0, "no_match"),
            (0, 0, 0, 0, 0, "no_usable_file"),
            (0, 0, 0, 0, 0, "no_usable_file"),
            False,
        ),
    ],
)
def test_check_readiness_reports_counts_and_status_per_input(
    spark, workbooks, of_readings, of_city, of_roads, allowed
):
    rows = check_readiness(
        *scan_test_uploads(
            spark, [make_survey_csv({0: (0, 3), 7: (0, 1)}), None], workbooks
        )
    ).collect()
    expected = zip(
        INPUT_NAMES, [(2, 1, 5, 4, *of_readings), of_city, of_roads], strict=True
    )
    assert sorted(rows) == sorted(
        (name, *metrics, allowed) for name, metrics in expected
    )


def test_follow_up_always_compares_against_previous_survey(spark, tmp_path):
    publish_reports(
        make_run_from_counts(
            spark, [(20, 20), (19, 20), (18, 20), (17, 20), (16, 20), (1, 20), (0, 20)]
        ),
        str(tmp_path),
    )
    baseline_files = set(tmp_path.rglob("*"))
    follow_up_csv = make_survey_csv(
        {0: (6, 20), 1: (5, 20), 2: (19, 19), 5: (20, 20), 6: (0, 20), 7: (10, 20)}
    )
    city_workbook = make_city_workbook(0, 1, 2, 3, 5, 6, 7)
    with pytest.raises(InputError, match=r"readings \(no_match\)"):
        run_follow_up(
            *scan_test_uploads(
                spark, [make_survey_csv({9: (1, 1)})], [city_workbook, METER_WORKBOOK]
            ),
            str(tmp_path),
        )
    assert set(tmp_path.rglob("*")) == baseline_files

    for _ in range(2):
        outcomes_df = run_follow_up(
            *scan_test_uploads(spark, [follow_up_csv], [city_workbook, METER_WORKBOOK]),
            str(tmp_path),
        ).read(OUTCOMES_REPORT)
        assert sorted(outcomes_df.drop("asset_source").collect()) == [
            ("0", "still_flagged", 3, "High", 0.3, 1, "Critical", 1.0),
            ("1", "cleared", 4, "Moderate", 0.25, 2, "Critical", 0.95),
            ("2", "unverified", 6, "Insufficient data", 1.0, 3, "Critical", 0.9),
            ("3", "unverified", None, None, None, 4, "Critical", 0.85),
            ("4", "not_in_export", None, None, None, 5, "Critical", 0.8),
            ("5", "newly_flagged", 1, "Critical", 1.0, 6, "Low", 0.05),
            ("7", "newly_flagged", 2, "Critical", 0.5, None, None, None),
        ]
    assert len(read_csv_report(f"{tmp_path}/tables/{OUTCOMES_REPORT}")) == 7
    assert len(read_csv_report(f"{tmp_path}/figures/flagged_map_layer")) == 3


def test_salted_run_parses_survey_once_and_removes_its_checkpoint(
    spark, tmp_path, as_if_large
):
    reading_scan, workbook_scan = scan_test_uploads(
        spark, [make_survey_csv({0: (1, 3)})], [make_city_workbook(0)]
    )
    parsed_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_row_count.add(len(batch))
            yield batch

    instrumented_scan = FileScan(
        reading_scan.rows.mapInArrow(count_rows, reading_scan.rows.schema),
        reading_scan.files,
    )
    assert (
        run_from_files(instrumented_scan, workbook_scan, str(tmp_path)).counts[
            "total_rows"
        ]
        == parsed_row_count.value
        == 4
    )
    assert list(Path(get_checkpoint_dir(spark)).glob("*/survey-rows-*")) == []
