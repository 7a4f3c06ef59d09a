import pyarrow.parquet as pq
import pytest

from asset_triage import (
    InputError,
    Settings,
    SurveyRun,
    publish_reports,
    published_reports,
)
from asset_triage.plans import report_run
from asset_triage.queries import files
from tests.builders import (
    readings,
    make_run_from_counts,
    stopping_at_move,
    make_street_registry,
    make_readings_at_light,
)
from tests.compare import read_csv_report


def test_rerun_replaces_completed_and_failed_runs(spark, tmp_path, monkeypatch):
    initial_reports = publish_reports(
        make_run_from_counts(spark, [(20, 20), (0, 20)]), str(tmp_path)
    )
    unflagged_run = make_run_from_counts(spark, [(0, 25)])
    with monkeypatch.context() as patch:
        patch.setattr(
            report_run.summaries,
            "tier_counts",
            lambda ranked: initial_reports.read(report_run.TIER_SUMMARY_REPORT),
        )
        with pytest.raises(RuntimeError, match="disagree on the ranked lights"):
            publish_reports(unflagged_run, str(tmp_path))
    assert published_reports(spark, str(tmp_path)).counts == initial_reports.counts

    publish_reports(unflagged_run, str(tmp_path))
    current_reports = published_reports(spark, str(tmp_path))
    assert current_reports.counts == {
        "total_rows": 25,
        "eligible_rows": 25,
        "matched_rows": 25,
        "matched_assets": 1,
        "flagged_assets": 0,
    }
    assert {path.name for path in tmp_path.iterdir() if "edition" not in path.name} == {
        "tables"
    }
    assert [
        row["observation_count"]
        for row in read_csv_report(f"{tmp_path}/tables/{report_run.RANKING_REPORT}")
    ] == ["25"]
    assert initial_reports.read(report_run.MAP_LAYER_REPORT).count() == 1
    assert (
        "tables",
        "top20_underperforming_assets",
        0,
        20,
    ) in current_reports.listing().collect()


def test_reports_recover_from_interrupted_publish_and_rerun_is_idempotent(
    spark, tmp_path, monkeypatch
):
    publish_reports(make_run_from_counts(spark, [(20, 20)]), str(tmp_path))
    second_run = make_run_from_counts(spark, [(30, 30)])
    with stopping_at_move(monkeypatch, 2):
        publish_reports(second_run, str(tmp_path))
    assert not (tmp_path / "tables").exists()

    with monkeypatch.context() as patch:
        patch.delattr(report_run, "write_csv")
        assert published_reports(spark, str(tmp_path)).counts["matched_rows"] == 30
    assert [
        row["observation_count"]
        for row in read_csv_report(f"{tmp_path}/tables/{report_run.RANKING_REPORT}")
    ] == ["30"]
    assert (
        "count: 30"
        in read_csv_report(f"{tmp_path}/figures/{report_run.MAP_LAYER_REPORT}")[0][
            "popup"
        ]
    )

    paths_before = set(tmp_path.rglob("*"))
    assert (
        publish_reports(second_run, str(tmp_path))
        .read(report_run.RANKING_REPORT)
        .count()
        == 1
    )
    assert set(tmp_path.rglob("*")) == paths_before


def test_publish_writes_nothing_when_no_readings_match(spark, tmp_path):
    run = SurveyRun(
        readings(spark, make_readings_at_light(3, 1, 5)),
        make_street_registry(spark, 1),
        Settings(max_distance_ft=50),
    )
    with pytest.raises(InputError, match="No reading lies within 50 ft"):
        publish_reports(run, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "figures").mkdir()
    with pytest.raises(InputError, match="Not written by this library"):
        publish_reports(make_run_from_counts(spark, [(0, 1)]), str(tmp_path))
    assert (tmp_path / "figures").exists() and not (tmp_path / "tables").exists()
