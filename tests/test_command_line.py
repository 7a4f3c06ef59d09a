import json

import pyarrow.parquet as pq
import pytest

from asset_triage.__main__ import main
from tests.builders import workbook
from tests.compare import assert_same_table, read_csv_report

SURVEYS = {
    "a.csv": "Latitude,Longitude,Lux_mean,Lux_mean_capped,low_performance\n1,2,0,0,1\n1,2,x,0,1\n",
    "b.csv": "low_performance,Longitude,Latitude,Lux_mean,Lux_mean_capped\n1,2,1,0,0\n0,9,9,5,5\n",
    "c.csv": "Latitude,Longitude,Lux_mean\n1,2,0\n",
}


@pytest.fixture
def report_command(spark, tmp_path):
    (tmp_path / "surveys").mkdir()
    for name, text in SURVEYS.items():
        (tmp_path / "surveys" / name).write_text(text)
    city_rows = [["FACILITYID", "lat_", "long_"], [' 07,"a"', 1, 2]]
    roadway_rows = [["ASSETID", "lat_", "long_", "SUBTYPE"], [1, 9, 9, "Service Meter"]]
    (tmp_path / "city.xlsx").write_bytes(workbook(city_rows))
    (tmp_path / "roads.xlsx").write_bytes(workbook(roadway_rows))
    paths = {
        "readings": "surveys",
        "streetlights": "city.xlsx",
        "roadway-lights": "roads.xlsx",
        "output-dir": "out",
    }
    return [
        "report",
        *[f"--{option}={tmp_path / name}" for option, name in paths.items()],
    ]


def test_generates_report_from_folders_with_custom_settings(report_command, capsys):
    main([*report_command, "--min-observations=2", "--reference-map=map.pdf"])

    counts = json.loads(capsys.readouterr().out)
    output_dir = counts.pop("reports")
    assert counts == {
        "total_rows": 4,
        "eligible_rows": 3,
        "matched_rows": 2,
        "matched_assets": 1,
        "flagged_assets": 1,
    }
    assert [
        row["asset_id"]
        for row in read_csv_report(f"{output_dir}/tables/asset_level_ranked")
    ] == [' 07,"a"']
    rejected_files = [
        (row["file_name"], row["missing_columns"])
        for row in read_csv_report(f"{output_dir}/refused_files")
    ]
    assert rejected_files == [("c.csv", "Lux_mean_capped,low_performance")]
    for report in ("validation_template", "asset_risk_summary"):
        metrics = {
            row["metric"]: row["value"] or row["text_value"]
            for row in read_csv_report(f"{output_dir}/tables/{report}")
        }
        assert metrics["min_observations"] == "2.0"
    assert metrics["reference_map_file_provided"] == "yes"

    main(["status", f"--output-dir={output_dir}"])
    assert json.loads(capsys.readouterr().out) == {
        "reports": output_dir,
        "edition": 1,
        **counts,
    }


def test_verify_lists_corrupt_reports_and_rerun_repairs_them(
    report_command, tmp_path, capsys
):
    report_args = [*report_command, "--min-observations=2"]
    verify_args = ["status", f"--output-dir={tmp_path / 'out'}", "--verify"]

    def find_largest_part_file(name):
        return max(
            (tmp_path / "out").glob(f"*/{name}/*.csv"),
            key=lambda path: path.stat().st_size,
        )

    def edit_report(name, old, new, keep_crc=False):
        part_file = find_largest_part_file(name)
        part_file.write_text(part_file.read_text().replace(old, new))
        if not keep_crc:
            part_file.with_name(f".{part_file.name}.crc").unlink()

    main(report_args)
    main(verify_args)
    # Corrupt each report in a different way.
    edit_report("asset_level_ranked", "Critical", "Low")
    edit_report("severity_tier_summary", "asset_count", "lights")
    edit_report("asset_source_summary", "city", "town", keep_crc=True)
    find_largest_part_file("map_center").unlink()
    with pytest.raises(SystemExit, match="1"):
        main(verify_args)
    changed_reports = "asset_level_ranked (changed), severity_tier_summary (changed), asset_source_summary (changed)"
    assert capsys.readouterr().err.endswith(
        f"Not as published: {changed_reports}, map_center (missing)\n"
    )

    main(report_args)
    main(verify_args)


def test_invalid_input_exits_with_single_line_error(report_command, capsys):
    with pytest.raises(SystemExit, match="1"):
        main([*report_command, "--max-distance-ft=-5"])
    assert (
        capsys.readouterr().err
        == "asset_triage: max_distance_ft must be 0 or more, not -5.0\n"
    )


def test_reports_error_for_missing_path_or_no_valid_files(
    report_command, tmp_path, capsys
):
    (tmp_path / "bare").mkdir()
    expected_errors = {
        "nowhere": "Path does not exist",
        "bare": "No reading lies within",
        "surveys/c.csv": "No reading lies",
    }
    for name, message in expected_errors.items():
        with pytest.raises(SystemExit, match="1"):
            main([*report_command, f"--readings={tmp_path / name}"])
        assert message in capsys.readouterr().err.splitlines()[-1]


def test_runs_listed_query_by_name(spark, data_dir, expected, tmp_path, capsys):
    main(["list"])
    assert "upstream_rule_audit" in [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ]
    main(
        [
            "query",
            "upstream_rule_audit",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert_same_table(
        pq.read_table(tmp_path / "audit"), expected.table("upstream_rule_audit")
    )


def test_strict_mode_requires_both_inventories(report_command, tmp_path, capsys):
    (tmp_path / "roads.xlsx").write_bytes(b"made up, and no workbook")
    with pytest.raises(SystemExit, match="1"):
        main([*report_command, "--strict"])
    assert capsys.readouterr().err.endswith(
        "The upload is not ready: traffic_roadway_light (no_usable_file)\n"
    )
    assert not (tmp_path / "out").exists()


def test_archive_ingests_each_file_only_once(report_command, tmp_path, capsys):
    for _ in range(2):
        main(["archive", report_command[1], f"--archive-dir={tmp_path / 'archive'}"])
        counts = json.loads(capsys.readouterr().out)
        assert [
            counts[name]
            for name in ("files", "refused_files", "records", "eligible_records")
        ] == [3, 1, 4, 3]
    with pytest.raises(SystemExit, match="1"):
        main(["status", f"--output-dir={tmp_path / 'archive'}"])
    assert "No reports are published" in capsys.readouterr().err
