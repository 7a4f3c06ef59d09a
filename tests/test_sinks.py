import math
import random
from collections import Counter

import pytest

from asset_triage.sinks import spans
from asset_triage.sinks.csv_tables import read_csv, write_csv
from asset_triage.sinks.editions import load_current_snapshot, begin_snapshot
from asset_triage.sinks.spans import DataSkippingKey, compute_key_ranges
from tests.builders import make_df


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " ", " 007 ", "a,b", 'say "hi"', '"', '""', "#1", "街灯", "nan"]
    texts += ["two\nlines", "cr\r\nlf", "cr\r", "back\\slash"]
    numbers = [0.1 + 0.2, 1e-300, -math.inf, math.inf, None] * 3
    df = make_df(
        spark,
        list(zip(texts, numbers, texts, strict=True)),
        "first string, number double, last string",
    )
    write_csv(df.coalesce(1), str(tmp_path / "table"))
    assert read_csv(spark, str(tmp_path / "table"), df.schema).collect() == df.collect()


def test_empty_table_keeps_csv_header(spark, tmp_path):
    write_csv(make_df(spark, [], "a int, b string"), str(tmp_path / "table"))
    assert read_csv(spark, str(tmp_path / "table")).columns == ["a", "b"]


def test_writes_are_visible_only_after_snapshot_is_published(spark, tmp_path):
    def stage_snapshot(row_id):
        pending = begin_snapshot(spark, str(tmp_path))
        pending.replace("latest", spark.range(row_id, row_id + 1))
        pending.append("log", spark.range(row_id, row_id + 1))
        return pending

    def read_ids(snapshot):
        return [
            sorted(row.id for row in snapshot.read(name).collect())
            for name in ("latest", "log")
        ]

    with pytest.raises(LookupError):
        load_current_snapshot(spark, str(tmp_path)).read("log")
    first = stage_snapshot(1).publish(note="kept")
    unpublished = stage_snapshot(2)
    assert read_ids(load_current_snapshot(spark, str(tmp_path))) == [[1], [1]]

    stage_snapshot(3).publish()
    current = load_current_snapshot(spark, str(tmp_path))
    assert (read_ids(current), current.facts) == ([[3], [1, 3]], {"note": "kept"})
    assert read_ids(first) == [[1], [1]]
    assert current.superseded_folders() == [
        f"{first.folder}/latest",
        f"{unpublished.folder}/latest",
        f"{unpublished.folder}/log",
    ]
    with pytest.raises(FileExistsError):
        unpublished.publish()


def test_appends_are_compacted_incrementally(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spans, "WRITES_PER_MERGE", 2)
    for write_count in range(1, 10):
        pending = begin_snapshot(spark, str(tmp_path))
        pending.append(
            "log", spark.range(write_count, write_count + 1, numPartitions=1)
        )
        log_df = pending.publish().read("log")
        assert (
            len({file.rpartition("/")[0] for file in log_df.inputFiles()})
            == write_count.bit_count()
        )
    assert sorted(row.id for row in log_df.collect()) == list(range(1, 10))


def test_failed_run_rolls_back_only_its_own_writes(spark, tmp_path):
    other_pending = begin_snapshot(spark, str(tmp_path))
    other_pending.replace("table", spark.range(1))
    with pytest.raises(ZeroDivisionError), begin_snapshot(
        spark, str(tmp_path)
    ) as pending:
        pending.replace("table", spark.range(1))
        pending.publish(share=1 / 0)
    assert [path.name for path in tmp_path.iterdir()] == [other_pending.subfolder]


def test_key_ranges_isolate_hot_keys_and_group_sparse_keys():
    counts = {-3: 1, 1: 4, 2: 50, 3: 6, 5: 4, 6: 1, 7: 10, 9: 2}
    assert compute_key_ranges(counts, 10) == [
        (-3, 1, 5),
        (2, 2, 50),
        (3, 5, 10),
        (6, 6, 1),
        (7, 7, 10),
        (9, 9, 2),
    ]
    assert compute_key_ranges({}, 10) == []


def test_reads_by_key_stay_correct_after_appends_compactions_and_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spans, "WRITES_PER_MERGE", 2)
    monkeypatch.setattr(spans, "SPAN_BYTES", 8 * 2 * 6)
    rng, expected_log, expected_latest = random.Random(0), [], []
    for load_id, row_count in enumerate([25, 6, 0, 3, 25, 12]):
        rows = [(round(rng.gauss(load_id, 4)), load_id) for _ in range(row_count)]
        skipping_key = DataSkippingKey("day", Counter(day for day, _ in rows))
        expected_log, expected_latest = (
            expected_log + rows,
            [row for row in expected_latest if row[0] not in skipping_key.rows] + rows,
        )
        with begin_snapshot(spark, str(tmp_path)) as pending:
            pending.append(
                "log", make_df(spark, rows, "day int, load int"), by=skipping_key
            )
            pending.replace(
                "latest", make_df(spark, rows, "day int, load int"), by=skipping_key
            )
            pending.publish()
        snapshot, lookup_keys = load_current_snapshot(spark, str(tmp_path)), rng.sample(
            range(-5, 10), 4
        )
        for name, expected in (("log", expected_log), ("latest", expected_latest)):
            assert sorted(snapshot.read(name).collect()) == sorted(expected)
            assert sorted(snapshot.read(name, lookup_keys).collect()) == sorted(
                row for row in expected if row[0] in lookup_keys
            )
    # The five non-empty writes trigger two compactions; the second merges two levels at once.
    assert len(list(tmp_path.glob("*/log-merged"))) == 2
    assert (
        len(snapshot.read("log", [3]).inputFiles())
        <= 2
        < len(snapshot.read("log").inputFiles())
    )
