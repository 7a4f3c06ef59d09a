import shutil
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from asset_triage import InputError, Matcher
from asset_triage.operators.spatial import cells
from asset_triage.queries import streams
from asset_triage.queries.inputs import load_reading_files, load_registry
from asset_triage.sinks import spans
from asset_triage.sinks.editions import Draft, load_current_snapshot
from asset_triage.streaming import files
from asset_triage.streaming import readings as jobs
from asset_triage.streaming.backfill import run_available_now, table_as_stream
from tests.builders import (
    LARGE_DATA_CONF,
    STREETLIGHT_SCHEMA,
    make_df,
    make_registry_at_offsets,
    latitude_north,
    make_reading,
    session_settings,
    make_street_registry,
    make_readings_at_light,
)

SURVEY_FILE = """Latitude,Longitude,Lux_mean,Lux_mean_capped,low_performance
10,20,1,1,0
11,20,1,1,0
50,20,1,1,0
10,20,ERR,1,0
"""


class StreamHarness:
    """A job's inbox and tables. Every `run` is a restart."""

    def __init__(self, spark, folder, job, schema=jobs.READING_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.schema = schema
        self.matcher = Matcher(make_street_registry(spark, 2))

    def deliver(self, rows):
        make_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            str(self.folder / "inbox"), mode="append"
        )
        return self

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(
            str(self.folder / "inbox")
        )

    def run(self):
        run_available_now(
            self.job(self.stream(), self.matcher, str(self.folder / "tables"))
        )
        return load_current_snapshot(self.spark, str(self.folder / "tables"))


def rows_of(edition, table, *columns):
    return sorted(edition.read(table).select(*columns).collect())


@pytest.mark.parametrize(
    ("job", "after_publishing"),
    [
        (jobs.keep_counters, False),
        (jobs.keep_counters, True),
        (jobs.keep_counters_in_state, True),
    ],
)
def test_a_stop_within_a_batch_neither_loses_nor_doubles_a_row(
    spark, tmp_path, monkeypatch, job, after_publishing
):
    feed = StreamHarness(spark, tmp_path, job)
    feed.deliver(make_readings_at_light(0, 1, 3)).run()
    publish = Draft.publish

    def stop(draft, **facts):
        if after_publishing:
            publish(draft, **facts)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Draft, "publish", stop)
        feed.deliver(make_readings_at_light(0, 2, 2)).run()
    edition = feed.deliver(make_readings_at_light(1, 0, 1)).run()
    counters = rows_of(
        edition, jobs.COUNTERS, "asset_id", "observation_count", "low_performance_count"
    )
    assert counters == [("0", 5, 3), ("1", 1, 0)]


def test_a_stream_refuses_to_resume_on_another_basis_or_without_its_progress(
    spark, tmp_path
):
    feed = StreamHarness(spark, tmp_path / "first", jobs.keep_counters)
    feed.deliver(make_readings_at_light(0, 1, 1)).run()
    shutil.copytree(
        tmp_path / "first", tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(InputError, match="no record of what a stream has read"):
        StreamHarness(spark, tmp_path / "copy", jobs.keep_counters).run()
    for feed.matcher in (
        Matcher(feed.matcher.registry, 50),
        Matcher(make_street_registry(spark, 3)),
    ):
        with pytest.raises(InputError, match="another registry or tolerance"):
            feed.run()


def test_the_ranking_waits_for_a_match_and_then_moves_both_ways(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path, jobs.keep_ranking)
    assert (
        jobs.RANKING not in feed.deliver(make_readings_at_light(9, 1, 1)).run().tables
    )
    edition = feed.deliver(
        make_readings_at_light(0, 10, 20) + make_readings_at_light(1, 4, 20)
    ).run()
    assert rows_of(edition, jobs.TOP_FLAGGED, "rank", "asset_id") == [(1, "0")]
    edition = feed.deliver(make_readings_at_light(0, 0, 80)).run()
    assert rows_of(edition, jobs.RANKING, "rank_overall", "asset_id") == [
        (1, "1"),
        (2, "0"),
    ]
    assert rows_of(edition, jobs.TOP_FLAGGED, "rank") == []


def test_a_late_reading_corrects_its_hour_and_a_resent_one_does_not(spark, tmp_path):
    def at(year, reading_id, **others):
        return make_reading(
            reading_id=reading_id,
            recorded_at=datetime(year, 1, 1, 5, 59, 59, tzinfo=UTC),
            **others,
        )

    feed = StreamHarness(spark, tmp_path, jobs.keep_progress)
    feed.deliver(
        [
            at(2020, 1, lux=0),
            at(2020, 1, lux=0),
            at(2025, 2),
            at(2025, 3, device_id=None),
        ]
    ).run()
    resent = at(2020, 1, lux="-0.0", delivered_on=date(2026, 1, 1))
    late = at(2020, 4, latitude=50, low=1)
    edition = feed.deliver([resent, late]).run()
    hours = rows_of(
        edition, jobs.HOURS, "reading_count", "low_performance_count", "matched_count"
    )
    assert hours == [(1, 0, 1), (2, 1, 1)]


def test_a_few_resent_readings_do_not_shuffle_their_whole_hour(
    spark, tmp_path, monkeypatch
):
    compared, unseen = [], jobs._unseen

    def watched(arrived, seen, *more):
        compared.append(seen.count() if seen else 0)
        return unseen(arrived, seen, *more)

    monkeypatch.setattr(jobs, "_unseen", watched)
    hour = [make_reading(reading_id=number) for number in range(1000)]
    feed = StreamHarness(spark, tmp_path, jobs.keep_progress)
    feed.deliver(hour).run()
    edition = feed.deliver(
        [*hour[::100], make_reading(reading_id=7, low=1), make_reading(reading_id=1000)]
    ).run()
    assert rows_of(
        edition, jobs.HOURS, "reading_count", "low_performance_count", "matched_count"
    ) == [(1002, 1, 1002)]
    assert 11 <= sum(compared) <= 100


def test_progress_cleans_each_arrival_once(spark, tmp_path, monkeypatch):
    cleaned = spark.sparkContext.accumulator(0)
    clean = jobs.clean_readings

    def tally(value):
        cleaned.add(1)
        return value

    monkeypatch.setattr(
        jobs,
        "clean_readings",
        lambda raw: clean(raw.withColumn("lux_mean", F.udf(tally)("lux_mean"))),
    )
    feed = StreamHarness(spark, tmp_path, jobs.keep_progress)
    for first in (0, 50):
        edition = feed.deliver(
            [make_reading(reading_id=first + number) for number in range(100)]
        ).run()
    assert rows_of(edition, jobs.HOURS, "reading_count") == [(150,)]
    assert cleaned.value == 200


def test_progress_spreads_a_stuck_clock_evenly_also_once_it_is_remembered(
    spark, tmp_path, monkeypatch
):
    sizes, in_time_ranges = [], jobs._in_time_ranges

    def watched(*arguments):
        ranged = in_time_ranges(*arguments)
        sizes.append(
            [
                rows
                for _, rows in ranged.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return ranged

    def drive(day):
        start = datetime(2025, 3, day, tzinfo=UTC)
        return [
            make_reading(device_id=2, recorded_at=start + timedelta(minutes=step))
            for step in range(1000)
        ]

    monkeypatch.setattr(jobs, "_in_time_ranges", watched)
    monkeypatch.setattr(jobs, "_LEAST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(jobs, "_MOST_ROWS_PER_TASK", 400)
    stuck = [make_reading(reading_id=number) for number in range(4000)]
    feed = StreamHarness(spark, tmp_path, jobs.keep_progress)
    feed.deliver(stuck + drive(1)).run()
    edition = feed.deliver(stuck[:300] + drive(2)).run()
    assert (
        sum(count for (count,) in rows_of(edition, jobs.HOURS, "reading_count")) == 6000
    )
    assert len(sizes) == 2 and all(
        len(batch) > 8 and max(batch) < 500 for batch in sizes
    )


def test_progress_takes_null_ids_early_dates_and_batches_in_which_nothing_counts(
    spark, tmp_path
):
    early = make_reading(
        reading_id=None, recorded_at=datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    )
    feed = StreamHarness(spark, tmp_path, jobs.keep_progress)
    assert (
        rows_of(
            feed.deliver([make_reading(device_id=None)]).run(),
            jobs.HOURS,
            "reading_count",
        )
        == []
    )
    for batch in (
        [early, early],
        [make_reading(recorded_at=None)],
        [make_reading(lux="ERR")],
        [early, make_reading()],
    ):
        edition = feed.deliver(batch).run()
    assert rows_of(edition, jobs.HOURS, "reading_count") == [(1,), (1,)]


def test_alerts_alternate_and_a_decided_delivery_cannot_be_reopened(spark, tmp_path):
    def delivery(day, low, total):
        return make_readings_at_light(0, low, total, delivered_on=date(2025, 1, day))

    feed = StreamHarness(spark, tmp_path, jobs.log_flag_changes)
    feed.deliver(delivery(1, 10, 10) + delivery(2, 0, 10) + delivery(3, 0, 20)).run()
    edition = feed.deliver(delivery(4, 0, 1) + delivery(5, 9, 9)).run()
    alerts = rows_of(
        edition, jobs.ALERTS, "delivered_on", "change", "observation_count"
    )
    assert [(day.day, change, count) for day, change, count in alerts] == [
        (2, "raised", 20),
        (3, "cleared", 40),
        (5, "raised", 50),
    ]
    with pytest.raises(StreamingQueryException, match="were decided"):
        feed.deliver(delivery(5, 0, 50)).run()


def test_each_file_ends_up_in_the_ledger_and_each_record_in_one_place(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path, files.ingest_files, files.FILE_SCHEMA)
    feed.deliver(
        [(1, "a.csv", None, SURVEY_FILE), (2, "b.csv", None, "Latitude\n1\n")]
    ).run()
    edition = feed.deliver(
        [(3, "a.csv", None, SURVEY_FILE), (4, "c.csv", None, None)]
    ).run()
    counts = ["record_count", "rejected_count", "matched_count", "unmatched_count"]
    assert rows_of(edition, files.LEDGER, "file_id", "status", *counts) == [
        (1, "ok", 4, 1, 2, 1),
        (2, "missing_columns", 0, 0, 0, 0),
        (3, "ok", 4, 1, 2, 1),
        (4, "unreadable", 0, 0, 0, 0),
    ]
    assert rows_of(edition, files.MATCHES, "file_id", "asset_index") == [
        (1, 0),
        (1, 1),
        (3, 0),
        (3, 1),
    ]
    assert rows_of(edition, files.REJECTED_RECORDS, "file_id", "raw_value") == [
        (1, "ERR"),
        (3, "ERR"),
    ]
    assert rows_of(edition, files.REFUSED_FILES, "file_id", "csv_text") == [
        (2, "Latitude\n1\n"),
        (4, None),
    ]


def test_the_ledger_of_the_given_files_equals_one_pass(spark, data_dir):
    scan = load_reading_files(spark, data_dir)
    outcomes = Matcher(load_registry(spark, data_dir)).outcomes(scan.rows).collect()
    kinds = Counter(
        (row.file_id, row.eligible, row.asset_index is not None) for row in outcomes
    )
    expected = []
    for file_id, name, status in scan.verdicts.select(
        "file_id", "file_name", "status"
    ).collect():
        counts = [
            kinds[file_id, False, False],
            kinds[file_id, True, True],
            kinds[file_id, True, False],
        ]
        expected.append((file_id, name, status, sum(counts), *counts))
    assert sorted(streams.stream_file_ingest(spark, data_dir).collect()) == sorted(
        expected
    )


def test_files_dropped_into_a_folder_are_each_taken_once(spark, tmp_path):
    uploads = tmp_path / "uploads"
    tables = str(tmp_path / "tables")
    matcher = Matcher(make_street_registry(spark, 1))
    uploads.mkdir()
    (uploads / "relevé [2].csv").write_text(SURVEY_FILE)
    run_available_now(files.watch_uploads(spark, str(uploads), matcher, tables))
    (uploads / "a+b.csv").write_text(SURVEY_FILE + "10,20,1,1,0\n" * 99)
    (uploads / "blank.csv").touch()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        files.ingest_folder(spark, str(uploads), matcher, tables, files_at_once=1)
    ledger = rows_of(
        load_current_snapshot(spark, tables),
        files.LEDGER,
        "file_id",
        "file_name",
        "status",
        "matched_count",
    )
    assert ledger == [
        (1, "relevé [2].csv", "ok", 1),
        (2, "a+b.csv", "ok", 100),
        (3, "blank.csv", "unreadable", 0),
    ]


def test_a_table_streams_in_batches_of_bounded_size(spark, tmp_path):
    spark.range(6, numPartitions=1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "table")
    )
    two_files = 2 * max(
        file.stat().st_size for file in tmp_path.glob("table/*.parquet")
    )
    batches = []
    writer = table_as_stream(
        spark, str(tmp_path / "table"), "id bigint", two_files
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch, _: batches.append([row.id for row in batch.collect()])
    )
    run_available_now(writer.option("checkpointLocation", str(tmp_path / "progress")))
    assert [len(batch) for batch in batches] == [2, 2, 2]
    assert sorted(id_ for batch in batches for id_ in batch) == list(range(6))


def test_the_state_store_resumes_whatever_plan_the_matching_takes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_CAPACITY", 1)
    feed = StreamHarness(spark, tmp_path, jobs.keep_counters_in_state)
    feed.matcher = Matcher(make_registry_at_offsets(spark, 0, 30, 5000))
    assert feed.matcher.index.cells.has_crowded_cells
    for settings, places in [
        ({}, [0, 5000]),
        (LARGE_DATA_CONF, [10, 20]),
        ({}, [25, 4990, 900]),
    ]:
        with session_settings(spark, settings):
            edition = feed.deliver(
                [make_reading(latitude_north(feet)) for feet in places]
            ).run()
    assert rows_of(edition, jobs.COUNTERS, "asset_id", "observation_count") == [
        ("0", 2),
        ("1", 2),
        ("2", 2),
    ]
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/tables/_stream").count() == 3
    )


def test_a_batch_opens_and_rewrites_only_the_spans_that_it_touches(
    spark, tmp_path, monkeypatch
):
    def on(day):
        return make_readings_at_light(
            day - 1,
            0,
            1,
            reading_id=day,
            recorded_at=datetime(2025, 1, day, tzinfo=UTC),
        )

    monkeypatch.setattr(jobs, "LIGHTS_PER_BUCKET", 1)
    monkeypatch.setattr(spans, "SPAN_BYTES", 1)
    first_day = (date(2025, 1, 1) - date(1970, 1, 1)).days
    cases = [
        (jobs.keep_progress, jobs.HOURS, first_day),
        (jobs.keep_counters, jobs.COUNTERS, 0),
    ]
    for job, table, untouched in cases:
        feed = StreamHarness(spark, tmp_path / table, job)
        feed.deliver(on(1) + on(2)).run()
        others = {
            file: file.read_bytes()
            for file in feed.folder.glob(f"tables/*/*/span={untouched}/*.parquet")
        }
        for file in others:
            file.write_bytes(b"damaged by the test, so that opening it would fail")
        edition = feed.deliver([row | {"reading_id": 3} for row in on(2)]).run()
        for file, content in others.items():
            file.write_bytes(content)
        count = "reading_count" if table == jobs.HOURS else "observation_count"
        assert others and rows_of(edition, table, count) == [(1,), (2,)]


def test_thin_days_share_a_file_and_a_new_day_opens_no_history(spark, tmp_path):
    def on(day):
        return make_reading(
            reading_id=day,
            recorded_at=datetime(2025, 1, 1, tzinfo=UTC) + timedelta(day),
        )

    feed = StreamHarness(spark, tmp_path, jobs.keep_progress)
    feed.deliver(list(map(on, range(200)))).run()
    history = {
        file: file.read_bytes() for file in tmp_path.glob("tables/*/*/*/*.parquet")
    }
    assert len(history) == 2
    for file in history:
        file.write_bytes(b"damaged by the test, so that opening it would fail")
    feed.deliver([on(200)]).run()
    for file, content in history.items():
        file.write_bytes(content)
    edition = feed.deliver([on(7), on(8) | {"reading_id": -1}]).run()
    assert Counter(rows_of(edition, jobs.HOURS, "reading_count")) == {
        (1,): 200,
        (2,): 1,
    }


def test_entry_points_resume_from_their_output_folder(spark, data_dir, tmp_path):
    shutil.copy(f"{data_dir}/roadway_lights.parquet", tmp_path)
    make_df(spark, [(1, "a", "10", "20")], STREETLIGHT_SCHEMA).write.parquet(
        f"{tmp_path}/streetlights.parquet"
    )

    def after(rows):
        make_df(spark, rows, jobs.READING_SCHEMA).write.parquet(
            f"{tmp_path}/lux_readings.parquet", mode="append"
        )
        queries = (streams.stream_ranked_assets, streams.stream_flag_changes)
        return [
            query(spark, str(tmp_path), f"{tmp_path}/{query.__name__}")
            for query in queries
        ]

    unmatched = after(make_readings_at_light(5, 1, 1))
    assert [result.collect() for result in unmatched] == [[], []]
    for earlier, result in zip(
        unmatched,
        after(make_readings_at_light(0, 20, 20, delivered_on=date(2026, 1, 1))),
        strict=True,
    ):
        assert result.dtypes == earlier.dtypes and [
            row.observation_count for row in result.collect()
        ] == [20]
