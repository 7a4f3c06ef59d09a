"""Detect GPS jumps and dark road stretches in each device's track.

A single device can produce a large share of all readings, so no window spans a whole track. Tracks are
partitioned into hourly buckets (the `leg` column), each padded with the GPS fixes just outside its
boundaries. Deduplication and the lookup of adjacent fixes share one shuffle into these buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from asset_triage.functions.clock import MICROS_PER_SECOND, period_number
from asset_triage.functions.geo import distance_ft
from asset_triage.functions.sql import double_literal
from asset_triage.operators.cleaning import MEASURED_FIELDS, clean_readings
from asset_triage.operators.registry import ASSET_KEY
from asset_triage.operators.spatial.nearest import AssetIndex
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import build_hot_key_filter

_TIME_BUCKET_SECONDS = 3600
_TRACK_PARTITION_KEYS = ("device_id", "leg")
_TRACK_WINDOW = "OVER (PARTITION BY device_id, leg ORDER BY at)"
# Hot key threshold: a single task can easily handle a bucket with fewer readings than this.
_CROWDED_LEG_ROWS = 100_000


def gps_jump_audit(
    run: SurveyRun, max_speed_fps: float = 150.0, max_gap_seconds: int = 60
) -> DataFrame:
    """Return outlier GPS fixes, each with the light it was matched to, if any.

    A fix is an outlier if the implied speeds from the previous fix and to the next fix both exceed
    `max_speed_fps`, while the speed directly between those two does not.
    """

    def exceeds_max_speed(earlier: str, later: str) -> str:
        return f"{_feet(earlier, later)} / {_seconds_between(earlier, later)} > {double_literal(max_speed_fps)}"

    jumps = (
        _get_fixes_with_neighbours(run.raw, max_gap_seconds)
        .filter(
            f"{exceeds_max_speed('before', 'fix')} AND {exceeds_max_speed('fix', 'after')} AND NOT {exceeds_max_speed('before', 'after')}"
        )
        .selectExpr(
            "device_id",
            "timestamp_micros(fix.at) AS recorded_at",
            "fix.latitude",
            "fix.longitude",
            f"least({_feet('before', 'fix')}, {_feet('fix', 'after')}) AS offset_ft",
        )
    )
    index = AssetIndex(run.registry, run.settings.max_distance_ft, carry=ASSET_KEY)
    return index.nearest(checkpoint(jumps), keep_unmatched=True).select(
        *jumps.columns, *ASSET_KEY
    )


def dark_road_stretches(
    run: SurveyRun,
    min_span_ft: float = 300.0,
    link_ft: float = 100.0,
    max_gap_seconds: int = 60,
) -> DataFrame:
    """Find stretches of consecutive low-lux fixes with endpoints at least `min_span_ft` apart, with or without lights."""
    meets_min_span = f"{_feet('first', 'last')} >= {double_literal(min_span_ft)}"
    low_lux_fixes = checkpoint(
        _find_low_lux_fixes(run.raw, meets_min_span, link_ft, max_gap_seconds)
    )

    # A stretch that continues into a bucket has a null start there. Forward-fill the latest start from earlier buckets.
    preceding_window = "OVER (PARTITION BY device_id ORDER BY leg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    previous_starts = summarize(
        low_lux_fixes, _TRACK_PARTITION_KEYS, began="max(began)"
    ).selectExpr(*_TRACK_PARTITION_KEYS, f"max(began) {preceding_window} AS carried")

    def aggregate_by_stretch(segments: DataFrame, **aggregations: str) -> DataFrame:
        return summarize(
            segments.join(previous_starts, list(_TRACK_PARTITION_KEYS)),
            ["device_id", "coalesce(began, carried) AS chain"],
            **aggregations,
        )

    # Aggregate endpoints and length separately so they are shuffled once per bucket and the per-light rows stay narrow.
    segment_keys = [*_TRACK_PARTITION_KEYS, "began"]
    endpoint = "struct(at, latitude, longitude)"
    partial_aggs = {
        "first": f"min({endpoint})",
        "last": f"max({endpoint})",
        "fix_count": "count(1)",
        "length_ft": "sum(link_ft)",
    }
    final_aggs = {
        "first": "min(first)",
        "last": "max(last)",
        "fix_count": "sum(fix_count)",
        "length_ft": "sum(length_ft)",
    }
    stretches = aggregate_by_stretch(
        summarize(low_lux_fixes, segment_keys, **partial_aggs), **final_aggs
    ).filter(meets_min_span)
    matched = run.matcher.index.nearest(
        low_lux_fixes.select(*segment_keys, "latitude", "longitude"),
        keep_unmatched=True,
    )
    match_counts = aggregate_by_stretch(
        summarize(
            matched,
            [*segment_keys, "asset_index"],
            unmatched_fixes="count_if(asset_index IS NULL)",
        ),
        unmatched_fixes="sum(unmatched_fixes)",
        assets_passed="count(DISTINCT asset_index)",
    )
    return stretches.join(match_counts, ["device_id", "chain"]).selectExpr(
        "device_id",
        "timestamp_micros(first.at) AS started_at",
        "timestamp_micros(last.at) AS ended_at",
        "first.latitude AS start_latitude",
        "first.longitude AS start_longitude",
        "last.latitude AS end_latitude",
        "last.longitude AS end_longitude",
        "fix_count",
        "length_ft",
        "unmatched_fixes",
        "assets_passed",
    )


def _find_low_lux_fixes(
    raw: DataFrame, meets_min_span: str, link_ft: float, max_gap_seconds: int
) -> DataFrame:
    """Return low-lux fixes with the distance from the previous fix (`link_ft`) and the stretch start time (`began`).

    `began` is null if the stretch started in an earlier bucket. A stretch whose `first` and `last` fixes are
    both known within one bucket is dropped unless it satisfies `meets_min_span`. The last stretch in a
    bucket is always kept because it may continue into the next.
    """
    step_distance = _feet("before", "fix")
    return (
        _get_fixes_with_neighbours(raw, max_gap_seconds, "low")
        .filter("fix.low > 0")
        .selectExpr(
            "*",
            f"if(before.low > 0 AND {step_distance} <= {double_literal(link_ft)}, {step_distance}, NULL) AS link_ft",
        )
        .selectExpr(
            "*",
            f"last_value(if(link_ft IS NULL, fix, NULL)) IGNORE NULLS {_TRACK_WINDOW} AS first",
            f"if(lead(link_ft IS NULL) {_TRACK_WINDOW}, fix, NULL) AS ending",
        )
        .selectExpr(
            "*", f"coalesce(ending, lead(ending) IGNORE NULLS {_TRACK_WINDOW}) AS last"
        )
        .filter(f"first IS NULL OR last IS NULL OR {meets_min_span}")
        .selectExpr(
            *_TRACK_PARTITION_KEYS,
            "first.at AS began",
            "at",
            "fix.latitude",
            "fix.longitude",
            "link_ft",
        )
    )


def _get_fixes_with_neighbours(
    raw: DataFrame, max_gap_seconds: int, *extra_fields: str
) -> DataFrame:
    """Return one `fix` per device and timestamp, with the previous (`before`) and next (`after`) fixes.

    An adjacent fix is null if it is more than `max_gap_seconds` away. Readings with the same timestamp
    are deduplicated by keeping the first when ordered by latitude, longitude and `extra_fields`.
    """
    fields = ("latitude", "longitude", *extra_fields)
    return (
        _deduplicate_by_timestamp(
            _partition_by_time_bucket(raw, max_gap_seconds, fields), fields
        )
        .selectExpr(
            *_TRACK_PARTITION_KEYS, "at", f"struct({', '.join(fields)}, at) AS fix"
        )
        .selectExpr(
            "*",
            f"lag(fix) {_TRACK_WINDOW} AS before",
            f"lead(fix) {_TRACK_WINDOW} AS after",
        )
        .filter(f"leg = {_time_bucket_at_offset(0)}")
        .selectExpr(
            *_TRACK_PARTITION_KEYS,
            "at",
            "fix",
            f"if({_seconds_between('before', 'fix')} <= {max_gap_seconds}, before, NULL) AS before",
            f"if({_seconds_between('fix', 'after')} <= {max_gap_seconds}, after, NULL) AS after",
        )
    )


def _partition_by_time_bucket(
    raw: DataFrame, max_gap_seconds: int, fields: Sequence[str]
) -> DataFrame:
    """Select `fields` from the eligible readings and repartition them by device and time bucket.

    Each reading is replicated to every bucket within `max_gap_seconds` of its timestamp.

    A stuck clock or repeated re-sends can put an unbounded number of readings in one bucket. Only these
    hot keys are deduplicated before repartitioning, so that no single task receives all their rows.
    """
    bucketed = (
        raw.filter("device_id IS NOT NULL AND recorded_at IS NOT NULL")
        .selectExpr("device_id", "unix_micros(recorded_at) AS at", *MEASURED_FIELDS)
        .selectExpr("*", f"{_time_bucket_at_offset(0)} AS leg")
    )

    def select_eligible(df: DataFrame) -> DataFrame:
        return (
            clean_readings(df)
            .withColumnRenamed("low_performance", "low")
            .select(*_TRACK_PARTITION_KEYS, "at", *fields)
        )

    is_hot_key = build_hot_key_filter(
        bucketed, _TRACK_PARTITION_KEYS, _CROWDED_LEG_ROWS
    )
    if is_hot_key is None:
        readings = select_eligible(bucketed)
    else:
        deduplicated = _deduplicate_by_timestamp(
            select_eligible(bucketed.filter(is_hot_key)), fields
        )
        readings = select_eligible(bucketed.filter(~is_hot_key)).unionByName(
            deduplicated
        )
    buckets_expr = f"explode(sequence({_time_bucket_at_offset(-max_gap_seconds)}, {_time_bucket_at_offset(max_gap_seconds)})) AS leg"
    return readings.selectExpr("device_id", buckets_expr, "at", *fields).repartition(
        *_TRACK_PARTITION_KEYS
    )


def _deduplicate_by_timestamp(readings: DataFrame, fields: Sequence[str]) -> DataFrame:
    return summarize(
        readings,
        [*_TRACK_PARTITION_KEYS, "at"],
        least=f"min(struct({', '.join(fields)}))",
    ).select(*_TRACK_PARTITION_KEYS, "at", "least.*")


def _time_bucket_at_offset(seconds: int) -> str:
    return period_number(
        f"timestamp_micros(at + {seconds * MICROS_PER_SECOND})", _TIME_BUCKET_SECONDS
    )


def _feet(start: str, end: str) -> str:
    return distance_ft(
        f"{start}.latitude", f"{start}.longitude", f"{end}.latitude", f"{end}.longitude"
    )


def _seconds_between(earlier: str, later: str) -> str:
    return f"(({later}.at - {earlier}.at) / {MICROS_PER_SECOND})"
