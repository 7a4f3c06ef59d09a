"""Streaming jobs over raw survey readings. Each returns a writer; see `build_batch_writer`.

No job uses a watermark, so late data is always counted. Each job pre-aggregates its micro-batch,
then merges the result into only the affected spans (key ranges) of its published table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from asset_triage.errors import InputError
from asset_triage.functions.clock import period_number, utc_hour
from asset_triage.operators import reports, summaries
from asset_triage.operators.cleaning import (
    MEASURED_FIELDS,
    READING_DEDUP_KEY,
    clean_readings,
)
from asset_triage.operators.matching import Matcher
from asset_triage.operators.registry import ASSET_KEY, with_asset_key
from asset_triage.operators.scoring import (
    aggregate_asset_stats,
    flag_from_counts,
    merge_stats,
    rank_assets,
    score_assets,
)
from asset_triage.operators.validation import require_columns
from asset_triage.scaling.checkpoints import SizedTable, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join, get_shuffle_partitions
from asset_triage.settings import DEFAULT_SETTINGS, Settings
from asset_triage.sinks.editions import Draft, Snapshot
from asset_triage.sinks.files import Folder
from asset_triage.sinks.spans import DataSkippingKey, covering
from asset_triage.streaming.batches import build_batch_writer

MEASURED_SCHEMA = ", ".join(f"{field} string" for field in MEASURED_FIELDS)
READING_SCHEMA = f"reading_id bigint, device_id bigint, recorded_at timestamp, delivered_on date, {MEASURED_SCHEMA}"

# Published table names.
COUNTERS = "counters"
RANKING = "ranking"
TOP_FLAGGED = "top_flagged"
PROFILE = "profile"
HOURS = "hours"
SEEN_READINGS = "seen_readings"
ALERTS = "alerts"

# Counters are stored in buckets of this many lights. Inventories tend to list nearby lights together.
LIGHTS_PER_BUCKET = 100_000

# Seen readings are sorted along each sensor's track, so adjacent rows are similar and compress well.
_TRACK_ORDER = ("hour_no", "device_id", "recorded_at", "reading_id")
_SENSOR_HOUR_KEY = ("device_id", "hour_no")
# `SEEN_READINGS` stores hours as integers because Spark's Parquet timestamps have no statistics for data skipping.
_HOUR_NO = f"{period_number('recorded_at', 3600)} AS hour_no"
# Small batches use few tasks to avoid writing many small files. Large batches scale out as needed.
_LEAST_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 1_000_000
# The bitmasks form a single-hash Bloom filter per sensor-hour: a reading and its duplicates set the same bit.
_NUM_BITMASKS = 4
_BIT_INDEX = f"int(pmod(xxhash64(reading_id, recorded_at), {64 * _NUM_BITMASKS}))"

_SUMS = "sums"
_SUMS_SCHEMA = """asset_index bigint, observation_count bigint, low_performance_count bigint,
    lux_mean_sum double, lux_mean_capped_sum double, distance_ft_sum double"""


def keep_counters(stream: DataFrame, matcher: Matcher, folder: str) -> DataStreamWriter:
    """Maintain the five `COUNTERS` for each matched light."""
    return build_batch_writer(
        _prune_columns(stream),
        matcher,
        folder,
        lambda df, pending: _count(df, pending, matcher),
    )


def incremental_asset_stats(
    stream: DataFrame, matcher: Matcher, folder: str
) -> tuple[DataStreamWriter, DataFrame]:
    """Compute the counters as a streaming aggregation backed by Spark's state store, for use with any sink.

    Returns a writer, which must also be started, and the aggregation. The writer matches each micro-batch
    like a static table, including salting and dense-cell handling, and stages its partial sums in `folder`
    exactly once. The aggregation reads only those sums, so its plan and state are the same for every registry.
    """
    root = Folder(stream.sparkSession, folder)
    root.make(_SUMS)

    def process_batch(batch_df: DataFrame, pending: Draft) -> None:
        target_path = f"{_SUMS}/{pending.number:08d}"
        if not root.exists(target_path):
            aggregate_asset_stats(matcher.matches(batch_df)).write.parquet(
                f"{pending.folder}/{_SUMS}"
            )
            root.move(f"{pending.subfolder}/{_SUMS}", target_path)

    partial_sums = root.spark.readStream.schema(_SUMS_SCHEMA).parquet(
        root.path(_SUMS), recursiveFileLookup=True
    )
    return build_batch_writer(
        _prune_columns(stream), matcher, folder, process_batch
    ), merge_stats(partial_sums)


def keep_counters_in_state(
    stream: DataFrame, matcher: Matcher, folder: str
) -> list[DataStreamWriter]:
    """Publish `incremental_asset_stats` as `COUNTERS`. Start both writers, or run them in the order returned."""

    def upsert_counters(updates_df: DataFrame, pending: Draft) -> None:
        # Checkpoint first: Spark commits state as the batch is consumed, and a join may not consume all of it.
        totals_df, buckets = _checkpoint_with_buckets(updates_df)
        if COUNTERS in pending.tables:
            unchanged_df = (
                pending.read(COUNTERS, buckets)
                .drop(*ASSET_KEY)
                .join(totals_df, "asset_index", "anti")
            )
            totals_df = totals_df.unionByName(unchanged_df)
        _overwrite_buckets(pending, totals_df, buckets, matcher)

    match_writer, counters = incremental_asset_stats(
        stream, matcher, f"{folder}/matching"
    )
    return [
        match_writer,
        build_batch_writer(counters, matcher, folder, upsert_counters).outputMode(
            "update"
        ),
    ]


def rank_counters(
    edition: Snapshot, registry: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score and rank assets from a snapshot's `COUNTERS` table."""
    return rank_assets(
        score_assets(registry, edition.read(COUNTERS).drop(*ASSET_KEY), settings)
    )


def keep_ranking(
    stream: DataFrame,
    matcher: Matcher,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Maintain `RANKING` and `TOP_FLAGGED`. Neither is published until a reading has matched."""

    def process_batch(batch_df: DataFrame, pending: Draft) -> None:
        _count(batch_df, pending, matcher)
        ranked_df = rank_counters(pending, matcher.registry, settings)
        if not ranked_df.isEmpty():
            pending.replace(RANKING, reports.ranked_assets(ranked_df))
            pending.replace(TOP_FLAGGED, reports.top_flagged(ranked_df, settings.top_k))

    return build_batch_writer(_prune_columns(stream), matcher, folder, process_batch)


def keep_profile(stream: DataFrame, matcher: Matcher, folder: str) -> DataStreamWriter:
    """Maintain `PROFILE`: one row with the match funnel and the observed upstream profile."""

    def process_batch(batch_df: DataFrame, pending: Draft) -> None:
        batch_profile = summarize(
            matcher.outcomes(batch_df), [], **summaries.MATCH_PROFILE
        )
        merged_profile = summaries.merge_profiles(
            pending.with_stored(PROFILE, batch_profile)
        )
        pending.replace(PROFILE, summaries.with_profile_percents(merged_profile))

    return build_batch_writer(_prune_columns(stream), matcher, folder, process_batch)


def keep_progress(stream: DataFrame, matcher: Matcher, folder: str) -> DataStreamWriter:
    """Maintain `HOURS`: deduplicated reading counts per sensor and UTC hour.

    Duplicates can arrive arbitrarily late, so every reading must be retained. They are stored in the
    `SEEN_READINGS` table rather than in executor state. Both tables are split into day ranges based on
    size. Each batch reads only the ranges and Parquet pages it overlaps, and shuffles only the stored
    readings that are candidate duplicates.
    """
    group_keys = ["device_id", "hour_start"]
    day_expr = period_number("hour_start", 86400)
    seen_day_expr = "floor(hour_no / 24)"
    # Each reading's contribution to the hourly metrics.
    metrics = {
        "reading_count": "1L",
        "low_performance_count": "low_performance",
        "matched_count": "bigint(asset_index IS NOT NULL)",
    }
    masks = {
        f"mask_{n}": f"bit_or(if(bit DIV 64 = {n}, shiftleft(1L, bit % 64), 0L))"
        for n in range(_NUM_BITMASKS)
    }
    maybe_duplicate = f"getbit(get(array({', '.join(masks)}), int({_BIT_INDEX} DIV 64)), {_BIT_INDEX} % 64) = 1"

    def process_batch(batch_df: DataFrame, pending: Draft) -> None:
        with_hour_df = batch_df.selectExpr("*", _HOUR_NO)
        sensor_hours = measure(
            summarize(
                with_hour_df.selectExpr("*", f"{_BIT_INDEX} AS bit"),
                _SENSOR_HOUR_KEY,
                arrivals="count(1)",
                **masks,
            ),
            days=f"collect_set({seen_day_expr})",
        )
        loads = _estimate_hourly_loads(sensor_hours, list(masks), pending)
        daily_arrivals = Counter()
        daily_sensor_hours = Counter()
        for load in loads:
            daily_arrivals[load.hour_no // 24] += load.arrivals
            daily_sensor_hours[load.hour_no // 24] += load.sensors
        seen = None
        if SEEN_READINGS in pending.tables:
            hour_filter = covering(
                "hour_no", [(load.hour_no, load.hour_no) for load in loads]
            )
            seen = lookup_join(
                pending.read(SEEN_READINGS, daily_arrivals).filter(hour_filter),
                sensor_hours,
                _SENSOR_HOUR_KEY,
            ).filter(maybe_duplicate)
        deduped_df = _unseen(clean_readings(with_hour_df), seen, loads)
        appended_df = pending.append(
            SEEN_READINGS,
            deduped_df,
            by=DataSkippingKey(
                seen_day_expr, daily_arrivals, _TRACK_ORDER, ranged=True
            ),
        )

        matched_df = matcher.index.nearest(appended_df, keep_unmatched=True)
        metric_exprs = [f"{expr} AS {name}" for name, expr in metrics.items()]
        increments_df = matched_df.selectExpr(
            "device_id", f"{utc_hour('recorded_at')} AS hour_start", *metric_exprs
        )
        totals_df = summarize(
            pending.with_stored(HOURS, increments_df, daily_sensor_hours),
            group_keys,
            **{name: f"sum({name})" for name in metrics},
        )
        pending.replace(
            HOURS, totals_df, by=DataSkippingKey(day_expr, daily_sensor_hours)
        )

    valid_stream = _prune_columns(stream, *READING_DEDUP_KEY).filter(
        "device_id IS NOT NULL AND recorded_at IS NOT NULL"
    )
    return build_batch_writer(valid_stream, matcher, folder, process_batch)


def log_flag_changes(
    stream: DataFrame,
    matcher: Matcher,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Append to `ALERTS` whenever a delivery raises or clears a light's flag.

    Batches must contain complete deliveries in `delivered_on` order. Rows dated on or before the last
    processed delivery fail the stream, because alerts cannot be retracted. Resuming with a different
    flag rule also fails the stream.
    """
    flag_rule = {
        "min_observations": settings.min_observations,
        "flag_threshold": settings.flag_threshold,
    }

    def process_batch(batch_df: DataFrame, pending: Draft) -> None:
        if pending.facts.setdefault("flag_rule", flag_rule) != flag_rule:
            raise InputError(
                f"The alerts in {folder} were decided by another rule: {pending.facts['flag_rule']}"
            )
        batch_stats = measure(
            aggregate_asset_stats(
                matcher.matches(batch_df), ["asset_index", "delivered_on"]
            ),
            first="min(delivered_on)",
            last="max(delivered_on)",
            buckets=f"collect_set({_bucket_expr()})",
        )
        if batch_stats.rows:
            min_date = batch_stats.metrics["first"]
            high_water_mark = pending.facts.get("decided_through")
            if high_water_mark and min_date <= date.fromisoformat(high_water_mark):
                raise InputError(
                    f"Rows of {min_date} came after deliveries through {high_water_mark} were decided"
                )
            pending.facts["decided_through"] = batch_stats.metrics["last"].isoformat()

        history = batch_stats.table
        buckets = batch_stats.metrics["buckets"]
        if COUNTERS in pending.tables:
            history = history.unionByName(
                pending.read(COUNTERS, buckets).drop(*ASSET_KEY),
                allowMissingColumns=True,
            )
        pending.append(
            ALERTS, with_asset_key(_flag_changes(history, settings), matcher.registry)
        )
        _overwrite_buckets(pending, merge_stats(history), buckets, matcher)

    return build_batch_writer(
        _prune_columns(stream, "delivered_on"), matcher, folder, process_batch
    )


def _estimate_hourly_loads(
    sensor_hours: SizedTable, mask_cols: Sequence[str], pending: Draft
) -> list[Row]:
    """Return `arrivals`, `sensors` and the estimated `rows` to compare for each hour in a batch, sorted by hour.

    `rows` counts incoming readings plus the stored readings expected to pass the bitmask filter. Stored counts
    come from `HOURS`, so `SEEN_READINGS` is not scanned. `busiest` is the largest row count for one sensor.
    """
    selectivity = f"({' + '.join(f'bit_count({mask})' for mask in mask_cols)}) / {64 * len(mask_cols)} AS share"
    counts_df = sensor_hours.table.selectExpr(
        *_SENSOR_HOUR_KEY, "arrivals", selectivity, "0L AS remembered"
    )
    if HOURS in pending.tables:
        stored_df = pending.read(HOURS, sensor_hours.metrics["days"]).withColumnRenamed(
            "hour_start", "recorded_at"
        )
        counts_df = counts_df.union(
            stored_df.selectExpr("device_id", _HOUR_NO, "0L", "0D", "reading_count")
        )
    row_estimate = "sum(arrivals) + ceil(sum(share) * sum(remembered))"
    by_sensor = summarize(
        counts_df.repartition("hour_no"),
        _SENSOR_HOUR_KEY,
        arrivals="sum(arrivals)",
        rows=row_estimate,
    )
    hourly_aggs = {
        "arrivals": "sum(arrivals)",
        "sensors": "count(1)",
        "rows": "sum(rows)",
        "busiest": "max(rows)",
    }
    # Safe to collect: there is only one row per hour.
    return sorted(
        summarize(
            by_sensor.filter("arrivals > 0"), ["hour_no"], **hourly_aggs
        ).collect()
    )


def _unseen(
    arrived: DataFrame, seen: DataFrame | None, loads: Sequence[Row]
) -> DataFrame:
    """Deduplicate `arrived`, drop rows already in `seen` and partition by time range, in a single shuffle."""
    union_df = arrived.selectExpr("*", "false AS is_seen")
    if seen is not None:
        union_df = union_df.union(seen.selectExpr(*arrived.columns, "true"))
    deduped_df = summarize(
        _in_time_ranges(union_df, loads),
        ["time_range", *READING_DEDUP_KEY],
        is_seen="max(is_seen)",
    )
    return (
        deduped_df.filter("NOT is_seen")
        .selectExpr("*", _HOUR_NO)
        .select(*arrived.columns)
    )


def _in_time_ranges(readings: DataFrame, loads: Sequence[Row]) -> DataFrame:
    """Repartition readings by a `time_range` column that replaces `hour_no`. Duplicates share a partition.

    Evenly sized ranges are derived from `loads`, because `repartitionByRange` would recompute all readings
    to sample them. An hour that spans several ranges is hashed by sensor and minute, which compresses well,
    or by individual reading if a single sensor could fill a task.
    """
    spark = readings.sparkSession
    *offsets, total_rows = accumulate((load.rows for load in loads), initial=0)
    default_partitions = min(
        get_shuffle_partitions(spark), math.ceil(total_rows / _LEAST_ROWS_PER_TASK)
    )
    num_partitions = max(
        default_partitions, math.ceil(total_rows / _MOST_ROWS_PER_TASK), 1
    )
    columns = {
        name: [load[name] for load in loads] for name in ("hour_no", "rows", "busiest")
    } | {"start": offsets}
    loads_df = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )

    salt = f"if(busiest > {_LEAST_ROWS_PER_TASK}, xxhash64(reading_id, recorded_at), {period_number('recorded_at', 60)})"
    position = f"start + pmod(xxhash64(device_id, {salt}), rows)"
    time_range = (
        f"int(({position}) * {num_partitions} DIV {max(total_rows, 1)}) AS time_range"
    )
    joined_df = readings.join(F.broadcast(loads_df), "hour_no", "left")
    return joined_df.selectExpr(
        time_range, *readings.drop("hour_no").columns
    ).repartitionById(num_partitions, "time_range")


def _flag_changes(history: DataFrame, settings: Settings) -> DataFrame:
    """Return the deliveries that raise or clear a flag. Totals from earlier batches have a null date and sort first."""
    window = "OVER (PARTITION BY asset_index ORDER BY delivered_on NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    running_totals = history.selectExpr(
        "asset_index",
        "delivered_on",
        f"sum(observation_count) {window} AS count_after",
        f"sum(low_performance_count) {window} AS low_after",
        f"sum(observation_count) {window} - observation_count AS count_before",
        f"sum(low_performance_count) {window} - low_performance_count AS low_before",
    )
    is_flagged = flag_from_counts("count_after", "low_after", settings)
    return (
        running_totals.filter("delivered_on IS NOT NULL")
        .filter(is_flagged != flag_from_counts("count_before", "low_before", settings))
        .withColumn("change", F.when(is_flagged, "raised").otherwise("cleared"))
        .selectExpr(
            "asset_index",
            "delivered_on",
            "change",
            "count_after AS observation_count",
            "low_after AS low_performance_count",
        )
    )


def _count(batch_df: DataFrame, pending: Draft, matcher: Matcher) -> None:
    stats_df = aggregate_asset_stats(matcher.matches(batch_df))
    # With a single bucket there is nothing to prune, so skip the pass that finds the affected buckets.
    stats_df, buckets = (
        (stats_df, [0])
        if matcher.last_index < LIGHTS_PER_BUCKET
        else _checkpoint_with_buckets(stats_df)
    )
    _overwrite_buckets(
        pending, pending.with_stored(COUNTERS, stats_df, buckets), buckets, matcher
    )


def _bucket_expr() -> str:
    return f"asset_index DIV {LIGHTS_PER_BUCKET}"


def _checkpoint_with_buckets(counters: DataFrame) -> tuple[DataFrame, list[int]]:
    """Checkpoint `counters` and return the result with its distinct bucket IDs."""
    checkpointed = measure(counters, buckets=f"collect_set({_bucket_expr()})")
    return checkpointed.table, checkpointed.metrics["buckets"]


def _overwrite_buckets(
    pending: Draft, counters: DataFrame, buckets: list[int], matcher: Matcher
) -> None:
    """Sum `counters` (one or two rows per light), add the asset key and overwrite the given `buckets`."""
    totals_df = with_asset_key(
        merge_stats(counters),
        matcher.registry.filter(F.expr(_bucket_expr()).isin(buckets)),
    )
    pending.replace(
        COUNTERS,
        totals_df,
        by=DataSkippingKey(_bucket_expr(), dict.fromkeys(buckets, LIGHTS_PER_BUCKET)),
    )


def _prune_columns(stream: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the measured fields and `extra_cols`. Spark cannot push column pruning through `foreachBatch`."""
    columns = list(dict.fromkeys((*extra_cols, *MEASURED_FIELDS)))
    return require_columns(stream, columns, "Readings").select(*columns)
