"""Time-series analysis of asset performance.

Each job pre-aggregates matches by asset and calendar period, so window partitions hold one row
per period regardless of how many readings an asset has.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asset_triage.functions.clock import MICROS_PER_SECOND, period_number, utc_date
from asset_triage.functions.sql import double_literal
from asset_triage.operators.registry import ASSET_KEY, with_asset_key
from asset_triage.operators.scoring import flag_from_counts, tier_from_counts
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.columns import summarize

NOT_SURVEYED = "Not surveyed"

_COUNT_AGGREGATES = {"readings": "count(1)", "low": "sum(low_performance)"}


def monthly_asset_trend(run: SurveyRun) -> DataFrame:
    """Return each asset's low share per UTC month, with the previous surveyed month's and the cumulative share."""
    month_expr = f"trunc({utc_date('recorded_at')}, 'month') AS month_start"
    monthly_counts = summarize(
        run.matches.filter("recorded_at IS NOT NULL"),
        ["asset_index", month_expr],
        **_COUNT_AGGREGATES,
    )
    over_clause = "OVER (PARTITION BY asset_index ORDER BY month_start)"
    trend = monthly_counts.selectExpr(
        "asset_index",
        "month_start",
        "readings AS observation_count",
        "low AS low_performance_count",
        "low / readings AS low_share",
        f"lag(low / readings) {over_clause} AS previous_low_share",
        f"sum(low) {over_clause} / sum(readings) {over_clause} AS cumulative_low_share",
    )
    return with_asset_key(trend, run.registry).drop("asset_index")


def tier_transitions(run: SurveyRun, split_at: datetime) -> DataFrame:
    """Count assets by tier transition, comparing readings before `split_at` with those at or after it.

    Args:
        split_at: A timezone-aware datetime.
    """
    split_literal = f"TIMESTAMP '{split_at.astimezone(UTC).isoformat()}'"
    periods = {
        "before": f"recorded_at < {split_literal}",
        "after": f"recorded_at >= {split_literal}",
    }
    count_aggs = {}
    for period, condition in periods.items():
        count_aggs[f"count_{period}"] = f"count_if({condition})"
        count_aggs[f"low_{period}"] = f"sum(if({condition}, low_performance, 0))"
    tier_columns = {
        f"tier_{period}": F.coalesce(
            tier_from_counts(f"count_{period}", f"low_{period}", run.settings),
            F.lit(NOT_SURVEYED),
        )
        for period in periods
    }
    assets = run.registry.join(
        summarize(run.matches, ["asset_index"], **count_aggs), "asset_index", "left"
    )
    return summarize(
        assets.withColumns(tier_columns),
        ["asset_source", *tier_columns],
        asset_count="count(1)",
    )


def ongoing_outages(run: SurveyRun, min_dark_days: int = 3) -> DataFrame:
    """Return assets that were dark (at least half of the readings low) on each of their latest survey days."""
    daily_counts = summarize(
        run.matches,
        ["asset_index", f"{utc_date('recorded_at')} AS day"],
        **_COUNT_AGGREGATES,
    ).selectExpr(
        "*",
        "max(if(2 * low < readings, day, NULL)) OVER (PARTITION BY asset_index) AS last_good_on",
    )
    outage_day = "if(last_good_on IS NULL OR day > last_good_on, day, NULL)"
    outages = summarize(
        daily_counts,
        ["asset_index", "last_good_on"],
        dark_days=f"count({outage_day})",
        dark_since=f"min({outage_day})",
        last_surveyed_on="max(day)",
        readings="sum(readings)",
        low="sum(low)",
    ).filter(f"dark_days >= {min_dark_days}")
    return with_asset_key(outages, run.registry).select(
        *ASSET_KEY,
        "dark_days",
        "dark_since",
        "last_surveyed_on",
        "last_good_on",
        tier_from_counts("readings", "low", run.settings).alias("severity_tier"),
    )


def outage_duration_curve(run: SurveyRun, min_dark_days: int = 3) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of outage duration for each inventory.

    An outage is a series of dark survey days as in `ongoing_outages`, ending on the next survey
    day. If there is none, it is right-censored and counts as at risk up to its last dark day.
    """
    timestamped = run.matches.filter("recorded_at IS NOT NULL")
    daily_counts = summarize(
        timestamped,
        ["asset_index", f"{utc_date('recorded_at')} AS day"],
        **_COUNT_AGGREGATES,
    ).selectExpr(
        "*",
        "min(if(2 * low < readings, day, NULL)) OVER (PARTITION BY asset_index ORDER BY day DESC) AS mended_on",
    )
    outages = summarize(
        daily_counts.filter("2 * low >= readings"),
        ["asset_index", "mended_on"],
        dark_days="count(1)",
        duration_days="datediff(coalesce(mended_on, max(day)), min(day))",
    ).filter(f"dark_days >= {min_dark_days}")
    count_aggs = {
        "ended_outages": "count(mended_on)",
        "open_outages": "count_if(mended_on IS NULL)",
    }
    at_risk = "sum(ended_outages + open_outages) OVER (PARTITION BY asset_source ORDER BY duration_days DESC)"
    durations = summarize(
        with_asset_key(outages, run.registry),
        ["asset_source", "duration_days"],
        **count_aggs,
    )
    cumulative_window = Window.partitionBy("asset_source").orderBy("duration_days")
    return durations.selectExpr(
        "asset_source", "duration_days", f"{at_risk} AS at_risk", *count_aggs
    ).withColumn(
        "still_dark_share",
        F.product(F.expr("1 - ended_outages / at_risk")).over(cumulative_window),
    )


def drive_by_passes(run: SurveyRun, gap_seconds: int = 60) -> DataFrame:
    """Sessionize readings into passes and summarize them per asset. A gap over `gap_seconds` starts a new pass.

    Readings in one time bucket of that length always share a pass, so passes are built from
    buckets rather than individual readings. This keeps a parked sensor from skewing a window partition.
    """
    session_keys = ["asset_index", "device_id"]
    # Readings without a device or timestamp form no pass. Keep them under a null device so they count toward the flag.
    has_device_and_time = "device_id IS NOT NULL AND recorded_at IS NOT NULL"
    time_buckets = summarize(
        run.matches,
        [
            "asset_index",
            f"if({has_device_and_time}, device_id, NULL) AS device_id",
            f"if({has_device_and_time}, {period_number('recorded_at', gap_seconds)}, NULL) AS period",
        ],
        **_COUNT_AGGREGATES,
        begins="min(unix_micros(recorded_at))",
        ends="max(unix_micros(recorded_at))",
    )
    over_clause = "OVER (PARTITION BY asset_index, device_id ORDER BY period)"
    sessionized = time_buckets.selectExpr(
        "*",
        f"begins - lag(ends) {over_clause} > {gap_seconds * MICROS_PER_SECOND} AS after_pause",
    ).selectExpr("*", f"count_if(after_pause) {over_clause} AS pass_no")

    sum_aggs = {name: f"sum({name})" for name in _COUNT_AGGREGATES}
    passes = summarize(sessionized, [*session_keys, "pass_no"], **sum_aggs)
    asset_stats = summarize(
        passes,
        ["asset_index"],
        pass_count="count(device_id)",
        low_pass_count=f"count_if(device_id IS NOT NULL AND low / readings >= {double_literal(run.settings.flag_threshold)})",
        device_count="count_if(device_id IS NOT NULL AND pass_no = 0)",
        largest_pass_readings="max(if(device_id IS NULL, NULL, readings))",
        **sum_aggs,
    ).filter("pass_count > 0")
    flagged = asset_stats.withColumn(
        "asset_flag", flag_from_counts("readings", "low", run.settings)
    )
    return with_asset_key(flagged, run.registry).drop("asset_index", *sum_aggs)
