"""Aggregate matches into per-asset counters, rates, flags, severity tiers and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_triage.scaling.columns import summarize
from asset_triage.scaling.ordering import number_rows
from asset_triage.settings import DEFAULT_SETTINGS, Settings

# Severity tiers, most urgent first.
CRITICAL, HIGH, MODERATE, LOW, INSUFFICIENT = TIERS = (
    "Critical",
    "High",
    "Moderate",
    "Low",
    "Insufficient data",
)

# Per-asset counters. They are additive across any partitioning of the readings.
COUNTERS = {
    "observation_count": "count(matched_distance_ft)",
    "low_performance_count": "sum(low_performance)",
    "lux_mean_sum": "sum(lux_mean)",
    "lux_mean_capped_sum": "sum(lux_mean_capped)",
    "distance_ft_sum": "sum(matched_distance_ft)",
}

_MEAN_COLUMN_BY_COUNTER = {
    "low_performance_count": "pct_low_performance",
    "lux_mean_sum": "mean_lux_mean",
    "lux_mean_capped_sum": "mean_lux_mean_capped",
    "distance_ft_sum": "mean_matched_distance_ft",
}

# Ascending sort keys for the ranking. Mean lux is rounded to nine decimals so that nondeterministic
# floating-point summation order cannot swap two assets.
RANK_ORDER = (
    "severity_rank",
    "-pct_low_performance",
    "round(mean_lux_mean_capped, 9)",
    "-observation_count",
    "asset_index",
)

IS_MAPPED = f"asset_flag AND severity_tier IN ('{CRITICAL}', '{HIGH}')"


def aggregate_asset_stats(
    matches: DataFrame,
    by: Sequence[str] = ("asset_index",),
    counters: Sequence[str] = tuple(COUNTERS),
    **extra_aggs: str,
) -> DataFrame:
    """Compute the `counters` for each asset, plus the SQL aggregates in `extra_aggs`, in a single pass."""
    return summarize(
        matches, by, **{name: COUNTERS[name] for name in counters}, **extra_aggs
    )


def merge_stats(
    partial_stats: DataFrame,
    by: Sequence[str] = ("asset_index",),
    counters: Sequence[str] = tuple(COUNTERS),
    **extra_aggs: str,
) -> DataFrame:
    """Sum partial `counters` computed over disjoint readings. The `extra_aggs` columns precede them in the output."""
    return summarize(
        partial_stats, by, **extra_aggs, **{name: f"sum({name})" for name in counters}
    )


def compute_asset_metrics(
    stats: DataFrame, counters: Sequence[str] = tuple(COUNTERS)
) -> DataFrame:
    """Add the means of the `counters`. `pct_low_performance` is a fraction, despite its name."""
    mean_exprs = [
        f"try_divide({name}, observation_count) AS {alias}"
        for name, alias in _MEAN_COLUMN_BY_COUNTER.items()
        if name in counters
    ]
    return stats.selectExpr("*", *mean_exprs)


def attach_metrics(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """Inner join the registry to its metrics, dropping assets with no matches."""
    return registry.join(metrics, "asset_index")


def build_flag_condition(
    count: Column,
    low_rate: Column,
    min_observations: int | Column,
    threshold: float | Column,
) -> Column:
    """Build the maintenance flag condition: enough observations and a low-performance rate of at least `threshold`."""
    return (count >= min_observations) & (low_rate >= threshold)


def build_tier_column(
    count: Column,
    low_rate: Column,
    min_observations: int | Column,
    threshold: float | Column,
    settings: Settings = DEFAULT_SETTINGS,
) -> Column:
    """Return the first matching severity tier. Only High uses `threshold`; the other rate cutoffs come from `settings`."""
    return (
        F.when(count < min_observations, INSUFFICIENT)
        .when(low_rate >= settings.critical_share, CRITICAL)
        .when(low_rate >= threshold, HIGH)
        .when(low_rate >= settings.moderate_share, MODERATE)
        .otherwise(LOW)
    )


def flag_from_counts(
    count_column: str, low_count_column: str, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Derive the flag from two counter columns; false for assets with no matches."""
    low_rate = F.try_divide(low_count_column, count_column)
    return build_flag_condition(
        F.col(count_column),
        low_rate,
        settings.min_observations,
        settings.flag_threshold,
    ).eqNullSafe(True)


def tier_from_counts(
    count_column: str, low_count_column: str, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Derive the severity tier from two counter columns; null for assets with no matches."""
    count = F.col(count_column)
    low_rate = F.try_divide(low_count_column, count_column)
    return F.when(
        count > 0,
        build_tier_column(
            count,
            low_rate,
            settings.min_observations,
            settings.flag_threshold,
            settings,
        ),
    )


def flag_assets(metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add `asset_flag`."""
    return metrics.withColumn(
        "asset_flag",
        flag_from_counts("observation_count", "low_performance_count", settings),
    )


def assign_severity_tiers(
    metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `severity_tier` and `severity_rank`, where 1 is Critical."""
    tiered_df = metrics.withColumn(
        "severity_tier",
        tier_from_counts("observation_count", "low_performance_count", settings),
    )
    return tiered_df.selectExpr(
        "*", f"array_position(array{TIERS}, severity_tier) AS severity_rank"
    )


def score_assets(
    registry: DataFrame,
    stats: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    counters: Sequence[str] = tuple(COUNTERS),
) -> DataFrame:
    """Return each asset in `stats` with its registry columns, metrics, flag and severity tier."""
    return attach_metrics(
        registry,
        assign_severity_tiers(
            flag_assets(compute_asset_metrics(stats, counters), settings), settings
        ),
    )


def rank_assets(scored: DataFrame) -> DataFrame:
    """Add `rank_overall`, where 1 is the most urgent asset. The result is checkpointed in rank order."""
    return number_rows(scored, RANK_ORDER, "rank_overall", start=1).table


def rank_flagged(scored: DataFrame) -> DataFrame:
    """Return the flagged rows of `rank_assets`. They rank ahead of all others, so only they need sorting."""
    return rank_assets(scored.filter("asset_flag"))


def rank_top_assets(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows of `rank_assets` without a full sort."""
    top_k_df = scored.drop("rank_overall").orderBy(*map(F.expr, RANK_ORDER)).limit(k)
    sorted_assets_expr = (
        f"sort_array(collect_list(struct({', '.join(RANK_ORDER)}, struct(*) AS asset)))"
    )
    return (
        top_k_df.selectExpr(f"{sorted_assets_expr} AS leaders")
        .selectExpr("posexplode(leaders.asset) AS (place, asset)")
        .selectExpr("place + 1L AS rank_overall", "asset.*")
    )


def filter_critical_high_assets(scored: DataFrame) -> DataFrame:
    """Keep the flagged Critical and High assets, which are the ones shown on maps."""
    return scored.filter(IS_MAPPED)
