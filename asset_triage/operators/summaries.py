"""Summary statistics for readings and scored assets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.functions.numbers import round_scaled
from asset_triage.operators.scoring import IS_MAPPED, TIERS, filter_critical_high_assets
from asset_triage.scaling.columns import summarize
from asset_triage.settings import DEFAULT_SETTINGS, Settings

# Survey profiling metrics, aggregated over the match results. The upstream cap is inferred from the
# maximum capped value, and the upstream cutoff from the maximum value still flagged as low performance.
MATCH_PROFILE = {
    "total_rows": "count(1)",
    "eligible_rows": "count_if(eligible)",
    "matched_rows": "count(asset_index)",
    "zero_count": "count_if(lux_mean_capped = 0)",
    "low_performance_count": "coalesce(sum(low_performance), 0)",
    "observed_cap": "max(lux_mean_capped)",
    "observed_cutoff": "max(if(low_performance = 1 AND lux_mean_capped > 0, lux_mean_capped, NULL))",
}
# The subset of metrics that does not require the asset registry.
READING_PROFILE = {
    name: sql for name, sql in MATCH_PROFILE.items() if name != "matched_rows"
}

TIER_COLUMNS = {tier: tier.lower().replace(" ", "_") + "_assets" for tier in TIERS}
_TIER_COUNTS = {
    column: f"count_if(severity_tier = '{tier}')"
    for tier, column in TIER_COLUMNS.items()
}


def compute_reading_profile(flagged_readings: DataFrame) -> DataFrame:
    """Return one row of `READING_PROFILE` metrics and the derived percentages."""
    return with_profile_percents(summarize(flagged_readings, [], **READING_PROFILE))


def infer_upstream_thresholds(readings: DataFrame) -> DataFrame:
    """Infer the cap and cutoff applied upstream. Each is null if there are no readings to infer it from."""
    return summarize(
        readings,
        [],
        **{name: READING_PROFILE[name] for name in ("observed_cap", "observed_cutoff")},
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge `MATCH_PROFILE` rows computed over disjoint sets of readings into one row."""
    aggregates = {
        name: (
            f"max({name})"
            if name.startswith("observed_")
            else f"coalesce(sum({name}), 0)"
        )
        for name in MATCH_PROFILE
    }
    return summarize(profiles, [], **aggregates)


def with_profile_percents(profile: DataFrame) -> DataFrame:
    """Add the zero and low-performance counts as percentages of total rows, not eligible rows."""
    return profile.selectExpr(
        "*",
        "try_divide(zero_count, total_rows) * 100 AS zero_pct",
        "try_divide(low_performance_count, total_rows) * 100 AS low_performance_pct",
    )


def compute_match_funnel(profile: DataFrame) -> DataFrame:
    """Return row counts after cleaning and matching, plus match rates, for each `MATCH_PROFILE` row."""
    return profile.selectExpr(
        "total_rows",
        "eligible_rows",
        "matched_rows",
        "eligible_rows - matched_rows AS unmatched_rows",
        "try_divide(matched_rows, eligible_rows) AS match_rate",
        "try_divide(matched_rows, total_rows) * 100 AS matched_pct_of_total",
    )


def compute_asset_totals(
    scored: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of scored asset counts. An id present in multiple layers counts once in `distinct_ids`."""
    return summarize(
        scored,
        [],
        matched_assets="count(1)",
        distinct_ids="count(DISTINCT asset_id)",
        rated_assets=f"count_if(observation_count >= {settings.min_observations})",
        flagged_assets="count_if(asset_flag)",
        **_TIER_COUNTS,
        mapped_assets=f"count_if({IS_MAPPED})",
    )


def tier_counts(scored: DataFrame) -> DataFrame:
    """Count the assets in each non-empty severity tier, sorted alphabetically by tier."""
    return summarize(scored, ["severity_tier"], asset_count="count(1)").orderBy(
        "severity_tier"
    )


def source_summary(scored: DataFrame) -> DataFrame:
    """Return the flag rate, tier counts and median observation count for each asset source.

    The median is exact. Its aggregation buffer holds one entry per distinct count, and n readings
    produce fewer than sqrt(2n) distinct counts.
    """
    return summarize(
        scored,
        ["asset_source"],
        assets_with_matches="count(1)",
        flagged_assets="count_if(asset_flag)",
        **_TIER_COUNTS,
        avg_pct_low_performance=round_scaled("avg(pct_low_performance) * 100", 2),
        median_observation_count="median(observation_count)",
        flag_rate_pct=round_scaled("count_if(asset_flag) / count(1) * 100", 2),
    ).orderBy("asset_source")


def map_center(scored: DataFrame) -> DataFrame:
    """Return the arithmetic mean of the mapped assets' coordinates, or no rows if there are none."""
    return summarize(
        filter_critical_high_assets(scored),
        [],
        center_latitude="avg(asset_latitude)",
        center_longitude="avg(asset_longitude)",
        mapped_assets="count(1)",
    ).filter("mapped_assets > 0")
