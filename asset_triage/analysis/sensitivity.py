"""Sensitivity of the ranking to its settings and to the lights included in the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import double_literal
from asset_triage.operators.cleaning import MEASURED_FIELDS
from asset_triage.operators.matching import Matcher, match_to_both_registries
from asset_triage.operators.registry import (
    ASSET_KEY,
    IS_SERVICE_METER,
    with_role_asset_key,
    with_asset_key,
)
from asset_triage.operators.scoring import (
    COUNTERS,
    CRITICAL,
    aggregate_asset_stats,
    flag_from_counts,
    build_flag_condition,
    merge_stats,
    rank_assets,
    score_assets,
    tier_from_counts,
    build_tier_column,
)
from asset_triage.operators.summaries import TIER_COLUMNS
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import summarize
from asset_triage.settings import DEFAULT_SETTINGS, Settings


def tolerance_sweep(
    run: SurveyRun, tolerances_ft: Sequence[int] = (25, 50, 100, 150, 200)
) -> DataFrame:
    """Compute the match rate and flagged light counts at each tolerance, using the run's tolerance as the baseline.

    A reading's nearest light does not depend on the tolerance, so matching runs once at the largest value.
    """
    limits = [run.settings.max_distance_ft, *tolerances_ft]
    aggregations = {"kept": "count_if(eligible)"}
    for i, limit in enumerate(limits):
        aggregations[f"count_{i}"] = (
            f"count_if(matched_distance_ft <= {double_literal(limit)})"
        )
        aggregations[f"low_{i}"] = (
            f"sum(if(matched_distance_ft <= {double_literal(limit)}, low_performance, 0))"
        )
    per_asset = summarize(
        Matcher(run.registry, max(limits)).outcomes(run.raw),
        ["asset_index"],
        **aggregations,
    ).withColumns(
        {
            f"flag_{i}": flag_from_counts(f"count_{i}", f"low_{i}", run.settings)
            for i in range(len(limits))
        }
    )
    row_structs = ", ".join(
        f"""struct({limit} AS tolerance_ft,
                   coalesce(sum(count_{i}), 0) AS matched_rows,
                   try_divide(sum(count_{i}), sum(kept)) AS match_rate,
                   count_if(count_{i} > 0) AS matched_assets,
                   count_if(flag_{i}) AS flagged_assets,
                   count_if(flag_{i} AND NOT flag_0) AS newly_flagged,
                   count_if(flag_0 AND NOT flag_{i}) AS no_longer_flagged)"""
        for i, limit in enumerate(tolerances_ft, start=1)
    )
    return per_asset.selectExpr(f"array({row_structs}) AS lines").selectExpr(
        "inline(lines)"
    )


def threshold_sweep(
    run: SurveyRun,
    min_observation_counts: Sequence[int] = (10, 20, 50),
    threshold_pcts: Sequence[int] = (10, 15, 30, 50, 60),
) -> DataFrame:
    """Count flagged lights and lights per tier for each combination of minimum observations and flag threshold."""
    histogram = summarize(
        run.stats, ["observation_count", "low_performance_count"], lights="count(1)"
    )
    # Add a zero-count placeholder so every combination gets an output row even if nothing matched.
    histogram = histogram.union(run.raw.sparkSession.sql("SELECT 0L, 0L, 0L"))
    param_grid = ", ".join(
        f"struct({m} AS min_observations, {t} AS threshold_pct)"
        for m in min_observation_counts
        for t in threshold_pcts
    )
    rule_args = (
        F.col("observation_count"),
        F.try_divide("low_performance_count", "observation_count"),
        F.col("min_observations"),
        F.expr("threshold_pct / 100"),
    )
    scored = histogram.selectExpr("*", f"inline(array({param_grid}))").withColumns(
        {
            "flag": build_flag_condition(*rule_args),
            "tier": build_tier_column(*rule_args, run.settings),
        }
    )
    count_conditions = {
        "flagged_assets": "flag",
        **{column: f"tier = '{tier}'" for tier, column in TIER_COLUMNS.items()},
        "unflagged_critical_assets": f"tier = '{CRITICAL}' AND NOT flag",
    }
    aggregations = {
        name: f"sum(if({condition}, lights, 0))"
        for name, condition in count_conditions.items()
    }
    return summarize(scored, ["min_observations", "threshold_pct"], **aggregations)


def contested_matches(run: SurveyRun, ambiguity_margin_ft: float = 10.0) -> DataFrame:
    """Count matched readings for each pair of nearest light and second-nearest light in range (the rival)."""
    matches = Matcher(run.registry, run.settings.max_distance_ft, rivals=True).matches(
        run.raw
    )
    pairs = summarize(
        matches,
        ["asset_index", "rival_index"],
        contested_count="count(1)",
        low_performance_count="sum(low_performance)",
        close_call_count=f"count_if(rival_distance_ft - matched_distance_ft <= {double_literal(ambiguity_margin_ft)})",
    ).selectExpr(
        "*",
        "contested_count / sum(contested_count) OVER (PARTITION BY asset_index) AS contested_share",
    )
    return with_role_asset_key(
        with_asset_key(pairs, run.registry), run.registry, "rival"
    ).select(
        *ASSET_KEY,
        "rival_source",
        "rival_id",
        "contested_count",
        "low_performance_count",
        "close_call_count",
        "contested_share",
    )


def lux_by_distance_band(run: SurveyRun, band_ft: int = 10) -> DataFrame:
    """Aggregate lux by source, tier and distance from the pole. The last band includes the tolerance itself."""
    last_band = f"greatest(ceil({double_literal(run.settings.max_distance_ft)} / {band_ft}) - 1, 0)"
    band_expr = f"int(least(floor(matched_distance_ft / {band_ft}), {last_band})) * {band_ft} AS band_start_ft"
    band_stats = aggregate_asset_stats(
        run.matches, ["asset_index", band_expr], zeros="count_if(lux_mean_capped = 0)"
    ).selectExpr(
        "*",
        "sum(observation_count) OVER (PARTITION BY asset_index) AS asset_count",
        "sum(low_performance_count) OVER (PARTITION BY asset_index) AS asset_low",
    )
    tiered = with_asset_key(band_stats, run.registry).withColumn(
        "severity_tier", tier_from_counts("asset_count", "asset_low", run.settings)
    )
    return summarize(
        tiered,
        ["asset_source", "severity_tier", "band_start_ft"],
        reading_count="sum(observation_count)",
        zero_count="sum(zeros)",
        low_share="sum(low_performance_count) / sum(observation_count)",
        mean_lux_capped="sum(lux_mean_capped_sum) / sum(observation_count)",
    )


def service_meter_impact(run: SurveyRun, registry_with_meters: DataFrame) -> DataFrame:
    """Return the service meters that would gain readings if included, and the lights that would lose them."""
    before, after = compute_stats_for_registries(
        run, registry_with_meters, ["observation_count", "low_performance_count"]
    )
    comparison = compare_counts_and_tiers(
        before, with_asset_key(after, registry_with_meters), run.settings
    )
    changed = comparison.filter(
        "observation_count != previous_observation_count OR low_performance_count != previous_low_count"
    )
    return changed.join(registry_with_meters, list(ASSET_KEY)).selectExpr(
        *ASSET_KEY,
        f"{IS_SERVICE_METER} AS is_service_meter",
        "previous_observation_count AS observation_count",
        "previous_low_count AS low_performance_count",
        "previous_tier AS severity_tier",
        "observation_count AS count_with_meters",
        "low_performance_count AS low_count_with_meters",
        "severity_tier AS tier_with_meters",
    )


def extended_ranking(run: SurveyRun, extended_registry: DataFrame) -> DataFrame:
    """Rank lights using a registry with additional layers, alongside each light's count and tier in `run`."""
    counters = ["observation_count", "low_performance_count", "lux_mean_capped_sum"]
    before, after = compute_stats_for_registries(run, extended_registry, counters)
    scored = score_assets(
        extended_registry.select("asset_index", *ASSET_KEY),
        after,
        run.settings,
        counters,
    )
    return rank_assets(
        scored.join(
            _select_previous_stats(before, run.settings), list(ASSET_KEY), "left"
        )
    ).select(
        "rank_overall",
        *ASSET_KEY,
        "observation_count",
        "low_performance_count",
        "pct_low_performance",
        "asset_flag",
        "severity_tier",
        "previous_observation_count",
        "previous_tier",
    )


def compute_stats_for_registries(
    run: SurveyRun, other_registry: DataFrame, counters: Sequence[str] = tuple(COUNTERS)
) -> tuple[DataFrame, DataFrame]:
    """Compute asset stats for the run's registry and `other_registry` in a single scan of the readings.

    Args:
        counters: Counters to compute, including `observation_count` and `low_performance_count`.
            Fields that no counter needs are not shuffled.

    Returns:
        A tuple of the observation and low-performance counts by asset key for the run's registry,
        and the `counters` by asset index for `other_registry`.
    """
    fields = [
        field
        for field in MEASURED_FIELDS
        if any(f"({field})" in COUNTERS[name] for name in counters)
    ]
    matches = match_to_both_registries(
        run.raw, run.registry, other_registry, run.settings.max_distance_ft, fields
    )
    pair_stats = checkpoint(
        aggregate_asset_stats(
            matches, ["first_index", "asset_index"], counters, readings="count(1)"
        )
    )
    before = summarize(
        pair_stats.filter("first_index IS NOT NULL"),
        ["first_index"],
        observation_count="sum(readings)",
        low_performance_count="sum(low_performance_count)",
    ).withColumnRenamed("first_index", "asset_index")
    after = merge_stats(pair_stats.filter("asset_index IS NOT NULL"), counters=counters)
    return with_asset_key(before, run.registry), after


def compare_counts_and_tiers(
    before: DataFrame, after: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join current and previous counts and tiers on the asset key. A missing side gets zero counts and a null tier."""
    count_columns = ["observation_count", "low_performance_count"]
    current = after.select(
        *ASSET_KEY,
        *count_columns,
        tier_from_counts(*count_columns, settings).alias("severity_tier"),
    )
    joined = current.join(
        _select_previous_stats(before, settings), list(ASSET_KEY), "full"
    )
    return joined.fillna(
        0, [*count_columns, "previous_observation_count", "previous_low_count"]
    )


def _select_previous_stats(counters: DataFrame, settings: Settings) -> DataFrame:
    return counters.select(
        *ASSET_KEY,
        F.col("observation_count").alias("previous_observation_count"),
        F.col("low_performance_count").alias("previous_low_count"),
        tier_from_counts("observation_count", "low_performance_count", settings).alias(
            "previous_tier"
        ),
    )
