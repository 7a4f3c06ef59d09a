"""Report tables: column selection, naming and rounding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from asset_triage.functions.numbers import format_fixed, round_exact, round_scaled
from asset_triage.functions.sql import double_literal, string
from asset_triage.layers import ATTRIBUTES
from asset_triage.operators.scoring import (
    CRITICAL,
    filter_critical_high_assets,
    rank_top_assets,
)
from asset_triage.operators.summaries import TIER_COLUMNS
from asset_triage.scaling.columns import evaluate_once
from asset_triage.settings import DEFAULT_SETTINGS, Settings

RANKING_COLUMNS = (
    "rank_overall",
    "asset_id",
    "asset_source",
    "asset_latitude",
    "asset_longitude",
    "observation_count",
    "low_performance_count",
    "pct_low_performance",
    "mean_lux_mean",
    "mean_lux_mean_capped",
    "mean_matched_distance_ft",
    "asset_flag",
    "severity_tier",
)

JOIN_METHOD = "nearest_neighbor_haversine"

_HEADLINE_COLUMNS = (
    "rank_overall AS rank",
    "asset_id",
    "asset_source",
    "severity_tier",
)
_COORDINATE_COLUMNS = ("asset_latitude AS latitude", "asset_longitude AS longitude")
_COLOR_COLUMN = f"if(severity_tier = '{CRITICAL}', 'red', 'orange') AS color"
_ROUNDED_METRIC_COLUMNS = (
    "observation_count",
    "low_performance_count",
    f"{round_scaled('pct_low_performance * 100', 2)} AS underperforming_pct",
    f"{round_scaled('mean_lux_mean', 3)} AS mean_lux",
    f"{round_scaled('mean_lux_mean_capped', 3)} AS mean_lux_capped",
    f"{round_scaled('mean_matched_distance_ft', 2)} AS mean_match_distance_ft",
)


def ranked_assets(ranked: DataFrame) -> DataFrame:
    """Return the full ranking of matched assets, with unrounded metrics followed by attributes."""
    return ranked.select(*RANKING_COLUMNS, *ATTRIBUTES)


def top_flagged(scored: DataFrame, k: int = DEFAULT_SETTINGS.top_k) -> DataFrame:
    """Return the `k` most severe flagged assets, with metrics rounded for display."""
    aliases = {"fixturewat": "fixture_wattage_type", "lastupdate": "last_update"}
    attribute_exprs = [f"{name} AS {aliases.get(name, name)}" for name in ATTRIBUTES]
    return _get_top_flagged(scored, k).selectExpr(
        *_HEADLINE_COLUMNS,
        *_COORDINATE_COLUMNS,
        *_ROUNDED_METRIC_COLUMNS,
        *attribute_exprs,
    )


def example_asset(scored: DataFrame) -> DataFrame:
    """Return the top-ranked asset as a worked example. It is flagged if any asset is."""
    return rank_top_assets(scored, 1).selectExpr(
        *_HEADLINE_COLUMNS, *_ROUNDED_METRIC_COLUMNS, "asset_flag"
    )


def top_chart_series(scored: DataFrame, k: int = DEFAULT_SETTINGS.top_k) -> DataFrame:
    """Return bar chart data for the `k` most severe flagged assets, with bars numbered from the bottom."""
    bar_expr = """struct(rank_overall,
                    concat(asset_id, ' (', asset_source, ')') AS label,
                    pct_low_performance * 100 AS pct_low)"""
    return (
        _get_top_flagged(scored, k)
        .selectExpr(f"sort_array(collect_list({bar_expr}), false) AS bars")
        .selectExpr("posexplode(bars) AS (below, bar)")
        .selectExpr("below + 1 AS bar_position", "bar.*")
    )


def map_layer(scored: DataFrame) -> DataFrame:
    """Build a marker (position, color, popup) per flagged Critical or High asset. The popup is not HTML-escaped."""
    popup_fields = {
        "Asset ID": "asset_id",
        "Source": "asset_source",
        "Severity": "severity_tier",
        "Observation count": "string(observation_count)",
        "Underperforming count": "string(low_performance_count)",
        "% underperforming": "_percent || '%'",
        "Mean lux capped": "_lux",
        "Mean match distance ft": "_feet",
    }
    popup_lines = ", ".join(
        f"'{label}: ' || {expr}" for label, expr in popup_fields.items()
    )
    formatted_df = evaluate_once(
        filter_critical_high_assets(scored),
        _percent=format_fixed("pct_low_performance * 100", 2),
        _lux=format_fixed("mean_lux_mean_capped", 3),
        _feet=format_fixed("mean_matched_distance_ft", 2),
    )
    return formatted_df.selectExpr(
        "asset_id",
        "asset_source",
        "severity_tier",
        *_COORDINATE_COLUMNS,
        _COLOR_COLUMN,
        f"concat_ws('<br>', {popup_lines}) AS popup",
    )


def build_map_features(ranked: DataFrame) -> DataFrame:
    """Build a GeoJSON `feature` per flagged Critical or High asset. GIS tools can read them as newline-delimited text."""
    feature_expr = f"""struct(
        'Feature' AS type,
        struct('Point' AS type, array(asset_longitude, asset_latitude) AS coordinates) AS geometry,
        struct({", ".join((*_HEADLINE_COLUMNS, *_ROUNDED_METRIC_COLUMNS, _COLOR_COLUMN))}) AS properties)"""
    return filter_critical_high_assets(ranked).selectExpr(
        "asset_source", "asset_id", f"to_json({feature_expr}) AS feature"
    )


def build_risk_summary(
    funnel: DataFrame, totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a 31-row run summary from the expected profile, `compute_match_funnel`, `compute_asset_totals` and settings."""
    expected = settings.upstream
    reading_metrics = {
        "upstream_total_rows": _constant_metric_sql(expected.total_rows),
        "upstream_zero_readings_pct": _constant_metric_sql(expected.zero_readings_pct),
        "upstream_cutoff_lux": _constant_metric_sql(expected.cutoff_lux),
        "upstream_cap_lux": _constant_metric_sql(expected.cap_lux),
        "upstream_non_zero_underperforming_pct": _constant_metric_sql(
            expected.non_zero_underperforming_pct
        ),
        "upstream_low_performance_pct": _constant_metric_sql(
            expected.low_performance_pct
        ),
        "total_input_rows": _numeric_metric_sql("total_rows"),
        "eligible_rows_for_join": _numeric_metric_sql("eligible_rows"),
        "matched_rows_within_tolerance": _numeric_metric_sql("matched_rows"),
        "unmatched_rows_beyond_tolerance": _numeric_metric_sql("unmatched_rows"),
        "match_rate_of_eligible_rows": _numeric_metric_sql("match_rate", 6),
        "matched_rows_pct_of_total_input": _numeric_metric_sql(
            "matched_pct_of_total", 4
        ),
    }
    asset_metrics = {
        "total_assets_with_matches": _numeric_metric_sql("distinct_ids"),
        "assets_meeting_min_observations": _numeric_metric_sql("rated_assets"),
        "flagged_assets_count": _numeric_metric_sql("flagged_assets"),
        "flagged_assets_pct_of_assets_with_matches": _numeric_metric_sql(
            "try_divide(flagged_assets, distinct_ids) * 100", 4
        ),
        **{
            f"{column}_count": _numeric_metric_sql(column)
            for column in TIER_COLUMNS.values()
        },
        "critical_high_assets_shown_on_map": _numeric_metric_sql("mapped_assets"),
        **_build_settings_metrics(settings),
        "asset_flag_rule": _text_metric_sql(
            "A light is flagged once its matches reach min_observations and its low share reaches asset_flag_threshold."
        ),
        "severity_basis": _text_metric_sql(
            "Tiers follow the share of matches that arrived flagged as low."
        ),
        "reference_map_used_in_automated_join": _text_metric_sql("no"),
        "reference_map_file_provided": _text_metric_sql(
            "yes" if settings.reference_map.strip() else "no"
        ),
        "notes": _text_metric_sql(
            "Service meters take no readings. Lights without a match are in no count."
        ),
    }
    return _unpivot_metrics(funnel, reading_metrics).union(
        _unpivot_metrics(totals, asset_metrics, len(reading_metrics) + 1)
    )


def validation_report(
    profile: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a 17-row report of `compute_reading_profile` output and expected upstream values, with no pass/fail check."""
    expected = settings.upstream
    metrics = {
        "observed_total_rows_in_input": _numeric_metric_sql("total_rows"),
        "observed_zero_readings_count": _numeric_metric_sql("zero_count"),
        "observed_zero_readings_pct": _numeric_metric_sql("zero_pct", 4),
        "observed_cap_value_used_lux": _numeric_metric_sql("observed_cap", 6),
        "observed_cutoff_value_used_lux": _numeric_metric_sql("observed_cutoff", 6),
        "observed_low_performance_count": _numeric_metric_sql("low_performance_count"),
        "observed_low_performance_share_pct": _numeric_metric_sql(
            "low_performance_pct", 4
        ),
        "expected_total_rows": _constant_metric_sql(expected.total_rows),
        "expected_zero_readings_pct": _constant_metric_sql(expected.zero_readings_pct),
        "expected_cap_lux": _constant_metric_sql(expected.cap_lux),
        "expected_cutoff_lux": _constant_metric_sql(expected.cutoff_lux),
        "baseline_non_zero_underperforming_pct": _constant_metric_sql(
            expected.non_zero_underperforming_pct
        ),
        "expected_low_performance_pct": _constant_metric_sql(
            expected.low_performance_pct
        ),
        **_build_settings_metrics(settings),
    }
    return _unpivot_metrics(profile, metrics)


def _get_top_flagged(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` flagged assets. They rank ahead of all others, so filtering first preserves overall ranks."""
    return rank_top_assets(scored.filter("asset_flag"), k)


def _build_settings_metrics(settings: Settings) -> dict[str, str]:
    return {
        "join_method": _text_metric_sql(JOIN_METHOD),
        "distance_tolerance_ft": _constant_metric_sql(settings.max_distance_ft),
        "min_observations": _constant_metric_sql(settings.min_observations),
        "asset_flag_threshold": _constant_metric_sql(settings.flag_threshold),
    }


def _numeric_metric_sql(expr: str, decimals: int | None = None) -> str:
    display_expr = expr if decimals is None else round_exact(expr, decimals)
    return f"double({display_expr}) AS value, string(NULL) AS text_value"


def _constant_metric_sql(value: float) -> str:
    return _numeric_metric_sql(double_literal(value))


def _text_metric_sql(text: str) -> str:
    return f"double(NULL) AS value, {string(text)} AS text_value"


def _unpivot_metrics(
    df: DataFrame, metrics: Mapping[str, str], start_line_no: int = 1
) -> DataFrame:
    """Unpivot a single-row DataFrame into rows of `line_no`, `metric`, `value` and `text_value`."""
    structs = ", ".join(
        f"struct({line_no} AS line_no, '{metric}' AS metric, {value_exprs})"
        for line_no, (metric, value_exprs) in enumerate(metrics.items(), start_line_no)
    )
    return df.selectExpr(f"inline(array({structs}))")
