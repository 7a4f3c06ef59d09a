"""Estimate sources of score error: sensor gain, position errors, small samples and distance."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from asset_triage.functions.geo import distance_ft, wrap_longitude
from asset_triage.functions.numbers import is_positive_finite
from asset_triage.operators.cleaning import clean_readings
from asset_triage.operators.registry import (
    ASSET_KEY,
    FIXTURE_LABEL,
    POSITION_COLUMNS,
    with_asset_key,
)
from asset_triage.operators.scoring import LOW, aggregate_asset_stats, score_assets
from asset_triage.operators.spatial.nearest import AssetIndex
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import SizedTable, cached, checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import fits_broadcast, lookup_join


def device_gain_check(run: SurveyRun, iterations: int = 10) -> DataFrame:
    """Estimate each sensor's gain relative to other sensors at the same assets. Below 1, it under-reads.

    Lux is modelled as asset brightness times sensor gain, and the two factors are fitted
    alternately. Readings are scanned once: the fit runs on one row per sensor and asset.
    """
    valid_matches = run.matches.filter(
        f"device_id IS NOT NULL AND {is_positive_finite('lux_mean_capped')}"
    )
    pair_stats = checkpoint(
        summarize(
            valid_matches,
            ["device_id", "asset_index"],
            readings="count(1)",
            lux="sum(lux_mean_capped)",
        )
    )

    def fit_factors(
        group_key: str, join_key: str, fixed_factors: SizedTable
    ) -> DataFrame:
        return summarize(
            lookup_join(pair_stats, fixed_factors, [join_key]),
            [group_key],
            factor="sum(lux) / sum(readings * factor)",
        )

    def update_factors(previous: SizedTable, df: DataFrame) -> SizedTable:
        # The size is constant across iterations, and a broadcast table needs no separate checkpoint.
        return replace(
            previous, table=df if fits_broadcast(previous) else checkpoint(df)
        )

    brightness = measure(
        summarize(pair_stats, ["asset_index"], factor="sum(lux) / sum(readings)")
    )
    gains = measure(fit_factors("device_id", "asset_index", brightness))
    for _ in range(iterations - 1):
        brightness = update_factors(
            brightness, fit_factors("asset_index", "device_id", gains)
        )
        gains = replace(
            gains, table=checkpoint(fit_factors("device_id", "asset_index", brightness))
        )

    device_stats = summarize(
        pair_stats, ["device_id"], reading_count="sum(readings)", asset_count="count(1)"
    )
    return device_stats.join(gains.table, "device_id").withColumnRenamed(
        "factor", "gain"
    )


def asset_position_refinement(run: SurveyRun, iterations: int = 3) -> DataFrame:
    """Refine each asset's position by iteratively moving it to the lux-weighted centroid of its bright readings."""
    min_observations = run.settings.min_observations
    bright_readings = clean_readings(run.raw).filter(
        f"low_performance = 0 AND {is_positive_finite('lux_mean_capped')}"
    )
    positions = run.registry.select("asset_index", *POSITION_COLUMNS)
    with cached(
        bright_readings.selectExpr("latitude", "longitude", "lux_mean_capped AS lux")
    ) as readings:
        for _ in range(iterations):
            offsets = summarize(
                AssetIndex(
                    positions, run.settings.max_distance_ft, carry=POSITION_COLUMNS
                ).nearest(readings),
                ["asset_index"],
                pulled_by="count(1)",
                north="sum(lux * (latitude - asset_latitude)) / sum(lux)",
                east=f"sum(lux * {wrap_longitude('longitude - asset_longitude')}) / sum(lux)",
            ).filter(f"pulled_by >= {min_observations}")
            updated_positions = positions.join(
                offsets, "asset_index", "left"
            ).selectExpr(
                "asset_index",
                "coalesce(asset_latitude + north, asset_latitude) AS asset_latitude",
                f"coalesce({wrap_longitude('asset_longitude + east')}, asset_longitude) AS asset_longitude",
                "pulled_by AS reading_count",
            )
            positions = checkpoint(updated_positions)

    refined_positions = positions.filter("reading_count IS NOT NULL").selectExpr(
        "asset_index",
        "reading_count",
        "asset_latitude AS refined_latitude",
        "asset_longitude AS refined_longitude",
    )
    return with_asset_key(
        refined_positions, run.registry, *POSITION_COLUMNS
    ).selectExpr(
        *ASSET_KEY,
        "reading_count",
        "refined_latitude",
        "refined_longitude",
        f"{distance_ft(*POSITION_COLUMNS, 'refined_latitude', 'refined_longitude')} AS shift_ft",
    )


def shrunk_low_share(run: SurveyRun) -> DataFrame:
    """Shrink each asset's low share toward a beta prior fitted on the well-surveyed assets in its inventory."""
    raw_share = "least(greatest(pct_low_performance, 0), 1) AS raw_share"
    shares = checkpoint(
        run.scored.selectExpr(*ASSET_KEY, "observation_count", raw_share)
    )
    strength_expr = "avg(raw_share) * (1 - avg(raw_share)) / var_pop(raw_share) - 1"
    priors = summarize(
        shares.filter(f"observation_count >= {run.settings.min_observations}"),
        ["asset_source"],
        prior_mean="avg(raw_share)",
        prior_strength=f"if(min(raw_share) = max(raw_share), 0, greatest({strength_expr}, 0))",
    )
    posterior_mean = "(observation_count * raw_share + prior_strength * prior_mean) / (observation_count + prior_strength)"
    return (
        lookup_join(shares, measure(priors), ["asset_source"], "left")
        .fillna(0.0, "prior_strength")
        .selectExpr(
            "*", f"if(prior_strength = 0, raw_share, {posterior_mean}) AS shrunk_share"
        )
    )


def lux_falloff_fit(
    run: SurveyRun, min_readings: int = 20, min_span_ft: float = 1.0
) -> DataFrame:
    """Fit a least-squares regression of log lux on distance per fixture, using assets in the Low tier.

    The fit needs only the sufficient statistics of x (distance) and y (log lux). These are
    aggregated per asset, in the same pass that determines its tier.
    """
    has_valid_lux = is_positive_finite("lux_mean")
    matches = run.matches.selectExpr(
        "*",
        f"if({has_valid_lux}, matched_distance_ft, NULL) AS x",
        f"if({has_valid_lux}, lux_mean, NULL) AS lux",
    ).selectExpr("*", "ln(lux) AS y")
    sum_aggs = {
        "n": "count(x)",
        "sx": "sum(x)",
        "sy": "sum(y)",
        "sxx": "sum(x * x)",
        "sxy": "sum(x * y)",
        "syy": "sum(y * y)",
    }
    extrema = {
        f"{agg}_{column}": (agg, column)
        for column in ("x", "lux")
        for agg in ("min", "max")
    }

    asset_stats = aggregate_asset_stats(
        matches,
        **sum_aggs,
        **{name: f"{agg}({column})" for name, (agg, column) in extrema.items()},
    )
    healthy_assets = score_assets(run.registry, asset_stats, run.settings).filter(
        f"severity_tier = '{LOW}' AND n > 0"
    )
    moments = summarize(
        healthy_assets,
        ["asset_source", f"{FIXTURE_LABEL} AS fixture"],
        **{name: f"sum({name})" for name in sum_aggs},
        **{name: f"{agg}({name})" for name, (agg, _) in extrema.items()},
    )
    can_fit = (
        f"n >= {min_readings} AND max_x - min_x >= {min_span_ft} AND min_lux < max_lux"
    )
    return moments.selectExpr(
        "*",
        "sxy - sx * sy / n AS covariation",
        f"if({can_fit}, covariation / (sxx - sx * sx / n), NULL) AS slope_per_ft",
    ).selectExpr(
        "asset_source",
        "fixture",
        "n AS reading_count",
        "(sy - slope_per_ft * sx) / n AS intercept",
        "slope_per_ft",
        "try_divide(slope_per_ft * covariation, syy - sy * sy / n) AS r_squared",
    )
