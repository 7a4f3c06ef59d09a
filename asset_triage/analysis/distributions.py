"""Exact per-asset percentiles, and approximate statistics for very large surveys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from asset_triage.functions.sql import double_literal
from asset_triage.operators.registry import with_asset_key
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.ordering import running_total

_QUARTILES = {"p25_lux": 0.25, "median_lux": 0.5, "p75_lux": 0.75}
_MEASURES = ("lux_mean", "lux_mean_capped", "matched_distance_ft")

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Distinct counts use 2^14 buckets, for a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def asset_lux_percentiles(run: SurveyRun) -> DataFrame:
    """Compute exact quartiles of capped lux per asset, with linear interpolation.

    Quartiles are derived from a cumulative count over each asset's distinct values, so no task
    has to hold all values of a heavily surveyed asset.
    """
    histogram = summarize(
        run.matches, ["asset_index", "lux_mean_capped AS lux"], readings="count(1)"
    )

    def percentile_expr(fraction: float) -> str:
        def value_at_rank(round_fn: str) -> str:
            return f"min(if(running_total > {round_fn}({double_literal(fraction)} * (group_total - 1)), lux, NULL))"

        lower = value_at_rank("floor")
        upper = value_at_rank("ceil")
        weight = f"pmod({double_literal(fraction)} * (sum(readings) - 1), 1)"
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"

    lux_stats = summarize(
        running_total(histogram, "asset_index", "lux", "readings"),
        ["asset_index"],
        observation_count="sum(readings)",
        zero_count="sum(if(lux = 0, readings, 0))",
        **{name: percentile_expr(fraction) for name, fraction in _QUARTILES.items()},
        max_lux="max(lux)",
    )
    return with_asset_key(lux_stats, run.registry).drop("asset_index")


def approx_survey_quantiles(
    run: SurveyRun, permilles: Sequence[int] = (150, 500, 900, 995)
) -> DataFrame:
    """Estimate quantiles of lux and match distance per delivery, using mergeable sketches."""
    fractions = (
        f"array({', '.join(double_literal(permille / 1000) for permille in permilles)})"
    )
    quantiles = summarize(
        run.matches,
        ["delivered_on"],
        reading_count="count(1)",
        **{
            measure: f"percentile_approx({measure}, {fractions}, {_QUANTILE_ACCURACY})"
            for measure in _MEASURES
        },
    )
    struct_exprs = ", ".join(
        f"struct('{measure}' AS measure, {permille} AS permille, reading_count, {measure}[{index}] AS estimate)"
        for measure in _MEASURES
        for index, permille in enumerate(permilles)
    )
    return quantiles.selectExpr("delivered_on", f"inline(array({struct_exprs}))")


def approx_assets_surveyed(run: SurveyRun) -> DataFrame:
    """Estimate the number of distinct assets surveyed, per delivery and cumulatively."""
    sketches = summarize(
        run.outcomes,
        ["delivered_on"],
        matched_rows="count(asset_index)",
        sketch=f"hll_sketch_agg(asset_index, {_HLL_PRECISION_BITS})",
    )
    # The window is unpartitioned, but its input is only one fixed-size sketch per calendar day.
    return sketches.selectExpr(
        "delivered_on",
        "matched_rows",
        "hll_sketch_estimate(sketch) AS assets_in_delivery",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY delivered_on)) AS assets_so_far",
    )


def sampled_run_preview(
    run: SurveyRun, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the match rate and upstream profile from a random sample of rows, taken before parsing."""
    conditions = {
        "eligible": "eligible",
        "matched": "asset_index IS NOT NULL",
        "zero": "lux_mean_capped = 0",
        "low": "low_performance > 0",
    }
    total_rows = run.raw.count()
    struct_exprs = ", ".join(
        f"""struct('{metric}' AS metric, {total_rows}L AS total_rows, count(1) AS sample_rows,
                   try_divide(count_if({condition}), count(1)) AS estimate)"""
        for metric, condition in conditions.items()
    )
    sample = run.matcher.outcomes(run.raw.sample(fraction=fraction, seed=seed))
    return sample.selectExpr(f"array({struct_exprs}) AS lines").selectExpr(
        "inline(lines)"
    )
