"""Data quality reports that identify problems in the readings and trace them to their source."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from asset_triage.functions.clock import utc_date
from asset_triage.functions.geo import is_valid_coordinate
from asset_triage.functions.sql import double_literal, string
from asset_triage.operators.cleaning import (
    MEASURED_FIELDS,
    READING_DEDUP_KEY,
    clean_readings,
    coerce_numeric,
    rejection_reason_sql,
    mark_eligible,
    parse_fields,
)
from asset_triage.operators.registry import ASSET_KEY, with_asset_key
from asset_triage.operators.scoring import tier_from_counts
from asset_triage.operators.spatial.nearest import AssetIndex
from asset_triage.operators.spatial.regions import RegionFilter
from asset_triage.operators.summaries import READING_PROFILE
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import evaluate_once, summarize
from asset_triage.scaling.joins import sample_keys, lookup_join
from asset_triage.settings import DEFAULT_SETTINGS, UpstreamProfile

# Diagnoses in order of precedence.
_DIAGNOSES = (
    "zero_fix",
    "matched",
    "swapped",
    "longitude_sign",
    "latitude_sign",
    "out_of_range",
    "no_asset_nearby",
)
_STATED_COORDINATE_COLUMNS = {
    "latitude": "stated_latitude",
    "longitude": "stated_longitude",
}
_COORDINATE_CORRECTIONS = {
    "swapped": ("stated_longitude", "stated_latitude"),
    "longitude_sign": ("stated_latitude", "-stated_longitude"),
    "latitude_sign": ("-stated_latitude", "stated_longitude"),
}


def numeric_field_profile(
    raw: DataFrame, table_name: str, fields: Sequence[str]
) -> DataFrame:
    """Profile the parse results of each numeric field independently, in a single pass over the table."""
    reasons = {
        "missing_count": "missing",
        "not_number_count": "not_a_number",
        "out_of_range_count": "out_of_range",
    }
    validated = parse_fields(raw.select(*fields), fields, "number_").selectExpr(
        "*",
        *[
            f"{rejection_reason_sql(field, f'number_{field}')} AS fault_{field}"
            for field in fields
        ],
    )

    def profile_sql(field: str) -> str:
        valid_value = f"if(fault_{field} IS NULL, double(number_{field}), NULL)"
        counts = ", ".join(
            f"count_if(fault_{field} = '{reason}') AS {name}"
            for name, reason in reasons.items()
        )
        return f"""struct({string(table_name)} AS table_name, '{field}' AS field, count(1) AS row_count, {counts},
                          count({valid_value}) AS usable_count, min({valid_value}) AS min_value, max({valid_value}) AS max_value)"""

    return validated.selectExpr(
        f"array({', '.join(map(profile_sql, fields))}) AS fields"
    ).selectExpr("inline(fields)")


def upstream_rule_audit(
    raw: DataFrame,
    upstream: UpstreamProfile = DEFAULT_SETTINGS.upstream,
    tolerance_lux: float = 0.01,
) -> DataFrame:
    """Count the readings in each delivery that violate the upstream cap and cutoff rules."""
    cap = double_literal(upstream.cap_lux)
    cutoff = double_literal(upstream.cutoff_lux)
    expected = f"least(lux_mean, {cap})"
    # The inequality check keeps equal infinities, whose difference is NaN, from counting as a mismatch.
    is_cap_mismatch = f"lux_mean_capped != {expected} AND abs(lux_mean_capped - {expected}) > {double_literal(tolerance_lux)}"
    return summarize(
        clean_readings(raw),
        ["delivered_on"],
        eligible_rows="count(1)",
        cap_mismatch_rows=f"count_if({is_cap_mismatch})",
        negative_lux_rows="count_if(lux_mean < 0)",
        odd_flag_rows="count_if(low_performance NOT IN (0, 1))",
        dark_not_low_rows=f"count_if(low_performance = 0 AND lux_mean_capped <= {cutoff})",
        bright_but_low_rows=f"count_if(low_performance = 1 AND lux_mean_capped > {cutoff})",
    )


def delivery_validation(raw: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Compute the upstream profile metrics for each delivery, plus counts of late and re-sent rows."""
    # Shuffle only ids and dates, and join back only the few ids that appear in multiple deliveries.
    date_ranges = summarize(
        raw, ["reading_id"], first_on="min(delivered_on)", last_on="max(delivered_on)"
    )
    resent_ids = measure(date_ranges.filter("first_on < last_on").drop("last_on"))
    profiles = summarize(
        lookup_join(
            mark_eligible(raw),
            resent_ids,
            ["reading_id"],
            "left",
            sample=sample_keys(raw),
        ),
        ["delivered_on"],
        **READING_PROFILE,
        non_zero_underperforming_pct="100 * avg(if(lux_mean_capped != 0, low_performance, NULL))",
        late_rows=f"count_if(datediff(delivered_on, {utc_date('recorded_at')}) > {late_after_days})",
        resent_rows="count_if(delivered_on > first_on)",
    )
    return profiles.selectExpr(
        "delivered_on",
        "total_rows",
        "eligible_rows",
        "100D * zero_count / total_rows AS zero_readings_pct",
        "100D * low_performance_count / total_rows AS low_performance_pct",
        "non_zero_underperforming_pct",
        "late_rows",
        "resent_rows",
    )


def device_match_funnel(run: SurveyRun) -> DataFrame:
    """Count raw, eligible and matched rows and distinct matched lights for each device."""
    per_asset = summarize(
        run.outcomes,
        ["device_id", "asset_index"],
        raw="count(1)",
        kept="count_if(eligible)",
        matched="count(asset_index)",
        distance="sum(matched_distance_ft)",
    )
    return summarize(
        per_asset,
        ["device_id"],
        total_rows="sum(raw)",
        eligible_rows="sum(kept)",
        matched_rows="sum(matched)",
        unmatched_rows="sum(kept) - sum(matched)",
        match_rate="try_divide(sum(matched), sum(kept))",
        assets_reached="count(asset_index)",
        mean_matched_distance_ft="try_divide(sum(distance), sum(matched))",
    )


def try_repairs(points: DataFrame, index: AssetIndex) -> DataFrame:
    """Return one row per point and coordinate correction (`repair`), with `reaches_light` true if it matches."""
    candidates = ", ".join(
        f"struct('{name}' AS repair, {_position_or_null(*coords)})"
        for name, coords in _COORDINATE_CORRECTIONS.items()
    )
    corrected = points.withColumnsRenamed(_STATED_COORDINATE_COLUMNS).selectExpr(
        "*", f"inline(array({candidates}))"
    )
    return index.nearest(corrected, keep_unmatched=True).selectExpr(
        *[
            f"{_STATED_COORDINATE_COLUMNS.get(name, name)} AS {name}"
            for name in points.columns
        ],
        "repair",
        "asset_index IS NOT NULL AS reaches_light",
    )


def coordinate_fault_diagnosis(run: SurveyRun) -> DataFrame:
    """Count readings by delivery and diagnosis, including those that would match after a coordinate swap or sign flip."""
    numeric = coerce_numeric(run.raw, MEASURED_FIELDS).withColumnsRenamed(
        _STATED_COORDINATE_COLUMNS
    )
    regions = RegionFilter(run.matcher.registry, run.matcher.max_distance_ft)
    is_repairable = " OR ".join(
        regions.hold(*coords) for coords in _COORDINATE_CORRECTIONS.values()
    )
    # Keep the original coordinates only if a correction moves them into a region that contains lights.
    points = evaluate_once(
        numeric.select("delivered_on", *_STATED_COORDINATE_COLUMNS.values()),
        repairable=is_repairable,
    ).selectExpr(
        "delivered_on",
        *[
            f"if(repairable, {name}, NULL) AS {name}"
            for name in _STATED_COORDINATE_COLUMNS.values()
        ],
        f"inline(array(struct({_position_or_null(*_STATED_COORDINATE_COLUMNS.values())})))",
    )
    match_status = """CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_fix'
                      WHEN asset_index IS NOT NULL THEN 'matched'
                      WHEN latitude IS NULL THEN 'out_of_range'
                      ELSE 'no_asset_nearby' END"""
    outcomes = run.matcher.index.nearest(
        points, keep_unmatched=True, sample=run.matcher.position_sample(run.raw)
    )

    # Reduce matched and zero-fix readings to counts early. Only the rest need coordinates for correction.
    position_exprs = [
        f"if(verdict IN ('zero_fix', 'matched'), NULL, stated_{c}) AS {c}"
        for c in ("latitude", "longitude")
    ]
    grouped = summarize(
        outcomes.selectExpr("*", f"{match_status} AS verdict"),
        ["delivered_on", "verdict", *position_exprs],
        readings="count(1)",
    )
    # A shuffled or skewed search reads its input more than once. Checkpoint to avoid rematching all readings.
    grouped = checkpoint(grouped)
    candidate_diagnosis = "if(reaches_light, repair, verdict)"
    diagnosed = summarize(
        try_repairs(grouped, run.matcher.index),
        grouped.columns,
        code=f"min(array_position(array{_DIAGNOSES}, {candidate_diagnosis}))",
    )
    diagnosis = f"element_at(array{_DIAGNOSES}, int(code)) AS diagnosis"
    return summarize(
        diagnosed, ["delivered_on", diagnosis], reading_count="sum(readings)"
    )


def repeated_readings_impact(run: SurveyRun) -> DataFrame:
    """Return the lights that have duplicate readings, with counts and tier before and after deduplication."""
    readings = summarize(
        run.matches, ["asset_index", *READING_DEDUP_KEY], copies="count(1)"
    )
    counts = summarize(
        readings,
        ["asset_index"],
        observation_count="sum(copies)",
        low_performance_count="sum(copies * low_performance)",
        unique_observation_count="count(1)",
        unique_low_count="sum(low_performance)",
    ).filter("unique_observation_count < observation_count")
    return with_asset_key(counts, run.registry).select(
        *ASSET_KEY,
        "observation_count",
        "low_performance_count",
        tier_from_counts(
            "observation_count", "low_performance_count", run.settings
        ).alias("severity_tier"),
        "unique_observation_count",
        "unique_low_count",
        tier_from_counts(
            "unique_observation_count", "unique_low_count", run.settings
        ).alias("unique_tier"),
    )


def frequent_gps_fixes(raw: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the exact positions that account for approximately `share` or more of the eligible readings.

    Nearly every position is unique, so an exact count would shuffle the whole survey. This uses a single
    pass with a mergeable frequent-items sketch instead. It never undercounts, and overcounts by less
    than 0.3 times `share` of the readings, so no position that reaches `share` is missed.
    """
    # Doubles round-trip through strings without loss. Adding zero normalizes -0 to 0.
    position_key = "concat_ws(' ', string(latitude + 0D), string(longitude + 0D))"
    top_positions = summarize(
        clean_readings(raw),
        [],
        fixes=f"approx_top_k({position_key}, {math.ceil(2 / share)}, {math.ceil(10 / share)})",
        eligible_rows="count(1)",
    )
    return (
        top_positions.selectExpr("inline(fixes)", "eligible_rows")
        .filter(f"count / eligible_rows >= {double_literal(share)}")
        .selectExpr(
            "double(split_part(item, ' ', 1)) AS latitude",
            "double(split_part(item, ' ', 2)) AS longitude",
            "count AS estimated_count",
            "eligible_rows",
        )
    )


def _position_or_null(latitude: str, longitude: str) -> str:
    is_valid = is_valid_coordinate(latitude, longitude)
    return f"if({is_valid}, {latitude}, NULL) AS latitude, if({is_valid}, {longitude}, NULL) AS longitude"
