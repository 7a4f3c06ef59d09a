"""Maintenance planning reports that break down the ranking by roadway, fixture, area and work zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.text import normalize_group_label
from asset_triage.layers import ROADWAY_LIGHTS
from asset_triage.operators.registry import ASSET_KEY, FIXTURE_LABEL, POSITION_COLUMNS
from asset_triage.operators.scoring import (
    CRITICAL,
    HIGH,
    INSUFFICIENT,
    LOW,
    MODERATE,
    RANK_ORDER,
    aggregate_asset_stats,
    filter_critical_high_assets,
    merge_stats,
    rank_flagged,
    score_assets,
)
from asset_triage.operators.spatial.clusters import cluster_assets
from asset_triage.operators.spatial.nearest import AssetIndex
from asset_triage.operators.spatial.neighbours import to_points, count_in_range
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.ordering import top_n_per_group, number_rows

_POOLED_SHARE = "sum(low_performance_count) / sum(observation_count)"


def roadway_priorities(registry: DataFrame, scored: DataFrame) -> DataFrame:
    """Rank roadways by their number of flagged lights and report the worst light on each."""
    is_roadway_light = f"asset_source = '{ROADWAY_LIGHTS.source}'"
    group_keys = [f"{normalize_group_label('roadway')} AS roadway"]
    registered = summarize(
        registry.filter(is_roadway_light), group_keys, registered_assets="count(1)"
    )
    surveyed = summarize(
        scored.filter(is_roadway_light),
        group_keys,
        matched_assets="count(1)",
        flagged_assets="count_if(asset_flag)",
        pooled_low_share=_POOLED_SHARE,
        worst_asset_id=f"min_by(asset_id, struct({', '.join(RANK_ORDER)}))",
    )
    roadways = registered.join(surveyed, "roadway", "left").fillna(
        0, ["matched_assets", "flagged_assets"]
    )
    ranked = number_rows(
        roadways, ["-flagged_assets", "roadway"], "roadway_rank", start=1
    ).table
    return ranked.select("roadway", "roadway_rank", *roadways.columns[1:])


def fixture_rollup(scored: DataFrame) -> DataFrame:
    """Return flag rates by fixture, a subtotal per source and a grand total that is present even for empty input."""
    rated_count = f"count_if(severity_tier != '{INSUFFICIENT}')"
    metrics = {
        "matched_assets": "count(asset_index)",
        "rated_assets": rated_count,
        "flagged_assets": "count_if(asset_flag)",
        "critical_assets": f"count_if(severity_tier = '{CRITICAL}')",
        "flag_rate": f"try_divide(count_if(asset_flag), {rated_count})",
        "mean_lux_capped": "sum(lux_mean_capped_sum) / sum(observation_count)",
    }
    # A rollup of empty input has no grand total, so add a placeholder row that affects no metric.
    placeholder = scored.sparkSession.sql("SELECT string(NULL) AS fixture")
    return (
        scored.selectExpr("*", f"{FIXTURE_LABEL} AS fixture")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("asset_source", "fixture")
        .agg(
            F.grouping("asset_source").alias("is_total"),
            *[F.expr(sql).alias(name) for name, sql in metrics.items()],
        )
        .filter("matched_assets > 0 OR is_total = 1")
        .selectExpr(
            "if(asset_source IS NULL, 'total', if(fixture IS NULL, 'source', 'fixture')) AS level",
            "coalesce(asset_source, '(all)') AS asset_source",
            "coalesce(fixture, '(all)') AS fixture",
            *metrics,
        )
    )


def top_assets_per_area(
    ranked: DataFrame, k: int = 20, areas_per_degree: int = 100
) -> DataFrame:
    """Return the `k` worst flagged lights in each map area."""
    area_keys = ["area_lat", "area_lon"]
    output_columns = [
        *ASSET_KEY,
        "rank_overall",
        "severity_tier",
        "pct_low_performance",
    ]
    flagged = ranked.filter("asset_flag").selectExpr(
        f"int(floor(asset_latitude * {areas_per_degree})) AS area_lat",
        f"int(floor(asset_longitude * {areas_per_degree})) AS area_lon",
        *output_columns,
    )
    top_assets = top_n_per_group(flagged, area_keys, ["rank_overall"], k, "area_rank")
    area_counts = summarize(flagged, area_keys, area_flagged_assets="count(1)")
    return top_assets.join(area_counts, area_keys).select(
        *area_keys, "area_rank", "area_flagged_assets", *output_columns
    )


def map_tile_counts(
    ranked: DataFrame, zooms: Sequence[int] = (6, 9, 12, 15)
) -> DataFrame:
    """Aggregate critical and high severity lights into Web Mercator tiles at each zoom level."""

    def tile_index_sql(fraction: str) -> str:
        return f"int(least(greatest(pow(2, zoom) * {fraction}, 0), pow(2, zoom) - 1))"

    return summarize(
        filter_critical_high_assets(ranked).selectExpr(
            "*", f"explode(array({', '.join(map(str, zooms))})) AS zoom"
        ),
        [
            "zoom",
            f"{tile_index_sql('(asset_longitude + 180) / 360')} AS tile_x",
            f"{tile_index_sql('(1 - asinh(tan(radians(asset_latitude))) / pi()) / 2')} AS tile_y",
        ],
        critical_assets=f"count_if(severity_tier = '{CRITICAL}')",
        high_assets=f"count_if(severity_tier = '{HIGH}')",
        best_rank="min(rank_overall)",
        center_latitude="avg(asset_latitude)",
        center_longitude="avg(asset_longitude)",
    )


def nearest_working_light(ranked: DataFrame, radius_ft: float = 500.0) -> DataFrame:
    """For each flagged light, find the nearest working light and count other flagged lights within `radius_ft`."""
    flagged = ranked.filter("asset_flag").select(
        "asset_index", *ASSET_KEY, *POSITION_COLUMNS, "rank_overall"
    )
    working = ranked.filter(f"severity_tier IN ('{LOW}', '{MODERATE}')").selectExpr(
        "asset_index",
        *POSITION_COLUMNS,
        "asset_source AS working_source",
        "asset_id AS working_id",
    )
    neighbour_counts = flagged.join(
        count_in_range(flagged, to_points(flagged), radius_ft), "asset_index"
    ).selectExpr(
        *ASSET_KEY,
        "rank_overall",
        "asset_latitude AS latitude",
        "asset_longitude AS longitude",
        "points_in_range - 1 AS flagged_neighbours",
    )
    index = AssetIndex(working, radius_ft, carry=["working_source", "working_id"])
    return index.nearest(neighbour_counts, keep_unmatched=True).selectExpr(
        *ASSET_KEY,
        "rank_overall",
        "working_source",
        "working_id",
        "matched_distance_ft AS working_distance_ft",
        "flagged_neighbours",
    )


def flagged_work_zones(ranked: DataFrame, link_ft: float = 250.0) -> DataFrame:
    """Cluster nearby flagged lights into work zones for a single crew visit, each identified by its worst light."""
    return summarize(
        cluster_assets(ranked.filter("asset_flag"), link_ft),
        ["cluster"],
        best_rank="min(rank_overall)",
        lead_source="min_by(asset_source, rank_overall)",
        lead_id="min_by(asset_id, rank_overall)",
        flagged_assets="count(1)",
        critical_assets=f"count_if(severity_tier = '{CRITICAL}')",
        pooled_low_share=_POOLED_SHARE,
    ).drop("cluster")


def flagged_asset_evidence(run: SurveyRun, readings_per_asset: int = 5) -> DataFrame:
    """Return the latest distinct low-performance readings for each flagged light.

    A single aggregation deduplicates the readings and computes the counters. The ranking and the
    evidence share its shuffle, so the readings are matched only once.
    """
    fields = "reading_id, recorded_at, latitude, longitude, lux_mean_capped, matched_distance_ft"
    low_reading = f"if(low_performance > 0 AND recorded_at IS NOT NULL, struct({fields}), NULL) AS reading"
    partial_stats = aggregate_asset_stats(run.matches, ["asset_index", low_reading])
    newest_first = ["reading.recorded_at DESC NULLS LAST", "reading"]
    latest = top_n_per_group(
        partial_stats, ["asset_index"], newest_first, readings_per_asset, "evidence_no"
    )
    combined = checkpoint(
        merge_stats(partial_stats).unionByName(latest, allowMissingColumns=True)
    )

    stats = combined.filter("evidence_no IS NULL").drop("evidence_no", "reading")
    flagged = rank_flagged(
        score_assets(
            run.registry.select("asset_index", *ASSET_KEY), stats, run.settings
        )
    )
    evidence = combined.filter("reading IS NOT NULL").select(
        "asset_index", "evidence_no", "reading"
    )
    return flagged.join(evidence, "asset_index").select(
        *ASSET_KEY, "evidence_no", "rank_overall", "reading.*"
    )


def field_check_sample(ranked: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample lights for on-site checks, stratified by source and tier and made deterministic by an asset key hash."""
    stratum_keys = ["asset_source", "severity_tier"]
    hashed = ranked.selectExpr(
        "*", "sha2(concat(asset_source, '|', asset_id), 256) AS lot"
    )
    sampled = top_n_per_group(hashed, stratum_keys, ["lot"], per_stratum, "draw_no")
    return sampled.join(
        summarize(ranked, stratum_keys, stratum_size="count(1)"), stratum_keys
    ).selectExpr(
        *ASSET_KEY,
        "severity_tier",
        "draw_no",
        "rank_overall",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
