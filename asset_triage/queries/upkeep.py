"""Incremental updates to stored counters and registries from deliveries and inventory exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_triage.analysis.sensitivity import compare_counts_and_tiers
from asset_triage.operators.matching import Matcher
from asset_triage.operators.registry import ASSET_KEY
from asset_triage.operators.reports import RANKING_COLUMNS
from asset_triage.operators.scoring import rank_assets, score_assets
from asset_triage.plans.counter_table import CounterTable
from asset_triage.plans.stored_tables import (
    REGISTRY_TABLE,
    refresh_stored_registry,
    store_registry,
)
from asset_triage.queries.inputs import (
    load_readings,
    load_registry,
    load_run,
    load_workbooks,
)
from asset_triage.scaling.checkpoints import new_scratch_path
from asset_triage.sinks.editions import load_current_snapshot
from asset_triage.sources.tables import split_into_loads


def asset_stats_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge deliveries into the stored counters in batches, skipping those already merged."""
    counter_table = CounterTable(
        output_dir or new_scratch_path(spark, "counters"),
        Matcher(load_registry(spark, data_dir)),
    )
    for batch_df in split_into_loads(load_readings(spark, data_dir), "delivered_on"):
        counter_table.merge(batch_df)
    return counter_table.counters().drop("asset_index")


def withdraw_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retract the earliest delivery from the stored counters and re-rank. The first run initializes the counters."""
    run = load_run(spark, data_dir)
    counter_table = CounterTable(
        output_dir or new_scratch_path(spark, "counters"), run.matcher
    )
    if not counter_table.exists():
        counter_table.merge(run.raw)
    (earliest_date,) = run.raw.selectExpr("min(delivered_on)").first()
    counter_table.withdraw(earliest_date)
    withdrawn_df = counter_table.withdrawn(earliest_date).selectExpr(
        "asset_index", "observation_count AS lost"
    )
    remaining_df = (
        counter_table.counters()
        .drop(*ASSET_KEY)
        .join(withdrawn_df, "asset_index", "left")
    )
    ranked_df = rank_assets(score_assets(run.registry, remaining_df))
    return ranked_df.selectExpr(
        *RANKING_COLUMNS, "coalesce(lost, 0) AS withdrawn_count"
    )


def registry_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the newer workbook export into the stored registry. The first run seeds it from the inventories."""
    output_path = output_dir or new_scratch_path(spark, "registry")
    if REGISTRY_TABLE not in load_current_snapshot(spark, output_path).tables:
        store_registry(load_registry(spark, data_dir), output_path)
    return refresh_stored_registry(load_workbooks(spark, data_dir), output_path)


def rescore_after_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the registry, rescore the stored counters and compare each light's counts and tier before and after."""
    output_path = output_dir or new_scratch_path(spark, "rescore")
    raw_df = load_readings(spark, data_dir)
    counter_table = CounterTable(
        f"{output_path}/counters",
        Matcher(registry_refresh(spark, data_dir, f"{output_path}/registry")),
    )
    if not counter_table.exists():
        CounterTable(
            f"{output_path}/counters", Matcher(load_registry(spark, data_dir))
        ).merge(raw_df)
    counter_table.rescore(raw_df)
    return compare_counts_and_tiers(
        counter_table.before_rescoring(), counter_table.counters()
    )
