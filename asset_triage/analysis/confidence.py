"""Estimate how sensitive flags and ranks are to the few nights on which each asset was surveyed.

Readings from one night share weather, sensor and lamp condition, so they are highly correlated.
This module therefore uses a block bootstrap (Künsch, 1989) with one block per night.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from asset_triage.functions.clock import utc_date
from asset_triage.operators.registry import ASSET_KEY, with_asset_key
from asset_triage.operators.scoring import (
    COUNTERS,
    RANK_ORDER,
    flag_assets,
    assign_severity_tiers,
)
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import get_shuffle_partitions
from asset_triage.scaling.rankings import rank_many, get_sample_fraction

# Gives a standard error of at most 0.032 for a probability, and 0.019 for a decile's quantile level.
DEFAULT_RESAMPLES = 255

_RANKING_COLUMNS = ("observation_count", "low_performance_count", "lux_mean_capped_sum")
_RESAMPLE_SCHEMA = """asset_index bigint, redraw bigint,
    observation_count bigint, low_performance_count bigint, lux_mean_capped_sum double"""
_BATCH_ROWS = 50_000


def ranking_confidence(
    run: SurveyRun, redraws: int = DEFAULT_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return each ranked asset's rank, flag, `block_count` (nights), `flag_chance`, `rank_p10` and `rank_p90`.

    A block is an asset's matches on one UTC date; matches without a timestamp form an extra block.
    Each resample draws n blocks with replacement from an asset's own n blocks, then recomputes all
    flags and ranks. Sampling is deterministic for a given `seed`.

    Readings are matched once and aggregated into blocks. This leaves `redraws` narrow rows per asset,
    all ranked in one distributed sort that shuffles them as compressed columns without persisting them.
    """
    if redraws < 1:
        raise ValueError("There must be at least one redraw")
    night_expr = f"{utc_date('recorded_at')} AS night"
    blocks = summarize(
        run.matches,
        ["asset_index", night_expr],
        **{name: COUNTERS[name] for name in _RANKING_COLUMNS},
    )
    # Resampling expands each asset into many rows, so avoid leaving this small table in one partition.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "asset_index"
    )
    # The array collected per asset is bounded by the number of calendar days.
    sorted_blocks_expr = (
        f"sort_array(collect_list(struct(night, {', '.join(_RANKING_COLUMNS)})))"
    )
    assets = measure(
        summarize(repartitioned, ["asset_index"], blocks=sorted_blocks_expr)
    )

    def resample_and_score(df: DataFrame) -> DataFrame:
        return assign_severity_tiers(
            flag_assets(_bootstrap_resample(df, redraws, seed), run.settings),
            run.settings,
        )

    ranked = rank_many(
        resample_and_score(assets.table),
        resample_and_score(
            assets.table.sample(fraction=get_sample_fraction(assets.rows), seed=0)
        ).filter("redraw = 1"),
        ranking="redraw",
        rankings=redraws + 1,
        item="asset_index",
        items=assets.rows,
        order=RANK_ORDER,
        mark="asset_flag",
    )
    decile_index = math.ceil(redraws / 10)
    rank_stats = ranked.selectExpr(
        "*", f"sort_array(slice(ranks, 2, {redraws})) AS redrawn"
    ).selectExpr(
        "asset_index",
        "ranks[0] AS rank_overall",
        "marks[0] AS asset_flag",
        f"array_size(array_remove(slice(marks, 2, {redraws}), false)) / {redraws} AS flag_chance",
        f"element_at(redrawn, {decile_index}) AS rank_p10",
        f"element_at(redrawn, {-decile_index}) AS rank_p90",
    )
    result = rank_stats.join(
        assets.table.selectExpr("asset_index", "bigint(size(blocks)) AS block_count"),
        "asset_index",
    )
    return with_asset_key(result, run.registry).select(
        *ASSET_KEY,
        "rank_overall",
        "asset_flag",
        "block_count",
        "flag_chance",
        "rank_p10",
        "rank_p90",
    )


def _bootstrap_resample(assets: DataFrame, redraws: int, seed: int) -> DataFrame:
    """Return the ranking metrics per asset and resample. `redraw` 0 is the original sample, with each block once."""

    def resample_asset(
        asset_index: int, blocks: pa.StructArray
    ) -> dict[str, np.ndarray]:
        indices = np.random.default_rng([seed, asset_index]).integers(
            len(blocks), size=(redraws + 1, len(blocks))
        )
        indices[0] = range(len(blocks))
        with np.errstate(invalid="ignore"):
            sums = {
                name: blocks.field(name).to_numpy()[indices].sum(axis=1)
                for name in _RANKING_COLUMNS
            }
        return {
            "asset_index": np.full(len(indices), asset_index),
            "redraw": np.arange(len(indices)),
        } | sums

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(math.ceil(_BATCH_ROWS / redraws)):
                samples = list(
                    map(
                        resample_asset,
                        chunk["asset_index"].to_pylist(),
                        (blocks.values for blocks in chunk["blocks"]),
                    )
                )
                yield pa.record_batch(
                    {
                        name: np.concatenate([sample[name] for sample in samples])
                        for name in samples[0]
                    }
                )

    return assets.mapInArrow(resample_batches, _RESAMPLE_SCHEMA).selectExpr(
        "*",
        "low_performance_count / observation_count AS pct_low_performance",
        "lux_mean_capped_sum / observation_count AS mean_lux_mean_capped",
    )
