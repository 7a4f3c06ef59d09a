"""Helpers for increasing parallelism when a single job would leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_JOBS = 5
# With this many input splits per core, differences in split size average out.
_MIN_SPLITS_PER_CORE = 4


def ensure_parallelism(df: DataFrame, source_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` across all cores for expensive processing, unless `source_df` has enough input splits.

    This way only small inputs, which are cheap to shuffle, are repartitioned.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if source_df.rdd.getNumPartitions() >= _MIN_SPLITS_PER_CORE * num_cores
        else df.repartition(num_cores, *keys)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs in threads that inherit the caller's job group and tags, and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
