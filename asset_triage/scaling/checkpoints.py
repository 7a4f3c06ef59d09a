"""Reliable checkpoints on shared storage, so that reused results survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from asset_triage.functions.sql import identifier
from asset_triage.sinks.files import Folder, StagingFolder

_SCRATCH_FOLDER_NAME = "asset-triage"


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its measured row count and size.

    Attributes:
        size: In-memory size in bytes, computed from the rows rather than estimated from the query plan.
        metrics: Additional aggregates collected in the same pass.
    """

    table: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any] = field(default_factory=dict)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without one. It then works in the application's own folder, which
    Spark removes when the session ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no explicit output directory."""
    return (
        f"{get_checkpoint_dir(spark)}/{_SCRATCH_FOLDER_NAME}/{label}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def working_copy(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `df` as a temporary Parquet table under the checkpoint directory and delete the table on exit."""
    spark = df.sparkSession
    staging_dir = StagingFolder(
        Folder(spark, f"{get_checkpoint_dir(spark)}/{_SCRATCH_FOLDER_NAME}"),
        f"{label}-",
    )
    try:
        df.write.parquet(staging_dir.path())
        yield spark.read.schema(df.schema).parquet(staging_dir.path())
    finally:
        staging_dir.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a large DataFrame for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def measure(df: DataFrame, **metrics: str) -> SizedTable:
    """Checkpoint `df`, collecting its row count, byte size and any additional SQL aggregates in the same pass."""
    row_size_sql = " + ".join(
        _byte_size_sql(identifier(f.name), f.dataType) for f in df.schema
    )
    aggregates = {
        "rows": "count(1)",
        "size": f"coalesce(sum({row_size_sql}), 0)",
        **metrics,
    }
    observation = Observation()
    agg_exprs = [
        F.expr(f"{sql} AS {identifier(name)}") for name, sql in aggregates.items()
    ]
    checkpointed_df = checkpoint(df.observe(observation, *agg_exprs))
    observed_metrics = dict(observation.get)
    return SizedTable(
        checkpointed_df,
        observed_metrics.pop("rows"),
        observed_metrics.pop("size"),
        observed_metrics,
    )


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's in-row size in bytes. Fixed-size types yield an integer literal."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        terms = [
            "16",
            *(
                _byte_size_sql(f"{expr}.{identifier(f.name)}", f.dataType)
                for f in data_type
            ),
        ]
        return (
            str(sum(map(int, terms)))
            if all(map(str.isdigit, terms))
            else f"({' + '.join(terms)})"
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("item", data_type.elementType)
        if element_size_sql.isdigit():
            return f"(24L + {element_size_sql}L * coalesce(array_size({expr}), 0))"
        return f"(24L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_size_sql}), 0))"
    return "8"
