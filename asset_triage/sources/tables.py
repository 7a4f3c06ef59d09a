"""Read tables stored in a data directory as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_triage.layers import (
    PRIVATE_LIGHTS,
    PUBLIC_LAYERS,
    ROADWAY_LIGHTS,
    STREETLIGHTS,
    Layer,
)
from asset_triage.scaling.parallel import run_concurrently

LAYER_TABLES = {
    STREETLIGHTS: "streetlights",
    ROADWAY_LIGHTS: "roadway_lights",
    PRIVATE_LIGHTS: "private_lights",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_layers(
    spark: SparkSession, data_dir: str, layers: Sequence[Layer] = PUBLIC_LAYERS
) -> dict[Layer, DataFrame]:
    """Read the raw inventory table for each layer."""
    tables = run_concurrently(
        spark,
        *[
            partial(read_table, spark, data_dir, LAYER_TABLES[layer])
            for layer in layers
        ],
    )
    return dict(zip(layers, tables, strict=True))


def split_into_loads(
    df: DataFrame, arrival_col: str, num_loads: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of `arrival_col`, a non-null date or timestamp column.

    Rows with the same arrival time stay in the same load. Each load's filter is pushed down to
    the scan, so reading one load does not read the others.
    """
    min_arrival, max_arrival = df.select(F.min(arrival_col), F.max(arrival_col)).first()
    if min_arrival is None:
        return [df]
    load_dfs, remaining_df = [], df
    for cutoff in sorted(
        {
            min_arrival + (max_arrival - min_arrival) * step / num_loads
            for step in range(1, num_loads)
        }
        - {max_arrival}
    ):
        load_dfs.append(remaining_df.filter(F.col(arrival_col) <= cutoff))
        remaining_df = df.filter(F.col(arrival_col) > cutoff)
    return [*load_dfs, remaining_df]
