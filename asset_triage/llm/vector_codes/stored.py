"""Persist codes together with their codebooks, and append new vectors without retraining."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from asset_triage.llm.vector_codes.codebooks import CompressedVectors, compress_vectors
from asset_triage.sinks.editions import Snapshot, load_current_snapshot, publish_table

_CODES_TABLE = "codes"


def publish_codes(compressed: CompressedVectors, folder: str) -> CompressedVectors:
    """Atomically replace the codes and codebooks in `folder`, recording them as load 0."""
    codebooks = compressed.codebooks
    metadata = {
        "codebooks": codebooks.ravel().tolist(),
        "shape": codebooks.shape,
        "scale": compressed.scale,
        "load": 0,
    }
    return CompressedVectors(
        publish_table(compressed.codes, folder, _CODES_TABLE, **metadata),
        codebooks,
        compressed.scale,
    )


def published_codes(spark: SparkSession, folder: str) -> CompressedVectors:
    """Load all codes and their codebooks from the current snapshot in `folder`."""
    return _load_compressed_vectors(load_current_snapshot(spark, folder))


def add_vectors(
    df: DataFrame,
    folder: str,
    load: int,
    vector_col: str = "embedding",
    key: str = "vec_id",
) -> CompressedVectors:
    """Encode `df` with the codebooks in `folder`, append the result, and return all codes.

    Rows are handled as in `compress_vectors` and conformed to the stored schema. A rising
    `error` in later loads indicates that the codebooks need retraining.

    Args:
        load: Increasing load ID. A load whose ID is not above the last one is skipped, so retries are idempotent.
    """
    snapshot = load_current_snapshot(df.sparkSession, folder)
    stored = _load_compressed_vectors(snapshot)
    if load <= snapshot.facts["load"]:
        return stored
    encoded = compress_vectors(
        df, vector_col, key, iterations=0, scale=stored.scale, start=stored.codebooks
    )
    with snapshot.draft() as draft:
        draft.append(_CODES_TABLE, encoded.codes.to(stored.codes.schema))
        return _load_compressed_vectors(draft.publish(load=load))


def _load_compressed_vectors(snapshot: Snapshot) -> CompressedVectors:
    codes_df = snapshot.read(_CODES_TABLE)
    metadata = snapshot.facts
    return CompressedVectors(
        codes_df,
        np.array(metadata["codebooks"], np.int64).reshape(metadata["shape"]),
        metadata["scale"],
    )
