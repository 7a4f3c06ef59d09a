"""Train product quantisation codebooks on all rows and encode the vectors (Jégou, Douze and Schmid, 2011).

Each block of vectors is indexed once, with one ball tree per subspace, and the trees are checkpointed.
Each iteration traverses them partition-locally and shuffles only each task's per-centroid sums. All
arithmetic is on integers, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from asset_triage.errors import InputError
from asset_triage.functions.sql import identifier
from asset_triage.llm.vector_codes.ball_trees import BallTree
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import summarize

BLOCK_VECTORS = 4096


@dataclass(frozen=True)
class CompressedVectors:
    """Product-quantised vectors and their codebooks.

    Attributes:
        codes: The valid rows without their vector column. `code` has one byte per subvector, its centroid index,
            and `error` is the squared distance to those centroids, in scaled integer units.
        codebooks: Integer array indexed by subspace, centroid and dimension within the subspace.
        scale: Number of quantisation steps per unit.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decode(self, code: str = "code") -> Column:
        """Reconstruct vectors from codes, using the midpoint of each quantisation step. Null codes decode to null."""
        centroids = (self.codebooks + 0.5) / self.scale

        def look_up(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            ).reshape(-1, len(centroids))
            vectors = map(np.ravel, centroids[np.arange(len(centroids)), indices])
            return pa.array(
                [next(vectors) if code.is_valid else None for code in codes],
                pa.list_(pa.float64()),
            )

        return F.arrow_udf(look_up, "array<double>")(code)


def compress_vectors(
    rows: DataFrame,
    vector_col: str = "embedding",
    key: str = "vec_id",
    parts: int = 8,
    entries: int = 16,
    iterations: int = 6,
    scale: int = 4096,
    start: np.ndarray | None = None,
) -> CompressedVectors:
    """Floor components to multiples of 1 / `scale`, split vectors into `parts` subspaces, and run k-means on each.

    Codebooks are seeded from the `entries` vectors with the smallest `key`, or from all vectors if there are
    fewer; null keys sort last, and ties are broken by the vector. Each iteration assigns every subvector to its
    nearest centroid (lowest index on a tie) and updates each non-empty cluster's centroid to its floored mean.

    Rows whose vector is null, or has a null or non-finite component, are dropped. Shorter vectors, including
    empty ones, are zero-padded to the smallest common length divisible by `parts`. Duplicate rows all count
    towards training and are retained. Other columns pass through, except an existing `code` or `error`.
    Empty input produces no codes and no centroids.

    Args:
        start: Initial codebooks with the same `scale`. Their shape overrides `parts` and `entries`.
            With zero iterations they are unchanged, so the new codes are compatible with earlier ones.

    Raises:
        InputError: The components are so large that a squared distance could overflow 64 bits, or `start`
            has no centroids or was trained on shorter vectors.
    """
    if parts < 1 or not 1 <= entries <= 256 or iterations < 0 or scale < 1:
        raise ValueError(
            "parts and scale must be positive, entries from 1 to 256, and iterations not negative"
        )
    passthrough_cols = [
        identifier(name)
        for name in rows.columns
        if name.lower() not in (vector_col.lower(), "code", "error")
    ]
    valid_df = rows.selectExpr(
        f"{identifier(key)} AS key",
        f"{identifier(vector_col)} AS vector",
        f"struct({', '.join(passthrough_cols)}) AS row",
    ).filter("forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")

    max_dim, max_abs_value = valid_df.selectExpr(
        "coalesce(max(size(vector)), 0)",
        "coalesce(double(max(greatest(array_max(vector), -array_min(vector)))), 0)",
    ).first()
    if start is not None:
        parts, entries, width = start.shape
        if max_dim > parts * width or not entries:
            raise InputError(
                f"Vectors of {max_dim} components do not fit {entries} entries of {parts * width}"
            )
        max_dim = parts * width
        max_abs_value = max(max_abs_value, np.abs(start).max(initial=0) / scale)
    if 2 * (max_abs_value * scale + 1) * math.sqrt(max_dim) >= math.sqrt(2**63):
        raise InputError(
            f"Components of up to {max_abs_value:g} are too large for a scale of {scale}"
        )
    split_vectors = partial(
        _to_subvectors, parts=parts, width=math.ceil(max_dim / parts), scale=scale
    )
    codebooks = (
        split_vectors(_collect_seed_vectors(valid_df, entries))
        if start is None
        else start
    )

    row_schema = valid_df.schema["row"].dataType
    block_schema = (
        StructType()
        .add("rows", ArrayType(row_schema))
        .add("trees", ArrayType(BinaryType()))
    )
    blocks_df = checkpoint(
        valid_df.drop("key").mapInArrow(
            partial(_build_ball_trees, cut=split_vectors), block_schema
        )
    )
    for _ in range(iterations):
        codebooks = _update_centroids(blocks_df, codebooks)
    encoded_schema = (
        StructType().add("row", row_schema).add("code", "binary").add("error", "long")
    )
    encoded_df = blocks_df.mapInArrow(
        partial(_encode_batches, codebooks=codebooks), encoded_schema
    )
    return CompressedVectors(
        encoded_df.select("row.*", "code", "error"), codebooks, scale
    )


def _collect_seed_vectors(kept: DataFrame, count: int) -> pa.ListArray:
    seed_rows = (
        kept.orderBy(F.asc_nulls_last("key"), "vector").select("vector").take(count)
    )
    return pa.array([row.vector for row in seed_rows], pa.list_(pa.float64()))


def _update_centroids(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Update each centroid to the mean of its subvectors. Only codebook-sized totals are collected to the driver."""
    partial_totals_df = blocks.select("trees").mapInArrow(
        partial(_accumulate_centroid_totals, codebooks=codebooks),
        "cell bigint, total bigint",
    )
    totals = _zero_totals(codebooks)
    for flat_index, total in summarize(
        partial_totals_df, ["cell"], total="sum(total)"
    ).collect():
        totals.flat[flat_index] = total
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _to_subvectors(
    vectors: pa.ListArray, parts: int, width: int, scale: int
) -> np.ndarray:
    """Quantise and zero-pad vectors into an integer array indexed by subspace, vector and dimension."""
    quantised = np.zeros((len(vectors), parts * width), np.int64)
    has_value = np.arange(parts * width) < vectors.value_lengths().to_numpy()[:, None]
    quantised[has_value] = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    return quantised.reshape(len(vectors), parts, width).swapaxes(0, 1)


def _build_ball_trees(
    batches: Iterator[pa.RecordBatch], cut: partial
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), BLOCK_VECTORS):
            block = batch[offset : offset + BLOCK_VECTORS]
            trees = [BallTree.of(points).pack() for points in cut(block["vector"])]
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays([0, len(block)], block["row"]),
                    "trees": [trees],
                }
            )


def _accumulate_centroid_totals(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = _zero_totals(codebooks)
    for batch in batches:
        for trees in batch["trees"]:
            totals += list(
                map(BallTree.tally, map(BallTree.unpack, trees.as_py()), codebooks)
            )
    yield pa.record_batch(
        {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, trees in zip(batch["rows"], batch["trees"], strict=True):
            subspace_assignments = list(
                map(BallTree.assign, map(BallTree.unpack, trees.as_py()), codebooks)
            )
            labels, errors = np.transpose(subspace_assignments, (1, 2, 0))
            codes = [code.tobytes() for code in labels.astype(np.uint8)]
            yield pa.record_batch(
                {"row": rows.values, "code": codes, "error": errors.sum(axis=1)}
            )


def _zero_totals(codebooks: np.ndarray) -> np.ndarray:
    """Return a zeroed accumulator for each centroid's component sums, followed by its count."""
    return np.zeros(np.add(codebooks.shape, (0, 0, 1)), np.int64)
