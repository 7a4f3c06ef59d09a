"""Compute many rankings of the same items without shuffling one row per item per ranking.

This is a range-partitioned sort that shuffles rows as compressed columnar blocks (the `parcel` column).
The first shuffle carries the sort keys, the second only the ranks, and nothing is persisted in between.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from asset_triage.scaling.joins import get_shuffle_partitions

# Approximate maximum number of rows that a worker compresses, sorts or assembles at a time.
ROWS_AT_ONCE = 500_000

_GROUPS_PER_TASK = 8
_SAMPLES_PER_RANGE = 100
# Block column layout. `_REST` holds the sort keys in the first shuffle, and the ranking ID and rank in the second.
_ITEM, _MARK, _REST = 0, 1, slice(2, None)


def get_sample_fraction(items: int) -> float:
    """Return the sample fraction that `rank_many` needs for the given number of items."""
    return min(_SAMPLES_PER_RANGE * _count_ranges(items) / max(items, 1), 1.0)


def rank_many(
    rows: DataFrame,
    sample: DataFrame,
    *,
    ranking: str,
    rankings: int,
    item: str,
    items: int,
    order: Sequence[str],
    mark: str,
) -> DataFrame:
    """Return one row per `item` with arrays of its exact 1-based `ranks` and its `marks`, ordered by `ranking`.

    Args:
        rows: One row for each of the `items` in each of the `rankings`. Both have integer IDs.
        sample: The rows of one ranking, sampled at `get_sample_fraction`. They never affect the result.
        order: Ascending SQL sort keys, non-null and exactly representable as doubles. The lower item ID wins ties.
        mark: A non-null boolean column that is returned alongside the rank.
    """
    sort_keys = order[:-1] if order[-1] == item else order
    key_exprs = [f"double({key}) AS key_{i}" for i, key in enumerate(sort_keys)]
    columns = [f"double({item}) AS item", f"double({mark}) AS mark", *key_exprs]
    bounds = _cuts(sample.selectExpr(*columns), _count_ranges(items))
    num_ranges = bounds.shape[1] + 1
    batch_size = ROWS_AT_ONCE
    items_per_bucket = max(batch_size // rankings, 1)
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(items * rankings / batch_size / _GROUPS_PER_TASK),
    )

    def partition_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_to_arrays(batches, batch_size):
            blocks = []
            for ranking_id, values in _group_by_label(batch[:-1], batch[-1]):
                rows_by_range = dict(
                    _group_by_label(values, _assign_ranges(values, bounds))
                )
                offset = 0
                # Give every range the row count of the preceding ranges to avoid a separate counting pass.
                for range_id in range(num_ranges):
                    range_rows = rows_by_range.get(range_id, values[:, :0])
                    blocks.append(
                        {
                            "ranking": ranking_id,
                            "range": range_id,
                            "ahead": offset,
                            "parcel": _compress_columns(range_rows),
                        }
                    )
                    offset += range_rows.shape[1]
            yield pa.RecordBatch.from_pylist(blocks)

    def rank_range(group: pa.Table) -> pa.Table:
        values = _decompress_columns(group["parcel"], len(columns))
        ranks = np.empty(values.shape[1])
        ranks[_argsort_rows(values)] = (
            np.arange(len(ranks)) + group["ahead"].to_numpy().sum() + 1
        )
        results = np.vstack(
            [
                values[_ITEM],
                values[_MARK],
                np.full(len(ranks), group["ranking"][0].as_py()),
                ranks,
            ]
        )
        buckets = _group_by_label(
            results[:, values[_ITEM].argsort()],
            np.sort(values[_ITEM]) // items_per_bucket,
        )
        blocks = [
            {"bundle": bucket_id, "parcel": _compress_columns(bucket_rows)}
            for bucket_id, bucket_rows in buckets
        ]
        return pa.Table.from_pylist(
            blocks, pa.schema({"bundle": pa.int64(), "parcel": pa.binary()})
        )

    def assemble_item_ranks(group: pa.Table) -> pa.Table:
        results = _decompress_columns(group["parcel"], 4)
        item_ids, _, ranking_ids, _ = results
        item_ids, marks, _, ranks = results[:, np.lexsort([ranking_ids, item_ids])]
        offsets = pa.array(range(0, len(item_ids) + 1, rankings), pa.int32())
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column)
            for column in (ranks.astype(np.int64), marks > 0)
        ]
        return pa.table(
            [item_ids[::rankings].astype(np.int64), *list_arrays],
            [item, "ranks", "marks"],
        )

    return (
        rows.selectExpr(*columns, f"double({ranking}) AS ranking")
        .mapInArrow(
            partition_into_blocks,
            "ranking bigint, range bigint, ahead bigint, parcel binary",
        )
        .repartition(num_partitions, "ranking", "range")
        .groupBy("ranking", "range")
        .applyInArrow(rank_range, "bundle bigint, parcel binary")
        .repartition(num_partitions, "bundle")
        .groupBy("bundle")
        .applyInArrow(
            assemble_item_ranks,
            f"{item} bigint, ranks array<bigint>, marks array<boolean>",
        )
    )


def _count_ranges(items: int) -> int:
    return max(math.ceil(items / ROWS_AT_ONCE), 1)


def _cuts(sample: DataFrame, num_ranges: int) -> np.ndarray:
    """Return the range boundaries: the sampled rows that start each range after the first."""
    sample_rows = sample.collect() if num_ranges > 1 else []
    values = np.array(sample_rows, np.float64).reshape(-1, len(sample.columns)).T
    return (
        values[
            :,
            _argsort_rows(values)[
                np.arange(1, num_ranges) * len(sample_rows) // num_ranges
            ],
        ]
        if sample_rows
        else values
    )


def _argsort_rows(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows. As in Spark, NaN sorts last and -0.0 equals 0.0."""
    return np.lexsort([values[_ITEM], *values[_REST][::-1]])


def _assign_ranges(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each row's range ID: the number of boundaries that sort at or before it."""
    if not bounds.size:
        return np.zeros(values.shape[1])
    sort_indices = _argsort_rows(np.hstack([bounds, values]))
    range_ids = np.empty_like(sort_indices)
    range_ids[sort_indices] = np.cumsum(sort_indices < bounds.shape[1])
    return range_ids[bounds.shape[1] :]


def _rebatch_to_arrays(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[np.ndarray]:
    """Combine Arrow batches into columnar NumPy arrays of roughly `rows` records each."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(np.vstack([column.to_numpy() for column in batch.columns]))
        row_count += len(batch)
        if row_count >= rows:
            combined = np.hstack(buffer)
            buffer = []
            row_count = 0
            yield combined
    if row_count:
        yield np.hstack(buffer)


def _group_by_label(
    values: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each label with its rows, preserving row order within each group."""
    sort_indices = labels.argsort(kind="stable")
    for group_indices in np.split(
        sort_indices, np.flatnonzero(np.diff(labels[sort_indices])) + 1
    ):
        if len(group_indices):
            yield int(labels[group_indices[0]]), values[:, group_indices]


def _compress_columns(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress columns of doubles. Bytes of equal significance mostly match, so they compress well."""
    byte_planes = (
        np.ascontiguousarray(values, "<f8")
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )
    return byte_planes and len(byte_planes).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_columns(blocks: pa.ChunkedArray, columns: int) -> np.ndarray:
    arrays = [np.empty((columns, 0))]
    for block in filter(None, blocks.to_pylist()):
        byte_planes = pa.decompress(
            block[4:], int.from_bytes(block[:4], "little"), "zstd"
        )
        arrays.append(
            np.frombuffer(byte_planes, np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view("<f8")
            .reshape(columns, -1)
        )
    return np.hstack(arrays)
