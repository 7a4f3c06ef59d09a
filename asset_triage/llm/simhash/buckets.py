"""Link similar fingerprints within a partition, skipping pairs already known to be in the same cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator

from asset_triage.llm.simhash.bitslices import (
    iter_pairs_within_radius,
    popcount,
    majority_bits,
)
from asset_triage.scaling.components import union_find_roots

# The first pass sorts the fingerprints under each bit rotation and compares them within a sliding window.
BIT_ROTATIONS = (0, 16, 32, 48)
_NEIGHBOUR_WINDOW = 64
_BATCH_ROWS = 16_384


def link_neighbours(
    batches: Iterator[pa.RecordBatch], radius: int, compared: Accumulator | None
) -> Iterator[pa.RecordBatch]:
    """Yield edges (`a`, `b`) connecting each `fingerprint` to its matches in the window of rows after it."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        clusters = _FingerprintClusters(fingerprints, fingerprints, radius, compared)
        clusters.compare_ahead(np.arange(len(batch)))
        yield clusters.links()


def link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int, compared: Accumulator | None
) -> Iterator[pa.RecordBatch]:
    """Yield edges (`a`, `b`) connecting all labels with similar fingerprints in the same bucket.

    Rows must be sorted by bucket.
    """
    for (fingerprints, labels), bucket_sizes in _iter_complete_buckets(batches):
        clusters = _FingerprintClusters(fingerprints, labels, radius, compared)
        bucket_ids = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
        # Skip the first pass for buckets with few rows outside their largest cluster: direct comparison is cheaper.
        _, in_largest_cluster = clusters.within(bucket_ids)
        first_pass_rows = np.flatnonzero(
            np.bincount(bucket_ids, ~in_largest_cluster)[bucket_ids]
            > 2 * len(BIT_ROTATIONS) * _NEIGHBOUR_WINDOW
        )
        for rotation in BIT_ROTATIONS if len(first_pass_rows) else ():
            rotated = clusters.bits[first_pass_rows] << np.uint64(
                rotation
            ) | clusters.bits[first_pass_rows] >> np.uint64(-rotation % 64)
            clusters.compare_ahead(
                first_pass_rows[np.lexsort((rotated, bucket_ids[first_pass_rows]))]
            )
        clusters.compare_across(bucket_ids)
        yield clusters.links()


class _FingerprintClusters:
    """Union-find over labelled fingerprints that merges labels whose fingerprints are within the radius."""

    def __init__(
        self,
        fingerprints: np.ndarray,
        labels: np.ndarray,
        radius: int,
        compared: Accumulator | None,
    ):
        self.bits = fingerprints.astype(np.uint64)
        self._radius = radius
        self._compared = compared
        self._labels, self._node = np.unique(labels, return_inverse=True)
        self._root = np.arange(len(self._labels))

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root label to the minimum label in its cluster."""
        is_non_root = self._root != np.arange(len(self._root))
        return pa.record_batch(
            {"a": self._labels[is_non_root], "b": self._labels[self._root[is_non_root]]}
        )

    def within(self, bucket_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an id for each row's cluster in its bucket, and whether that cluster is the bucket's largest."""
        cluster_keys = bucket_ids * len(bucket_ids) + self._root[self._node]
        _, cluster_ids, sizes = np.unique(
            cluster_keys, return_inverse=True, return_counts=True
        )
        size_keys = sizes[cluster_ids] * len(sizes) + cluster_ids
        return (
            cluster_ids,
            size_keys
            == np.maximum.reduceat(size_keys, _bucket_offsets(bucket_ids))[bucket_ids],
        )

    def compare_ahead(self, rows: np.ndarray) -> None:
        """Compare each of `rows` with the next `_NEIGHBOUR_WINDOW` rows."""
        window_starts = np.arange(len(rows)) + 1
        self._compare(
            rows,
            window_starts,
            np.minimum(window_starts + _NEIGHBOUR_WINDOW, len(rows)),
        )

    def compare_across(self, bucket_ids: np.ndarray) -> None:
        """Compare all rows in a bucket that belong to different clusters and could be within the radius.

        Clusters are laid out contiguously so that each row can skip its own. The largest comes last, in
        descending distance from a pivot, the bucket's majority bits. By the triangle inequality, a row's
        scan can stop at rows that are more than `radius` closer to the pivot.
        """
        cluster_ids, in_largest_cluster = self.within(bucket_ids)
        pivot_similarity = 65 - popcount(
            self.bits
            ^ majority_bits(self.bits, _bucket_offsets(bucket_ids))[bucket_ids]
        )
        sort_keys = 256 * bucket_ids + pivot_similarity * in_largest_cluster
        rows = np.lexsort((cluster_ids, sort_keys))
        cluster_ends = np.zeros(len(rows), np.int64)
        np.maximum.at(cluster_ends, cluster_ids[rows], np.arange(len(rows)) + 1)
        scan_ends = np.searchsorted(
            sort_keys[rows],
            (256 * bucket_ids + pivot_similarity + self._radius)[rows],
            side="right",
        )
        self._compare(rows, cluster_ends[cluster_ids[rows]], scan_ends)

    def _compare(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if self._compared is not None:
            self._compared.add(int(np.maximum(ends - starts, 0).sum()))
        for a, b in iter_pairs_within_radius(
            self.bits[rows], starts, ends, self._radius
        ):
            self._root = union_find_roots(
                self._root, self._node[rows[a]], self._node[rows[b]]
            )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprints and labels of complete buckets in batches, along with the bucket sizes.

    The trailing bucket is buffered because it may continue in the next batch.
    """
    buffer = np.empty((5, 0), np.int64)
    for batch in batches:
        columns = np.stack(
            [
                batch[name].to_numpy()
                for name in ("fingerprint", "label", "mask", "value", "slab")
            ]
        )
        for start in range(0, len(batch), _BATCH_ROWS):
            buffer = np.concatenate(
                [buffer, columns[:, start : start + _BATCH_ROWS]], axis=1
            )
            ends = np.flatnonzero((buffer[2:, 1:] != buffer[2:, :-1]).any(axis=0)) + 1
            if len(ends):
                yield buffer[:2, : ends[-1]], np.diff(ends, prepend=0)
                buffer = buffer[:, ends[-1] :]
    if buffer.size:
        yield buffer[:2], np.array([buffer.shape[1]])


def _bucket_offsets(bucket_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(bucket_ids, prepend=-1))
