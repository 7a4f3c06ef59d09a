"""Group fingerprints into connected components by Hamming distance. The search is exact.

If the bits are split into radius + 1 bands, two fingerprints within the radius match on at least one
band, so they share the bucket for that band's value. Each task runs bit-sliced comparisons on its
buckets and emits a spanning forest rather than every matching pair.

Templated pages cause skew: a few buckets fill with fingerprints that nearly all belong to one
cluster. For these, a cheap first pass links each fingerprint to its neighbours in a few sort orders,
after which only fingerprints in different clusters are compared. Each task does this locally for its
own buckets. If a bucket is too large for one task, the first pass runs as a separate job. If one
cluster then dominates, the bucket is salted: that cluster is spread across `slab` values and the few
remaining rows are replicated to each. Otherwise the bucket is split again by the pigeonhole
principle, on the bits that still vary within it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame

from asset_triage.llm.expressions import let
from asset_triage.llm.simhash.buckets import (
    BIT_ROTATIONS,
    link_buckets,
    link_neighbours,
)
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.components import connected_components
from asset_triage.scaling.joins import lookup_join

HAMMING_RADIUS = 4
BUCKET_SIZE = 4096

_BUCKET_KEYS = ["mask", "value"]


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return each `fingerprint` that has a match, with its component `label`. Input values must be distinct.

    Args:
        bucket_size: Buckets larger than this are split. Affects only the plan, never the result.
        compared: Accumulator that counts the pairs compared.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_size must be at least 2 ** radius"
        )

    def find_edges(df: DataFrame, link_fn: Callable) -> DataFrame:
        return df.mapInArrow(
            partial(link_fn, radius=radius, compared=compared), "a bigint, b bigint"
        )

    band_masks = [
        sum(1 << bit for bit in range(band, 64, radius + 1))
        for band in range(radius + 1)
    ]
    masks_expr = f"array({', '.join(f'{np.uint64(mask).astype(np.int64)}L' for mask in band_masks)})"
    bucketed_df = _assign_buckets(
        fingerprints.selectExpr("fingerprint", "fingerprint AS label"), masks_expr
    )

    (largest_bucket_size,) = (
        bucketed_df.groupBy(_BUCKET_KEYS)
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()
    )
    first_pass_labels = []
    salted_df = bucketed_df.selectExpr("*", "0L AS slab")
    if largest_bucket_size > bucket_size:
        first_pass_labels = [
            _labels(find_edges(_sort_by_rotations(fingerprints), link_neighbours))
        ]
        labelled_df = fingerprints.select("fingerprint").join(
            first_pass_labels[0], "fingerprint", "left"
        )
        labelled_df = checkpoint(
            labelled_df.selectExpr(
                "fingerprint", "coalesce(label, fingerprint) AS label"
            )
        )
        salted_df = _split_oversized_buckets(
            _assign_buckets(labelled_df, masks_expr), radius, bucket_size
        )

    sorted_df = salted_df.repartition(*_BUCKET_KEYS, "slab").sortWithinPartitions(
        *_BUCKET_KEYS, "slab"
    )
    return _labels(
        reduce(DataFrame.union, first_pass_labels, find_edges(sorted_df, link_buckets))
    )


def _assign_buckets(df: DataFrame, masks_expr: str) -> DataFrame:
    """Emit one row per fingerprint and mask. Rows with the same `mask` and masked `value` form a bucket."""
    exploded_df = df.selectExpr(
        "fingerprint", "label", f"explode({masks_expr}) AS mask"
    )
    return exploded_df.selectExpr("*", "fingerprint & mask AS value")


def _labels(edges: DataFrame) -> DataFrame:
    return connected_components(edges.selectExpr("a", "b", "b AS place")).toDF(
        "fingerprint", "label"
    )


def _sort_by_rotations(fingerprints: DataFrame) -> DataFrame:
    rotated_df = fingerprints.selectExpr(
        "fingerprint", f"explode(array{BIT_ROTATIONS}) AS turn"
    ).selectExpr(
        "*",
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS rotated",
    )
    return rotated_df.repartitionByRange("turn", "rotated").sortWithinPartitions(
        "turn", "rotated"
    )


def _split_oversized_buckets(df: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Split or salt buckets so that each `slab` holds at most about twice `bucket_size` rows.

    Oversized buckets that contain a single cluster are dropped.
    """
    salts_expr = """CASE WHEN main IS NULL THEN array(0L)
                    WHEN slabs > 0 AND label = main THEN array(pmod(xxhash64(fingerprint), slabs))
                    WHEN slabs > 0 THEN sequence(0L, slabs - 1) END"""
    salted_dfs = []
    while True:
        cluster_stats = summarize(
            df,
            [*_BUCKET_KEYS, "label"],
            n="count(1)",
            in_any="bit_or(fingerprint)",
            in_all="bit_and(fingerprint)",
        )
        bucket_stats = summarize(
            cluster_stats,
            _BUCKET_KEYS,
            n="sum(n)",
            most="max(struct(n, label))",
            varying="bit_or(in_any) ^ bit_and(in_all)",
        )
        split_plans = bucket_stats.filter(f"n > {bucket_size}").selectExpr(
            *_BUCKET_KEYS,
            "most.label AS main",
            f"if(n - most.n BETWEEN 1 AND {bucket_size}, ceil(most.n / {bucket_size}), 0) AS slabs",
            f"if(n - most.n > {bucket_size}, {_refine_masks(radius)}, NULL) AS finer",
        )
        oversized_buckets = measure(split_plans, to_split="count(finer)")
        joined_df = lookup_join(df, oversized_buckets, _BUCKET_KEYS, "left")
        salted_dfs.append(
            joined_df.selectExpr(*df.columns, f"explode({salts_expr}) AS slab")
        )
        if not oversized_buckets.metrics["to_split"]:
            return reduce(DataFrame.unionByName, salted_dfs)
        df = checkpoint(_assign_buckets(joined_df, "finer").distinct())


def _refine_masks(radius: int) -> str:
    """Build SQL for radius + 1 masks, each extending `mask` with one band of the `varying` bits.

    More than 2 ** radius distinct fingerprints must vary in more than `radius` bits, so every band
    splits its bucket.
    """
    band_bits = f"filter(bits, (bit, n) -> n % {radius + 1} = part)"
    masks_expr = f"transform(sequence(0, {radius}), part -> aggregate({band_bits}, mask, (wider, bit) -> wider | bit))"
    return let(
        "bits",
        "array_remove(transform(sequence(0, 63), n -> varying & shiftleft(1L, n)), 0L)",
        masks_expr,
    )
