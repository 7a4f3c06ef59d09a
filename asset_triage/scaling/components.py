"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from asset_triage.scaling.checkpoints import SizedTable, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task contracts edges in slices of about this size to bound memory usage.
LINKS_PER_SLICE = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return a component `label` for each `node` that has an edge to another node.

    Each iteration merges the nodes that are connected within a task and rewrites the edges between
    the merged nodes. Edges are range-partitioned by `place`, so most components fall in one partition
    and converge in one iteration. Random priorities shrink the rest by a constant fraction per
    iteration, regardless of path length. No task needs to hold an entire component.

    Args:
        links: Edges with node IDs `a` and `b`, and a locality key `place` that is similar for nearby edges.
    """
    label_mappings: list[SizedTable] = []
    remaining_edges = _dedupe_edges(links)
    while remaining_edges.rows:
        seed = len(label_mappings)
        candidates_df = (
            remaining_edges.table.repartitionByRange("place", "a", "b")
            .selectExpr(
                "a",
                "b",
                *[
                    f"xxhash64({endpoint}, {seed}) AS priority_{endpoint}"
                    for endpoint in "ab"
                ],
            )
            .mapInArrow(_contract_batches, "node bigint, label bigint")
        )
        label_mappings.append(
            measure(
                summarize(
                    candidates_df,
                    ["node"],
                    label=f"min_by(label, xxhash64(label, {seed}))",
                )
            )
        )
        remaining_edges = _dedupe_edges(
            _relabel(
                _relabel(remaining_edges.table, "a", label_mappings[-1]),
                "b",
                label_mappings[-1],
            )
        )

    if not label_mappings:
        return remaining_edges.table.selectExpr("a AS node", "b AS label")
    # Later iterations produce smaller mappings, so resolve the labels in reverse order.
    resolved = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = measure(
            _relabel(
                mapping.table.selectExpr("node AS member", "label AS merged"),
                "merged",
                resolved,
            ).selectExpr("member AS node", "merged AS label")
        )
    return resolved.table


def union_find_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run local union-find from `root` over edges `a`-`b` and return each node's smallest reachable node."""
    root = root.copy()
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _dedupe_edges(links: DataFrame) -> SizedTable:
    canonical_df = links.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "place"
    )
    return measure(summarize(canonical_df, ["a", "b"], place="min(place)"))


def _relabel(df: DataFrame, column: str, labels: SizedTable) -> DataFrame:
    joined_df = lookup_join(
        df.withColumnRenamed(column, "node"), labels, ["node"], "left"
    )
    return joined_df.selectExpr("*", f"coalesce(label, node) AS {column}").drop(
        "node", "label"
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_SLICE:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(links: pa.Table) -> pa.RecordBatch:
    """Label each node in a slice with the node that has the smallest priority value in its local component."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    priorities = np.concatenate(
        [links["priority_a"].to_numpy(), links["priority_b"].to_numpy()]
    )
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_indices], kind="stable")
    nodes = nodes[priority_order]
    a, b = np.argsort(priority_order)[inverse_indices].reshape(2, -1)
    return pa.record_batch(
        {"node": nodes, "label": nodes[union_find_roots(np.arange(len(nodes)), a, b)]}
    )
