"""Task-local ball trees over integer points, built middle-out using the anchors hierarchy (Moore, 2000).

A node's points are first clustered around sqrt(n) anchors. The clusters are merged bottom-up, tightest
pair first, and each is split recursively in the same way, vectorised across all clusters at one depth.
Every node caches the sum and count of its points.

To assign points to centroids (codebook entries), a node inherits its parent's candidates and prunes those
farther than its nearest centroid for all of its points. If only one remains, the whole node is assigned to it.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from asset_triage.llm.arrays import pack_arrays, concat_ranges, unpack_arrays

LEAF_POINTS = 24
# Radii and distances between centroids have rounding error. This margin avoids pruning a possible nearest centroid.
_ROUNDING_MARGIN = 1 + 1e-9
_MAX_DISTANCE = np.iinfo(np.int64).max
# Above this candidate density, one matrix product is cheaper than gathering individual point-centroid pairs.
_DENSE_SHARE = 0.25


class _BallNode(NamedTuple):
    """A node under construction: a leaf with point indices in `members`, or a parent with two children in `halves`."""

    size: int
    members: np.ndarray | None = None
    halves: tuple[_BallNode, _BallNode] | None = None


class BallTree(NamedTuple):
    """An array-backed ball tree in which node b holds `counts[b]` rows of `points`, starting at `firsts[b]`.

    Its children are nodes `halves[b]` and `halves[b] + 1`; `halves[b]` is 0 for a leaf.
    `order` holds each point's index in the input.
    """

    points: np.ndarray
    order: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    halves: np.ndarray
    sums: np.ndarray
    squared_radii: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> BallTree:
        """Build a tree from one or more rows of 64-bit integers."""
        order = np.arange(len(points))
        nodes, offsets, left_children = (
            _build_subtrees(points.astype(float), [order.copy()]),
            [0],
            [],
        )
        while len(left_children) < len(nodes):
            node, offset = nodes[len(left_children)], offsets[len(left_children)]
            left_children.append(len(nodes) if node.halves else 0)
            if node.halves:
                nodes += node.halves
                offsets += [offset, offset + node.halves[0].size]
            else:
                order[offset : offset + node.size] = node.members

        points = points[order]
        offsets = np.array(offsets)
        counts = np.array([node.size for node in nodes])
        prefix_sums = np.cumsum(np.insert(points, 0, 0, axis=0), axis=0)
        sums = prefix_sums[offsets + counts] - prefix_sums[offsets]
        centred_points = points[concat_ranges(offsets, counts)] - np.repeat(
            sums // counts[:, None], counts, axis=0
        )
        squared_radii = np.maximum.reduceat(
            _squared_norm(centred_points), np.cumsum(counts) - counts
        )
        return cls(
            points, order, offsets, counts, np.array(left_children), sums, squared_radii
        )

    @classmethod
    def unpack(cls, packed: bytes) -> BallTree:
        """Deserialise a tree produced by `pack`."""
        flat_tree = cls(
            **{
                name: array.to_numpy().astype(np.int64)
                for name, array in unpack_arrays(packed).items()
            }
        )
        points = flat_tree.points.reshape(len(flat_tree.order), -1)
        sums = flat_tree.sums.reshape(len(flat_tree.counts), -1)
        return flat_tree._replace(points=points, sums=sums)

    def pack(self) -> bytes:
        """Serialise the tree to bytes, downcasting each array to the smallest dtype that fits its values."""
        downcast_arrays = [
            array.ravel().astype(np.min_scalar_type(-1 - abs(array).max(initial=0)))
            for array in self
        ]
        return pack_arrays(**dict(zip(self._fields, downcast_arrays, strict=True)))

    def tally(self, entries: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the sum of the points assigned to it, followed by their count."""
        (nodes, node_labels), (point_indices, point_labels) = self._owners(entries)
        totals = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(
            totals, node_labels, np.column_stack([self.sums[nodes], self.counts[nodes]])
        )
        np.add.at(
            totals,
            point_labels,
            np.column_stack([self.points[point_indices], np.ones_like(point_indices)]),
        )
        return totals

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and squared distance, in input order. Ties go to the lowest index."""
        (nodes, node_labels), (point_indices, point_labels) = self._owners(entries)
        labels = np.empty(len(self.order), np.int64)
        labels[concat_ranges(self.firsts[nodes], self.counts[nodes])] = np.repeat(
            node_labels, self.counts[nodes]
        )
        labels[point_indices] = point_labels
        inverse_order = np.argsort(self.order)
        return (
            labels[inverse_order],
            _squared_norm(self.points - entries[labels])[inverse_order],
        )

    def _owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return centroid assignments for whole nodes, and for individual points in leaves with multiple candidates."""
        centroid_distances = np.sqrt(_squared_norm(entries[:, None] - entries))
        # Exclude duplicates of earlier centroids up front: they lose every tie and cannot be pruned by distance.
        nodes = np.zeros(1, np.int64)
        candidates = ~np.tril(centroid_distances == 0, -1).any(axis=1)[None]
        node_assignments = []
        leaves = []
        leaf_candidates = []
        while len(nodes):
            distances = _distances(
                self.sums[nodes] // self.counts[nodes, None], entries, candidates
            )
            nearest = distances.argmin(axis=1)
            # Within a node, the difference of two squared distances shifts by at most 2 * radius * centroid distance.
            pruning_bound = (
                2
                * _ROUNDING_MARGIN
                * np.sqrt(self.squared_radii[nodes, None])
                * centroid_distances[nearest]
            )
            candidates = candidates & (
                distances - distances.min(axis=1, keepdims=True) <= pruning_bound
            )
            is_ambiguous = candidates.sum(axis=1) > 1
            is_leaf = self.halves[nodes] == 0
            node_assignments.append(np.stack([nodes, nearest])[:, ~is_ambiguous])
            leaves.append(nodes[is_ambiguous & is_leaf])
            leaf_candidates.append(candidates[is_ambiguous & is_leaf])
            left_children = self.halves[nodes[is_ambiguous & ~is_leaf]]
            nodes = np.concatenate([left_children, left_children + 1])
            candidates = np.tile(candidates[is_ambiguous & ~is_leaf], (2, 1))

        sizes = self.counts[np.concatenate(leaves)]
        point_indices = concat_ranges(self.firsts[np.concatenate(leaves)], sizes)
        distances = _distances(
            self.points[point_indices],
            entries,
            np.repeat(np.concatenate(leaf_candidates), sizes, axis=0),
        )
        return np.concatenate(node_assignments, axis=1), np.stack(
            [point_indices, distances.argmin(axis=1)]
        )


def _build_subtrees(points: np.ndarray, groups: list[np.ndarray]) -> list[_BallNode]:
    """Build a subtree for each group of point indices. Small groups and groups of identical points become leaves."""
    nodes = [_BallNode(len(members), members) for members in groups]
    groups_to_split = [
        i
        for i, members in enumerate(groups)
        if len(members) > LEAF_POINTS and (points[members] != points[members[0]]).any()
    ]
    if groups_to_split:
        clusters, pivots, radii = _assign_anchors(
            points, [groups[i] for i in groups_to_split]
        )
        for i, node in zip(
            groups_to_split,
            _merge_bottom_up(_build_subtrees(points, clusters), pivots, radii),
            strict=True,
        ):
            nodes[i] = node
    return nodes


def _assign_anchors(
    points: np.ndarray, groups: list[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Cluster each group's points around anchors chosen by farthest-first traversal.

    The point farthest from its anchor becomes the next anchor, and points closer to it are reassigned. Returns a
    flat list of clusters, plus pivots and radii indexed by group and anchor. Unused anchors have an infinite radius.
    """
    members, sizes = np.concatenate(groups), np.array(list(map(len, groups)))
    points = points[members]
    starts = np.cumsum(sizes) - sizes
    group_ids = np.repeat(np.arange(len(groups)), sizes)
    max_anchors = math.ceil(math.sqrt(sizes.max()))
    pivots = np.repeat(points[starts, None], max_anchors, axis=1)
    labels = group_ids * max_anchors
    distances = _squared_norm(points - pivots[group_ids, 0])
    for anchor in range(1, max_anchors):
        farthest = np.flatnonzero(
            distances == np.repeat(np.maximum.reduceat(distances, starts), sizes)
        )
        pivots[:, anchor] = pivot = points[farthest[np.searchsorted(farthest, starts)]]
        pivot_distances = np.where(
            anchor**2 < sizes[:, None], _squared_norm(pivots - pivot[:, None]), math.inf
        )
        # Triangle inequality: skip points within half the distance from their anchor to the new one, as they cannot move.
        candidate_indices = np.flatnonzero(4 * distances > pivot_distances.take(labels))
        new_distances = _squared_norm(
            points.take(candidate_indices, axis=0)
            - pivot.take(group_ids[candidate_indices], axis=0)
        )
        is_nearer = new_distances < distances[candidate_indices]
        reassigned = candidate_indices[is_nearer]
        labels[reassigned], distances[reassigned] = (
            group_ids[reassigned] * max_anchors + anchor,
            new_distances[is_nearer],
        )

    label_order = np.argsort(labels, kind="stable")
    used_anchors, offsets = np.unique(labels[label_order], return_index=True)
    radii = np.full((len(groups), max_anchors), math.inf)
    radii.flat[used_anchors] = np.sqrt(
        np.maximum.reduceat(distances[label_order], offsets)
    )
    members = members[label_order]
    return (
        [
            members[start:end]
            for start, end in pairwise([*offsets.tolist(), len(members)])
        ],
        pivots,
        radii,
    )


def _merge_bottom_up(
    nodes: list[_BallNode], centres: np.ndarray, radii: np.ndarray
) -> list[_BallNode]:
    """In each group, repeatedly merge the two nodes with the smallest enclosing ball until only the root remains."""
    counts = np.isfinite(radii).sum(axis=1)
    max_anchors = radii.shape[1]
    starts = np.cumsum(counts) - counts

    def compute_diameters(
        group_ids: np.ndarray, anchor: np.ndarray | int
    ) -> np.ndarray:
        centre_distances = np.sqrt(
            _squared_norm(centres[group_ids] - centres[group_ids, anchor, None])
        )
        centre_distances[np.arange(len(group_ids)), anchor] = math.inf
        return centre_distances + radii[group_ids] + radii[group_ids, anchor, None]

    diameters = np.stack(
        [
            compute_diameters(np.arange(len(counts)), anchor)
            for anchor in range(max_anchors)
        ],
        axis=1,
    )
    for merge_step in range(1, counts.max()):
        group_ids = np.flatnonzero(counts > merge_step)
        # Store the merged node at the lower index, so each group's root ends up in its first slot.
        left, right = np.sort(
            np.divmod(
                diameters[group_ids].reshape(len(group_ids), -1).argmin(axis=1),
                max_anchors,
            ),
            axis=0,
        )
        for i, j in zip(
            (starts[group_ids] + left).tolist(),
            (starts[group_ids] + right).tolist(),
            strict=True,
        ):
            nodes[i] = _BallNode(
                nodes[i].size + nodes[j].size, halves=(nodes[i], nodes[j])
            )
        centres[group_ids, left] = (
            centres[group_ids, left] + centres[group_ids, right]
        ) / 2
        radii[group_ids, left], radii[group_ids, right] = (
            diameters[group_ids, left, right] / 2,
            math.inf,
        )
        diameters[group_ids, left] = diameters[group_ids, :, left] = compute_diameters(
            group_ids, left
        )
        diameters[group_ids, right] = diameters[group_ids, :, right] = math.inf
    return [nodes[start] for start in starts]


def _distances(
    points: np.ndarray, entries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return exact squared distances from each point to its candidate centroids, and `_MAX_DISTANCE` for the rest."""
    if np.count_nonzero(candidates) > _DENSE_SHARE * candidates.size:
        return np.where(
            candidates,
            _squared_norm(points)[:, None]
            - 2 * points @ entries.T
            + _squared_norm(entries),
            _MAX_DISTANCE,
        )
    distances = np.full(candidates.shape, _MAX_DISTANCE)
    point_indices, centroid_indices = np.nonzero(candidates)
    distances[candidates] = _squared_norm(
        points.take(point_indices, axis=0) - entries.take(centroid_indices, axis=0)
    )
    return distances


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
