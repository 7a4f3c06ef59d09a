"""Build a Merkle manifest of a dataset: one root for all rows, a subroot per group, and a proof per row.

Each tree level is computed as a pivot. A node goes into slot column `index % fanout` of its parent, and
the parent's digest is the hash of its concatenated slot digests. When proofs are built top-down, a node's
siblings are the other slot columns of its parent.

Rows are numbered with range partitioning, so large groups do not cause skew. One shuffle then co-locates
*pages* of consecutive nodes, within which several levels are pivoted and later unpivoted without another
shuffle. Proofs are therefore joined per page, and row-level proofs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from asset_triage.functions.sql import identifier, string
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join
from asset_triage.scaling.ordering import number_rows

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
# Maximum nodes in a page's bottom level. A page is one row holding as many full levels as this limit allows.
PAGE_NODES = 256


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree of a dataset. All digests are SHA-256 in lowercase hexadecimal.

    Attributes:
        entries: One entry per input row, with its `key`, `group`, `position` in the group, `leaf`,
            `subroot`, `root`, `proof` and the `carried` struct. A proof lists the node's `slot` and
            `siblings` at each level, from leaf to root.
        subroots: One row per `group`, with its number of `leaves` and its `subroot`.
        root: The root digest, or None if the dataset is empty.
    """

    entries: DataFrame
    subroots: DataFrame
    root: str | None


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "source",
    fanout: int = FANOUT,
    carry: Mapping[str, str] | None = None,
) -> Manifest:
    """Hash `fields` into leaves, each group's leaves into a subroot, and the subroots into a root.

    Every `fanout` consecutive nodes are hashed into a parent until one node remains. A trailing partial
    chunk is hashed too, even if it has only one node. Groups are sorted by UTF-8 bytes, nulls first.
    Leaves are sorted by `key`, nulls first, with ties broken by digest; duplicate rows produce duplicate
    leaves. Null and empty fields hash differently, and each text is hashed once, in full, regardless of
    length. Other columns are ignored, and empty input produces empty DataFrames.

    Args:
        carry: SQL expressions over the input columns, keyed by field name in the `carried` struct.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    carried_fields = ", ".join(
        f"{sql} AS {identifier(name)}" for name, sql in (carry or {}).items()
    )
    payload = f"{identifier(key)} AS key, {leaf_digest(fields)} AS digest"
    leaves = rows.selectExpr(
        f"{tree_key(identifier(group))} AS tree",
        (
            f"struct({payload}, struct({carried_fields}) AS carried) AS node"
            if carry
            else f"struct({payload}) AS node"
        ),
    )
    group_trees, root_tree, root = _build_trees(leaves, fanout)
    empty_proof_expr = (
        "CAST(array() AS array<struct<slot: int, siblings: array<string>>>) AS proof"
    )
    subroot_proofs = root_tree.prove(
        root_tree.tops.selectExpr("tree", empty_proof_expr)
    )
    group_expr = "if(tree = '', NULL, substring(tree, 2)) AS group"
    entries = group_trees.prove(
        subroot_proofs.selectExpr("node.key AS tree", "proof", "node.digest AS subroot")
    ).selectExpr(
        "node.key",
        group_expr,
        "index AS position",
        "node.digest AS leaf",
        "subroot",
        f"{string(root or '')} AS root",
        "proof",
        *["node.carried"] * bool(carry),
    )
    return Manifest(
        entries,
        group_trees.tops.selectExpr(group_expr, "leaves", "digest AS subroot"),
        root,
    )


def compute_root(entries: DataFrame, fanout: int = FANOUT) -> str | None:
    """Compute the root from `group`, `key` and `leaf`. Unlike proofs, this reveals missing or duplicate entries."""
    leaves = entries.selectExpr(
        f"{tree_key('group')} AS tree", "struct(key, leaf AS digest) AS node"
    )
    return _build_trees(leaves, fanout)[-1]


def tree_key(group: str) -> str:
    """Return SQL for a non-null group key that preserves sort order and distinguishes null from empty."""
    return f"coalesce('+' || string({group}), '')"


def leaf_digest(fields: Sequence[str]) -> str:
    """Return SQL that hashes `fields`, serializing each as `<bytes>:<value>`, or as `-` if null."""
    values = [f"string({identifier(field)})" for field in fields]
    return _sha256_concat(
        [
            f"coalesce(concat(string(octet_length({value})), ':', {value}), '-')"
            for value in values
        ]
    )


def root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL for the root implied by a leaf and its proof. The row is intact if it matches the manifest root."""
    parent_digest = _sha256_concat(["array_insert(step.siblings, step.slot + 1, node)"])
    return f"aggregate({proof}, {leaf}, (node, step) -> {parent_digest})"


def proof_digest(proof: str) -> str:
    """Return SQL that hashes all siblings in a proof, from leaf to root and left to right."""
    return _sha256_concat([f"flatten({proof}.siblings)"])


def _build_trees(
    leaves: DataFrame, fanout: int
) -> tuple[_MerkleForest, _MerkleForest, str | None]:
    """Return the per-group trees, the tree over their subroots, and its root digest."""
    group_trees = _MerkleForest(leaves, ["node.key", "node.digest"], fanout)
    subroots = group_trees.tops.selectExpr(
        "'' AS tree", "struct(tree AS key, digest) AS node"
    )
    root_tree = _MerkleForest(subroots, ["node.key"], fanout)
    return (
        group_trees,
        root_tree,
        next((row.digest for row in root_tree.tops.collect()), None),
    )


class _MerkleForest:
    """One Merkle tree per `tree` value in `leaves`, built from `node.digest` with leaves sorted by `order`.

    Attributes:
        tops: The root `digest` and the number of `leaves` of each `tree`.
    """

    def __init__(self, leaves: DataFrame, order: Sequence[str], fanout: int):
        self._fanout = fanout
        self._storeys: list[tuple[DataFrame, int]] = []
        # Checkpoint because sorting samples its input first. The partition ID lets duplicates span range partitions.
        checkpointed = checkpoint(
            leaves.selectExpr("*", "spark_partition_id() AS origin")
        )
        numbered = number_rows(checkpointed, ["tree", *order, "origin"], "number").table
        stats = measure(
            summarize(numbered, ["tree"], first="min(number)", leaves="count(1)"),
            widest="max(leaves)",
        )
        nodes = lookup_join(numbered, stats, ["tree"]).selectExpr(
            "tree", "leaves", "number - first AS index", "node"
        )

        height = 1
        levels_per_page = max(int(math.log(PAGE_NODES, fanout)), 1)
        while fanout**height < (stats.metrics["widest"] or 0):
            height += 1
        for base_level in range(0, height, levels_per_page):
            levels = range(base_level, min(base_level + levels_per_page, height))
            pages = nodes.selectExpr(
                "*", f"index DIV {fanout ** len(levels)} AS page"
            ).repartition("tree", "page")
            for level in levels:
                pages = self._pivot(pages, level)
            self._storeys.append((checkpoint(pages.drop("page")), len(levels)))
            nodes = self._storeys[-1][0].selectExpr(
                "tree", "leaves", "index", "struct(node.digest) AS node"
            )
        self.tops = nodes.select("tree", "leaves", "node.digest")

    def prove(self, root_proofs: DataFrame) -> DataFrame:
        """Return each leaf's `index`, `node` and full `proof`, given one row per `tree` with its root's `proof`."""
        nodes = root_proofs.selectExpr("*", "0L AS index")
        for pages, num_levels in reversed(self._storeys):
            nodes = lookup_join(
                pages.drop("leaves"), measure(nodes.drop("node")), ["tree", "index"]
            )
            for _ in range(num_levels):
                nodes = self._unfold(nodes)
        return nodes

    def _pivot(self, nodes: DataFrame, level: int) -> DataFrame:
        """Aggregate `nodes` into parents with nested children. A tree already reduced to one node is not rehashed."""
        fanout = self._fanout
        slots = {
            f"slot_{slot}": f"first(node) FILTER (WHERE index % {fanout} = {slot})"
            for slot in range(fanout)
        }
        parents = summarize(
            nodes,
            ["tree", "page", "leaves", f"index DIV {fanout} AS index"],
            n="count(1)",
            **slots,
        )
        is_hashed = f"leaves > {fanout**level}"
        digest = f"if({is_hashed}, {_sha256_concat([f'{slot}.digest' for slot in slots])}, slot_0.digest)"
        node = f"struct({digest} AS digest, {is_hashed} AS is_hashed, int(n) AS n, array({', '.join(slots)}) AS slots)"
        return parents.selectExpr("tree", "page", "leaves", "index", f"{node} AS node")

    def _unfold(self, parents: DataFrame) -> DataFrame:
        """Explode `parents` into their children, prepending one step to each child's proof."""

        def build_child_expr(slot: int) -> str:
            siblings = ", ".join(
                f"node.slots[{other}].digest"
                for other in range(self._fanout)
                if other != slot
            )
            step = f"struct({slot} AS slot, slice(array({siblings}), 1, node.n - 1) AS siblings)"
            proof = f"if(node.is_hashed, concat(array({step}), proof), proof)"
            return f"struct(index * {self._fanout} + {slot} AS index, node.slots[{slot}] AS node, {proof} AS proof)"

        children_expr = (
            f"inline(array({', '.join(map(build_child_expr, range(self._fanout)))}))"
        )
        return parents.selectExpr(
            "* EXCEPT (index, node, proof)", children_expr
        ).filter("node IS NOT NULL")


def _sha256_concat(exprs: Sequence[str]) -> str:
    return f"sha2(concat_ws('', {', '.join(exprs)}), 256)"
