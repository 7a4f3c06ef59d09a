"""Persist a dataset's Merkle manifest and diff copies or newer versions against it.

Both sides of a comparison are counted in one aggregation over digests. No text is shuffled, and
skewed keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from asset_triage.errors import InputError
from asset_triage.functions.sql import identifier
from asset_triage.llm.merkle import (
    DOCUMENT_FIELDS,
    FANOUT,
    Manifest,
    build_manifest,
    leaf_digest,
    compute_root,
    tree_key,
)
from asset_triage.scaling.checkpoints import measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join
from asset_triage.sinks.editions import Snapshot, load_current_snapshot, begin_snapshot

_TABLES = ("entries", "subroots")
_LEAF_COLUMNS = ("group", "key", "leaf")


@dataclass(frozen=True)
class PublishedManifest(Manifest):
    """A stored manifest and its `build_manifest` arguments. Remains readable after later publishes to its folder."""

    fields: Sequence[str]
    key: str
    group: str
    fanout: int

    def audit(self, df: DataFrame) -> DataFrame:
        """Return the manifest row count (`listed`), actual row count (`found`) and `status` per `group` and `key`.

        Keys from both sides are included. The status is `unchanged`, `missing`, `added` or `altered`.
        Rows that share a key are unchanged if each occurs equally often on both sides. Null is a valid
        key and group, and a row that changed groups is missing from one and added to the other. Texts are
        hashed in full and other columns are ignored. If `df` is empty, every manifest entry is missing.
        """
        group, key = map(identifier, (self.group, self.key))
        return _compare(
            self.entries,
            df.selectExpr(f"string({group})", key, leaf_digest(self.fields)).toDF(
                *_LEAF_COLUMNS
            ),
        )

    def changes_since(self, previous: PublishedManifest) -> DataFrame:
        """Return the changes `audit` would report, using only the manifests. Groups with equal subroots are not shuffled.

        Raises:
            InputError: The manifests describe different columns.
        """
        if (list(self.fields), self.key, self.group) != (
            list(previous.fields),
            previous.key,
            previous.group,
        ):
            raise InputError(
                "Manifests of different fields, keys or groups cannot be compared"
            )
        tree = f"{tree_key('group')} AS tree"
        # Equal subroots imply equal keys only if the key is one of the hashed fields.
        is_same = f"{self.key in self.fields} AND count(1) = 2 AND min(subroot) = max(subroot)"
        trees = summarize(
            self.subroots.union(previous.subroots), [tree], is_same=is_same
        )
        changed = measure(trees.filter("NOT is_same").select("tree"))
        before, after = (
            lookup_join(m.entries.selectExpr(*_LEAF_COLUMNS, tree), changed, ["tree"])
            for m in (previous, self)
        )
        return _compare(before, after).filter("status != 'unchanged'")


def publish_manifest(
    df: DataFrame,
    folder: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "source",
    fanout: int = FANOUT,
) -> PublishedManifest:
    """Publish the result of `build_manifest` as the next snapshot in `folder`. An interrupted run publishes nothing."""
    build_params = {
        "fields": list(fields),
        "key": key,
        "group": group,
        "fanout": fanout,
    }
    manifest = build_manifest(df, **build_params)
    with begin_snapshot(df.sparkSession, folder) as draft:
        for name in _TABLES:
            draft.replace(name, getattr(manifest, name))
        return _load_manifest(
            draft.publish(manifest={"root": manifest.root, **build_params})
        )


def load_published_manifest(
    spark: SparkSession, folder: str, trusted_root: str | None = None
) -> PublishedManifest:
    """Load the latest manifest published in `folder`.

    Args:
        trusted_root: A root hash from an independent source. Anyone who can tamper with a dataset may
            also tamper with its manifest, so when this is set the tree is rebuilt from the stored leaves.

    Raises:
        InputError: The stored or recomputed root does not match `trusted_root`.
    """
    manifest = _load_manifest(load_current_snapshot(spark, folder))
    if trusted_root is not None and not trusted_root == manifest.root == compute_root(
        manifest.entries, manifest.fanout
    ):
        raise InputError(
            f"The manifest in {folder} does not have the root {trusted_root}"
        )
    return manifest


def _load_manifest(snapshot: Snapshot) -> PublishedManifest:
    return PublishedManifest(
        *map(snapshot.read, _TABLES), **snapshot.facts.get("manifest", {})
    )


def _compare(expected: DataFrame, actual: DataFrame) -> DataFrame:
    combined = expected.selectExpr(*_LEAF_COLUMNS, "true AS is_listed").union(
        actual.selectExpr(*_LEAF_COLUMNS, "false")
    )
    leaf_counts = summarize(
        combined,
        _LEAF_COLUMNS,
        before="count_if(is_listed)",
        after="count_if(NOT is_listed)",
    )
    status = """CASE WHEN bool_and(before = after) THEN 'unchanged'
                     WHEN sum(after) = 0 THEN 'missing'
                     WHEN sum(before) = 0 THEN 'added'
                     ELSE 'altered' END"""
    return summarize(
        leaf_counts,
        ["group", "key"],
        listed="sum(before)",
        found="sum(after)",
        status=status,
    )
