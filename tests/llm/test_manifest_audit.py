from collections import Counter

import pytest

from asset_triage import InputError
from asset_triage.llm.manifest_audit import publish_manifest, load_published_manifest
from asset_triage.sinks.editions import load_current_snapshot, begin_snapshot
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    make_numbered_documents,
    uses_python_workers,
    with_clashing_columns,
)

UNCHANGED_DOCS = [
    make_document(50, "steady", source="books"),
    make_document(51, "steady", source=""),
]
FIRST_SNAPSHOT = [
    *make_numbered_documents(EDGE_CASE_TEXTS),
    *UNCHANGED_DOCS,
    *[make_document(None, "copy", source=None)] * 3,
    make_document(60, "moves"),
]
# Simulate corrupted, deleted, duplicated, moved and added rows.
SECOND_SNAPSHOT = [
    *make_numbered_documents(
        ["", None, *EDGE_CASE_TEXTS[2:-2], EDGE_CASE_TEXTS[-2] + "x"]
    ),
    *UNCHANGED_DOCS,
    *[make_document(None, "copy", source=None)] * 4,
    make_document(60, "moves", source="news"),
]


def reference_audit(manifest_rows, actual_rows):
    for key in {(row[3], row[0]) for row in manifest_rows + actual_rows}:
        before, after = (
            Counter(row for row in rows if (row[3], row[0]) == key)
            for rows in (manifest_rows, actual_rows)
        )
        status = (
            "unchanged"
            if before == after
            else "missing" if not after else "added" if not before else "altered"
        )
        yield *key, before.total(), after.total(), status


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    publish_manifest(
        with_clashing_columns(make_documents_df(spark, FIRST_SNAPSHOT)), manifest_dir
    )
    return manifest_dir


@pytest.mark.parametrize(
    "copy", [FIRST_SNAPSHOT, SECOND_SNAPSHOT, []], ids=["same", "damaged", "empty"]
)
def test_audit_reports_status_per_key(spark, folder, copy):
    result = load_published_manifest(spark, folder).audit(
        with_clashing_columns(make_documents_df(spark, copy))
    )
    assert_same_rows(result.collect(), reference_audit(FIRST_SNAPSHOT, copy))
    assert not uses_python_workers(result)


def test_manifest_diff_detects_changes_without_source_rows(spark, folder, tmp_path):
    old_manifest = load_published_manifest(spark, folder)
    new_manifest = publish_manifest(
        make_documents_df(spark, SECOND_SNAPSHOT), str(tmp_path)
    )
    expected_changes = [
        row
        for row in reference_audit(FIRST_SNAPSHOT, SECOND_SNAPSHOT)
        if row[-1] != "unchanged"
    ]
    assert_same_rows(
        new_manifest.changes_since(old_manifest).collect(), expected_changes
    )
    assert {row[-1] for row in expected_changes} == {"missing", "added", "altered"}
    assert new_manifest.changes_since(new_manifest).collect() == []


def test_manifest_with_missing_entry_fails_root_hash_verification(
    spark, folder, tmp_path
):
    original_manifest = load_published_manifest(spark, folder)
    assert (
        load_published_manifest(spark, folder, original_manifest.root).root
        == original_manifest.root
    )
    # Tamper with the manifest by dropping an entry. The remaining entries' Merkle proofs are still valid.
    with begin_snapshot(spark, str(tmp_path)) as staged_snapshot:
        staged_snapshot.replace(
            "entries", original_manifest.entries.filter("NOT key <=> 3")
        )
        staged_snapshot.replace("subroots", original_manifest.subroots)
        staged_snapshot.publish(**load_current_snapshot(spark, folder).facts)
    with pytest.raises(InputError, match="does not have the root"):
        load_published_manifest(spark, str(tmp_path), original_manifest.root)


def test_empty_manifest_reports_all_rows_as_added(spark, tmp_path):
    with pytest.raises(LookupError, match="No table"):
        load_published_manifest(spark, str(tmp_path))
    empty_manifest = publish_manifest(make_documents_df(spark, []), str(tmp_path))
    assert_same_rows(
        empty_manifest.audit(make_documents_df(spark, UNCHANGED_DOCS)).collect(),
        reference_audit([], UNCHANGED_DOCS),
    )
