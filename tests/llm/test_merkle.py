from collections import defaultdict

import pytest

from asset_triage.llm import merkle, queries
from asset_triage.llm.merkle import build_manifest, root_from_proof
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    read_input_rows,
    uses_python_workers,
    sha256,
    with_clashing_columns,
)


def leaf_by_hand(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def reference_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof as a list of (slot, siblings) steps."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions, strict=True):
            chunk, slot = chunks[position // fanout], position % fanout
            proof.append((slot, chunk[:slot] + chunk[slot + 1 :]))
        nodes, positions = [sha256(*chunk) for chunk in chunks], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout=3):
    """Yield each row with its leaf hash, subroot, root and Merkle proof."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_by_hand(row))
    ):
        groups[row[3]].append(row)
    sources = sorted(
        groups, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        reference_tree(list(map(leaf_by_hand, groups[source])), fanout)
        for source in sources
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    for source, (subroot, proofs), subroot_proof in zip(
        sources, subtrees, subroot_proofs, strict=True
    ):
        for row, proof in zip(groups[source], proofs, strict=True):
            yield row, leaf_by_hand(row), subroot, root, proof + subroot_proof


def reference_proof_results(rows, get_received_text):
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        node = leaf_by_hand((row[0], get_received_text(row), *row[2:]))
        for slot, siblings in proof:
            node = sha256(*siblings[:slot], node, *siblings[slot:])
        all_siblings = [sibling for _, siblings in proof for sibling in siblings]
        yield row[0], leaf, subroot, root, sha256(*all_siblings), node, node == root


def test_only_unmodified_copies_pass_verification(spark, data_dir):
    # Corrupt every third copy on purpose.
    def get_received_text(row):
        return row[1] and row[1].upper() if (row[0] or 0) % 3 == 0 else row[1]

    sources = [None, "", "é", "\uffff", "😀"]
    edge_cases = [
        make_document(-1 - n, text, None, sources[n % 5])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = (
        read_input_rows(data_dir)
        + edge_cases
        + [
            (None,) * 5,
            make_document(7, "a", source="tie"),
            make_document(7, "b", source="tie"),
        ]
        * 2
    )
    docs = make_df(
        spark,
        [(*row, get_received_text(row)) for row in rows],
        f"{DOCUMENT_SCHEMA}, received string",
    )
    result = queries.verify_copies(with_clashing_columns(docs), text="received")
    actual = result.collect()
    assert_same_rows(actual, reference_proof_results(rows, get_received_text))
    assert 0.6 < sum(row.verified for row in actual) / len(
        actual
    ) < 0.7 and not uses_python_workers(result)


@pytest.mark.parametrize(("fanout", "page_nodes"), [(2, 8), (5, 1)])
def test_manifest_matches_reference_across_tree_and_page_sizes(
    spark, monkeypatch, as_if_large, fanout, page_nodes
):
    monkeypatch.setattr(merkle, "PAGE_NODES", page_nodes)
    rows = [
        make_document(-n, "text", source=f"of {size}")
        for size in (1, 2, 3, 4, 5, 8, 9, 25, 26)
        for n in range(size)
    ]
    rows += [make_document(None, "copy", source="copies")] * 40
    manifest = build_manifest(make_documents_df(spark, rows), fanout=fanout)
    expected = list(reference_manifest(rows, fanout))
    result = manifest.entries.selectExpr(
        "key", "group", "leaf", "subroot", root_from_proof("leaf", "proof"), "proof"
    )
    assert_same_rows(
        [(*row[:-1], list(map(tuple, row.proof))) for row in result.collect()],
        [(row[0], row[3], *digests) for row, *digests in expected],
    )
    assert manifest.root == expected[0][3]
    assert manifest.subroots.filter("group = 'of 1'").collect() == [
        ("of 1", 1, leaf_by_hand(rows[0]))
    ]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    docs = make_documents_df(spark, [make_document(1, "")])
    leaf = leaf_by_hand(make_document(1, ""))
    assert queries.verify_copies(docs).collect() == [
        (1, leaf, leaf, leaf, sha256(), leaf, True)
    ]
    empty_manifest = build_manifest(docs.limit(0))
    assert (
        empty_manifest.entries.collect(),
        empty_manifest.subroots.collect(),
        empty_manifest.root,
    ) == ([], [], None)
