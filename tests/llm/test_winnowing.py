import random
import re

import pytest
import xxhash

from asset_triage.llm import queries
from asset_triage.llm.winnowing import (
    TOKEN_PATTERN,
    jaccard_similarity_sql,
    matching_positions_sql,
    winnow,
    winnow_with_next,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_input_rows,
    make_numbered_documents,
    make_prose,
    uses_python_workers,
    sha256,
    with_clashing_columns,
)


def reference_fingerprints(text, k, window):
    def rotate_left(value, bits):
        return (value << bits | value >> (64 - bits)) % 2**64

    tokens = [
        xxhash.xxh64_intdigest(t.encode(), 42)
        for t in re.findall(TOKEN_PATTERN, (text or "").lower(), re.ASCII)
    ]
    if not tokens:
        return []
    tokens += [0] * (k - len(tokens))
    rolling_hash, kgram_hashes = 0, []
    for i, token in enumerate(tokens):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token
            ^ (rotate_left(tokens[i - k], k) if i >= k else 0)
        )
        kgram_hashes += [rolling_hash - (rolling_hash >> 63 << 64)] * (i >= k - 1)
    windows = [
        range(i, min(i + window, len(kgram_hashes)))
        for i in range(max(len(kgram_hashes) - window + 1, 1))
    ]
    return [
        (kgram_hashes[i], i)
        for i in sorted(
            {min(indices, key=lambda i: (kgram_hashes[i], -i)) for indices in windows}
        )
    ]


def compare_pairs(spark, pairs):
    pairs_df = winnow(
        winnow(make_df(spark, pairs, "a string, b string"), "a", "of_a"), "b", "of_b"
    )
    return pairs_df.selectExpr(
        f"{jaccard_similarity_sql('of_a', 'of_b')} AS near",
        f"{matching_positions_sql('of_a', 'of_b')} AS at",
    ).collect()


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 3), (7, 5)])
def test_fingerprints_match_rolling_hash_reference(spark, k, window):
    text_with_ties = " ".join(random.Random(0).choices("ab", k=300))
    texts = [
        *EDGE_CASE_TEXTS,
        text_with_ties,
        *(make_prose(n, n) for n in (*range(16), 2000)),
    ]
    for row in winnow(
        make_documents_df(spark, make_numbered_documents(texts)), k=k, window=window
    ).collect():
        assert list(map(tuple, row.marks)) == reference_fingerprints(
            row.text, k, window
        )


def test_always_locates_shared_twelve_word_passage(spark):
    passages = [make_prose(1000 + n, 12) for n in range(99)]
    pairs = [
        (f"{make_prose(n, n)} {passage} {make_prose(200 + n, 30)}", f"x y {passage} z")
        for n, passage in enumerate(passages)
    ]
    for start, row in enumerate(compare_pairs(spark, pairs)):
        assert row.at and all(start <= position <= start + 7 for position in row.at)


def test_jaccard_similarity_reflects_text_overlap(spark):
    first_half = make_prose(1, 300)
    text = f"{make_prose(1, 300)} {make_prose(2, 300)}"
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (text, f"{first_half} {make_prose(3, 300)}"),
        (text, make_prose(4, 600)),
    ]
    same, edited, unrelated, both_blank, one_blank = compare_pairs(
        spark, [*pairs, (None, " "), ("", text)]
    )
    assert (same.near, unrelated.near, both_blank.near, one_blank.near) == (1, 0, 1, 0)
    assert 0.25 < edited.near < 0.42 and unrelated.at == both_blank.at == []


def test_preserves_duplicate_rows_and_clashing_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(None, "a b", None, None, None)] * 2)
    )
    result_df = winnow(docs_df)
    assert (
        result_df.columns == [*docs_df.columns, "marks"]
        and result_df.drop("marks").collect() == docs_df.collect()
    )
    assert (
        not uses_python_workers(result_df) and winnow(docs_df.limit(0)).collect() == []
    )


def test_edit_and_next_document_similarities_match_reference(spark, data_dir):
    def jaccard_similarity(*pair):
        left, right = (
            {hash_value for hash_value, _ in fingerprints} for fingerprints in pair
        )
        return len(left & right) / len(left | right) if left | right else 1.0

    def serialize_fingerprints(fingerprints):
        return ",".join(
            f"{hash_value % 2**64:X}:{position}"
            for hash_value, position in fingerprints
        )

    texts = [row[1] for row in read_input_rows(data_dir)[:150]] + [
        text for text in EDGE_CASE_TEXTS for _ in range(2)
    ]
    paired_df = winnow_with_next(
        with_clashing_columns(make_documents_df(spark, make_numbered_documents(texts)))
    )
    result_df = queries.compare_edits(
        paired_df.selectExpr("*", "left(text, 900) || left(next.text, 300) AS edited")
    )
    texts = [text or "" for text in texts]
    fingerprints = [reference_fingerprints(text, 5, 8) for text in texts]
    expected = []
    for n, text in enumerate(texts):
        edited = text[:900] + texts[n - 1][:300]
        pair = fingerprints[n], reference_fingerprints(edited, 5, 8)
        similarities = jaccard_similarity(*pair), jaccard_similarity(
            fingerprints[n], fingerprints[n - 1]
        )
        expected.append(
            (
                n,
                len(text),
                sha256(edited),
                *map(serialize_fingerprints, pair),
                *similarities,
            )
        )
    assert_same_rows(result_df.collect(), expected)
    assert not uses_python_workers(result_df)
