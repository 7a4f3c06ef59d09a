import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from asset_triage.llm import queries
from asset_triage.llm.quality_rules import (
    apply_quality_rules,
    add_text_stats,
    compute_iqr_fences,
    merge_sketches,
    build_sketches,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    read_input_rows,
    make_low_quality_text,
    make_numbered_documents,
    make_prose,
    uses_python_workers,
    with_clashing_columns,
    split_words,
    write_tables,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        base_failed,
    )


def reference_passing_ids(rows):
    """Yield the IDs of passing documents, computing quartiles on values rounded to their 1% bucket midpoint."""
    gamma = 1.01 / 0.99
    metrics = {}
    groups = defaultdict(list)
    for doc_id, text, lang, source, _ in rows:
        words, chars, symbols, duplicate_lines, repeated_words, base_failed = (
            reference_counts(text)
        )
        if not base_failed:
            lines = sum(bool(split_words(line)) for line in text.split("\n"))
            values = metrics[doc_id, lang, source] = (
                chars / words,
                symbols / words,
                duplicate_lines / lines,
                repeated_words / words,
            )
            rounded = [
                x and 2 * gamma ** math.ceil(math.log(x, gamma)) / (1 + gamma)
                for x in values
            ]
            for group in ((), (lang,), (lang, source)):
                groups[group].append(rounded)
    for (doc_id, lang, source), values in metrics.items():
        group_values = next(
            (
                groups[group]
                for group in ((lang, source), (lang,))
                if len(groups[group]) >= 30
            ),
            groups[()],
        )
        q1, q3 = np.quantile(group_values, [0.25, 0.75], axis=0, method="inverted_cdf")
        margin = 3 * np.maximum(q3 - q1, [0.6, 0.03, 0.12, 0.12])
        if values[0] >= q1[0] - margin[0] and all(values <= q3 + margin):
            yield doc_id


def test_counts_match_reference_and_clean_documents_pass(spark, data_dir, tmp_path):
    small_vocab_texts = [
        " ".join(random.Random(n).choices(["a", "b", "c", "ab", "d\n", "\n"], k=n))
        for n in range(80)
    ]
    half_repeated = f"{make_prose(1, 15)} {make_prose(2, 30)} {make_prose(1, 15)}"
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        make_prose(0, 49),
        make_prose(0, 50),
        half_repeated,
        "a\n \na\n \na \na\r\n",
    ]
    rows = read_input_rows(data_dir) + [
        make_document(-1 - n, text) for n, text in enumerate(edge_cases)
    ]
    result = queries.quality_verdicts(
        spark, write_tables(spark, tmp_path, documents=(rows, DOCUMENT_SCHEMA))
    )
    actual = result.collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(row[0], *reference_counts(row[1])) for row in rows],
    )
    assert not uses_python_workers(result) and not any(
        row.kept for row in actual if row.base_failed
    )
    assert {row.doc_id for row in actual if row.kept} == set(
        reference_passing_ids(rows)
    )

    labels = {doc_id: label for doc_id, label, _ in read_input_rows(data_dir, "labels")}
    bad_kept, good_kept = (
        [r.kept for r in actual if labels.get(r.doc_id) == label and not r.base_failed]
        for label in (0, 1)
    )
    assert np.mean(good_kept) > 0.97 and np.mean(bad_kept) < 0.5


def test_iqr_fences_are_per_group_with_fallback_for_small_groups(spark, as_if_large):
    rows = [make_document(n, make_prose(n, 80), "en", None) for n in range(150)]
    rows += [
        make_document(n, make_low_quality_text(n, 80), "sh", "code") for n in range(40)
    ]
    groups = [
        ("en", None),
        ("sh", "code"),
        ("sh", "rare"),
        ("en", "rare"),
        (None, None),
    ]
    rows += [
        make_document(-1 - n, make_low_quality_text(n, 80), *group)
        for n, group in enumerate(groups)
    ]
    actual = apply_quality_rules(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert len(actual) == len(rows) and {row.words for row in actual} == {"mine"}
    assert {row.doc_id for row in actual if not row.kept} == {-1, -4, -5}
    assert all("symbols" in row.broken_rules for row in actual if not row.kept)


def test_merged_sketches_match_full_dataset_quartiles(spark):
    texts = [make_prose(n, 60) + " " + "x" * n for n in range(200)]
    stats_df = add_text_stats(make_documents_df(spark, make_numbered_documents(texts)))
    merged = merge_sketches(
        build_sketches(stats_df.filter("doc_id < 70")),
        build_sketches(stats_df.filter("doc_id >= 70")),
    )
    assert_same_rows(merged.collect(), build_sketches(stats_df).collect())
    exact_quartiles = np.quantile(
        [len("".join(split_words(text))) / 61 for text in texts[1:]], [0.25, 0.75]
    )
    for row in compute_iqr_fences(merged, width=0).collect():
        assert tuple(row.fences["word_length"]) == pytest.approx(
            tuple(exact_quartiles), rel=0.015
        )


def test_iqr_fences_apply_to_small_corpus_and_min_group_size_is_configurable(spark):
    docs = make_documents_df(
        spark,
        [
            *make_numbered_documents(make_prose(n, 80) for n in range(9)),
            make_document(9, make_low_quality_text(0, 80), "sh"),
        ],
    )
    assert [
        row.doc_id for row in apply_quality_rules(docs).collect() if not row.kept
    ] == [9]
    assert all(
        row.kept for row in apply_quality_rules(docs, least_documents=1).collect()
    )


def test_identical_documents_all_pass(spark):
    docs = make_documents_df(
        spark, [make_document(None, make_low_quality_text(0, 60), None, None)] * 2
    )
    assert [row.kept for row in apply_quality_rules(docs).collect()] == [True, True]
    assert apply_quality_rules(docs.limit(0)).collect() == []
