import random

import pytest

from asset_triage.llm import queries
from asset_triage.llm.licenses import TEMPLATES, scan_licenses
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    read_input_rows,
    make_numbered_documents,
    plain_words,
    make_prose,
    uses_python_workers,
    with_clashing_columns,
    write_tables,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_detects_exact_license_phrases(spark, data_dir, tmp_path):
    phrase_edge_cases = [
        "CC-BY cc_by cc cc\nby",
        "éall rights reserved; ALL RIGHTS\tRESERVED",
        "general public",
        "cc by",
    ]
    texts = (
        [row[1] for row in read_input_rows(data_dir)]
        + EDGE_CASE_TEXTS
        + phrase_edge_cases
    )
    result = queries.license_labels(
        spark,
        write_tables(
            spark, tmp_path, documents=(make_numbered_documents(texts), DOCUMENT_SCHEMA)
        ),
    )
    for text, row in zip(texts, sorted(result.collect()), strict=True):
        words = plain_words(text)
        labels_by_pos = {
            pos: label
            for phrase, label in PHRASES.items()
            for pos, word in enumerate(words)
            if phrase.startswith(word)
            and words[pos : pos + len(phrase.split())] == phrase.split()
        }
        first_pos = min(labels_by_pos, default=None)
        last_pos = max(labels_by_pos, default=None)
        assert row[1:6] == (
            len(words),
            len(labels_by_pos),
            first_pos,
            last_pos,
            ",".join(sorted(set(labels_by_pos.values()))),
        )
        assert set(labels_by_pos.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
        assert ("mit" in row.labels) == ("under the MIT License" in (text or ""))
    assert not uses_python_workers(result)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)

    def make_noisy_notice(template):
        noisy_words = [
            word if rng.random() > 0.15 else "other" for word in template.words
        ]
        return f"{make_prose(rng.random(), rng.randrange(70))} {' '.join(noisy_words)}"

    texts = [
        "\n".join(map(make_noisy_notice, rng.choices(TEMPLATES, k=3 if n else 100)))
        for n in range(120)
    ]
    template_windows = [
        (set(template.words), 100 * len(template.words) // percent)
        for template in TEMPLATES
    ]
    for row in scan_licenses(
        make_documents_df(spark, make_numbered_documents(texts)),
        threshold=percent / 100,
    ).collect():
        words = plain_words(texts[row.doc_id])
        overlaps = [
            (
                start,
                template_id,
                len(template_words & set(words[start : start + window_size])),
                len(template_words),
            )
            for start in range(len(words))
            for template_id, (template_words, window_size) in enumerate(
                template_windows
            )
            if words[start] in template_words
        ]
        expected = [
            (start, template_id, overlap / size)
            for start, template_id, overlap, size in overlaps
            if 100 * overlap >= percent * size
        ]
        assert [
            (match.word, match.template, match.containment) for match in row.matches
        ] == expected


def test_labels_noisy_notices_but_not_prose_with_same_words(spark):
    # Synthetic sentences and deliberately corrupted license notices.
    cases = {
        "The hotel reserved a room for all guests who came to the talk on human rights.": [],
        "She studied at MIT under a famous chemist, and lost the license to drive that year.": [],
        "The House of Commons debated the attribution of creative works.": [],
        "Mozilla held a public meeting about its liquor license.": [],
        "/* Released under the\n * MIT\n * (Expat) License */": ["mit"],
        "# Mozilla\n# Public\n# License": ["mpl"],
        "Redistribution and use in source and binary f0rms, with or\n// without any modification, "
        "are permitted provided that these conditions are met:": ["bsd"],
    }
    rows = sorted(
        scan_licenses(
            make_documents_df(spark, make_numbered_documents(cases))
        ).collect()
    )
    assert [row.labels for row in rows] == list(cases.values())


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark, as_if_large):
    docs = with_clashing_columns(
        make_documents_df(
            spark, [make_document(None, "Mozilla Public License", None, None)] * 2
        )
    )
    assert [
        (row.labels, row.score, row.row) for row in scan_licenses(docs).collect()
    ] == [(["mpl"], 1, "mine")] * 2
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        scan_licenses(docs, threshold=0)
