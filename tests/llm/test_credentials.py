"""Tests for secret detection and redaction. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

from asset_triage.llm import queries
from asset_triage.llm.credentials import KINDS, SECRET, find_secrets, redact_secrets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    read_input_rows,
    make_numbered_documents,
    uses_python_workers,
    with_clashing_columns,
    write_tables,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
SECRET_KEY = "MadeUp/Key" * 4
HEX_TOKEN = "0123456789abcdef01234567"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def make_random_texts(count):
    rng = random.Random(1)
    fragments = [
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        SECRET_KEY,
        HEX_TOKEN,
        HEX_TOKEN[1:],
        "Token = '",
        "PASSWORD:",
        "api_key=",
        "pwd=",
        "abc",
        "user: ",
    ]
    fragments += [
        "https://",
        "bob:",
        "@",
        "db.test",
        "host=",
        "😀é",
        "toKen=",
        "\n",
        "\n\n",
        "\n[db]\n",
        "word " * 9,
    ]
    return [
        "".join(
            fragment + rng.choice(["", " "])
            for fragment in rng.choices(fragments, k=30)
        )
        for _ in range(count)
    ]


def brute_force_spans(text, max_distance):
    scope_boundaries = [
        match.start()
        for match in re.finditer(
            r"\n(?=[ \t\r]*(\n|---|\[[^\]\n]{1,80}\][ \t\r]*\n))", text
        )
    ]
    candidates = [
        (
            match.start(1),
            rank,
            match.end(1),
            kind,
            sum(pos <= match.start(1) for pos in scope_boundaries),
        )
        for rank, kind in enumerate(KINDS)
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if len(match[1]) >= kind.least_chars
    ]
    strong_spans = [
        (start, end) for start, _, end, kind, _ in candidates if not kind.weak
    ]
    candidates = [
        c
        for c in candidates
        if not c[3].weak
        or not any(start <= c[0] and c[2] <= end for start, end in strong_spans)
    ]
    spans = []
    for start, _, end, kind, scope in sorted(candidates):
        counterparts = [
            (max(other_start - end, start - other_end, 0), other_start)
            for other_start, _, other_end, other_kind, other_scope in candidates
            if scope == other_scope
            and (kind.role == SECRET) != (other_kind.role == SECRET)
        ]
        distance, counterpart_start = min(
            counterparts, default=(max_distance + 1, None)
        )
        if distance <= max_distance or not kind.weak:
            spans.append(
                (
                    kind.name,
                    kind.role,
                    start,
                    end,
                    kind.weak,
                    counterpart_start if distance <= max_distance else None,
                )
            )
    return spans


def test_strong_spans_match_regex_reference(spark, data_dir, tmp_path):
    texts = (
        [row[1] for row in read_input_rows(data_dir)]
        + EDGE_CASE_TEXTS
        + make_random_texts(100)
        + [f"token={HEX_TOKEN} " * 3000]
    )
    result = queries.secret_spans(
        spark,
        write_tables(
            spark, tmp_path, documents=(make_numbered_documents(texts), DOCUMENT_SCHEMA)
        ),
    )
    rows = sorted(result.collect())
    assert not uses_python_workers(result)
    for text, row in zip(texts, rows, strict=True):
        expected = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        assert row[1:4] == tuple(
            sum(rank == kind for _, rank, _ in expected) for kind in range(3)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(span for *_, span in expected).encode()
            ).hexdigest()
        )
        assert {span for *_, span in expected} <= set(row.spans.split(","))


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    spans_by_text = {
        "😀 Token = 'abcdef'": "assign:2:17",
        f"api_key={HEX_TOKEN}": "assign:0:32,hex:8:32",
        "password = abcde": "",
        "token=token:abcdefg": "",
    }
    result = queries.secret_spans(
        spark,
        write_tables(
            spark,
            tmp_path,
            documents=(make_numbered_documents(list(spans_by_text)), DOCUMENT_SCHEMA),
        ),
    )
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in spans_by_text.values()
    ]
    assert [
        (row.spans, row.base_sha256) for row in sorted(result.collect())
    ] == expected


def test_interval_join_matches_brute_force(spark, as_if_large):
    texts = make_random_texts(300)
    for row in find_secrets(
        make_documents_df(spark, make_numbered_documents(texts)), reach=40
    ).collect():
        assert list(map(tuple, row.spans)) == brute_force_spans(row.text, 40)


def test_weak_matches_are_redacted_only_near_a_counterpart(spark):
    clean_texts = [
        SECRET_KEY,
        "user: bob at https://db.test/x",
        "pwd=abc pin=123",
        "user=bob\n\npwd=abc",
    ]
    clean_texts += ["user=bob\n[other]\npwd=abc", f"user=bob{' ' * 253}pwd=abc"]
    redactions = {
        f"{ACCESS_KEY} {SECRET_KEY}": "# #",
        f"user=bob{' ' * 252}pwd=abc": f"user=#{' ' * 252}pwd=#",
        "😀 sql://bob:ab@db.test:54/main": "😀 sql://#:#@#/main",
        f'﻿token = "x{HEX_TOKEN}y"﻿{HEX_TOKEN}﻿': '﻿token = "#"﻿#﻿',
    }
    rows = redact_secrets(
        make_documents_df(spark, make_numbered_documents([*redactions, *clean_texts])),
        length="n_chars",
        mask="#",
    ).collect()
    assert_same_rows(
        rows, make_numbered_documents([*redactions.values(), *clean_texts])
    )


def test_redaction_preserves_edge_case_rows_and_clashing_columns(spark):
    rows = make_numbered_documents(EDGE_CASE_TEXTS) + [(None, None, None, None, None)]
    docs = with_clashing_columns(
        make_documents_df(spark, rows + [make_document(None, HEX_TOKEN)] * 2)
    )
    redacted = redact_secrets(docs, length="n_chars")
    assert redacted.columns == docs.columns
    expected = with_clashing_columns(
        make_documents_df(spark, rows + [make_document(None, "<SECRET>")] * 2)
    )
    assert_same_rows(redacted.collect(), expected.collect())
    assert find_secrets(docs.limit(0)).collect() == []
