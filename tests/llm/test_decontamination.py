"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from asset_triage.llm import queries
from asset_triage.llm.decontamination import (
    Limits,
    automaton,
    decontaminate,
    find_contamination,
    scan,
)
from asset_triage.llm.decontamination.automaton import Automaton, build_automaton
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    read_input_rows,
    make_numbered_documents,
    plain_words,
    make_prose,
    sha256,
    with_clashing_columns,
    write_tables,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_windows(items, max_window_size=10, coverage=Fraction(1)):
    windows = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        size = min(max_window_size, math.ceil(coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[start : start + size])].add(
                "" if item_id is None else str(item_id)
            )
    return windows


def reference_leaks(texts, windows):
    """Yield the word count, matched word positions and matched item IDs for each text."""
    sizes = set(map(len, windows))
    for words in map(tuple, map(plain_words, texts)):
        matches = [
            (start, size)
            for size in sizes
            for start in range(len(words) - size + 1)
            if words[start : start + size] in windows
        ]
        matched_positions = {
            pos for start, size in matches for pos in range(start, start + size)
        }
        yield len(words), matched_positions, sorted(
            {
                item_id
                for start, size in matches
                for item_id in windows[words[start : start + size]]
            }
        )


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_brute_force_on_small_vocabulary(seed, monkeypatch):
    monkeypatch.setattr(automaton, "LANE_WORDS", 1 + seed % 7)
    rng = random.Random(seed)
    max_window_size = 1 + seed % 9
    coverage = Fraction(1 + seed % 4, 4)
    items = [(n, rng.choices("abc", k=rng.randint(1 + seed % 5, 30))) for n in range(8)]
    rows = [
        (str(n), words, min(max_window_size, math.ceil(coverage * len(words))))
        for n, words in items
    ]
    table = pa.table(
        list(map(list, zip(*rows, strict=True))), ["item_id", "words", "window"]
    )
    matcher = Automaton(build_automaton(table)["automaton"][0].as_py())
    texts = [rng.choices("abcx", [9, 9, 9, 1], k=rng.randint(1, 60)) for _ in range(20)]
    offsets = np.cumsum([0, *map(len, texts)])
    starts, ends, matches = matcher.find(
        pa.array(sum(texts, [])).dictionary_encode(), offsets[:-1]
    )

    windows = reference_windows(
        [(n, " ".join(words)) for n, words in items], max_window_size, coverage
    )
    for offset, (word_count, matched_positions, item_ids) in zip(
        offsets, reference_leaks(map(" ".join, texts), windows), strict=False
    ):
        doc_mask = (starts >= offset) & (starts < offset + word_count)
        assert {
            pos
            for span in zip(
                starts[doc_mask] - offset, ends[doc_mask] - offset, strict=True
            )
            for pos in range(*span)
        } == matched_positions
        assert sorted(matcher.items_of(matches[doc_mask])) == item_ids


def test_benchmark_leaks_match_brute_force_on_corpus_and_edge_cases(
    spark, data_dir, tmp_path
):
    edge_case_items = [
        (None, "ONE"),
        (900, None),
        (901, "?!"),
        (902, "la " * 9000),
        (903, "ünï İ"),
        (903, "two words"),
    ]
    items = (
        read_input_rows(data_dir, "benchmark")
        + edge_case_items * 2
        + [(1000, "İ K 😀 no"), (-5, make_prose(5, 12))]
    )
    nine_words, ten_words = (
        " ".join(make_prose(5, 12).split()[:word_count]) for word_count in (9, 10)
    )
    texts = (
        [row[1] for row in read_input_rows(data_dir)]
        + EDGE_CASE_TEXTS
        + [nine_words, ten_words.upper().replace(" ", "_\n"), "two", "words"]
    )
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=(make_numbered_documents(texts), DOCUMENT_SCHEMA),
        benchmark=(items, ITEM_SCHEMA),
    )
    expected = [
        (
            doc_id,
            word_count,
            len(matched_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(matched_positions),
        )
        for doc_id, (word_count, matched_positions, item_ids) in enumerate(
            reference_leaks(texts, reference_windows(items))
        )
    ]
    assert_same_rows(
        [row[:6] for row in queries.benchmark_leaks(spark, input_dir).collect()],
        expected,
    )
    assert [row[2] for row in expected[-4:]] == [0, 10, 0, 0]


def test_sharded_multi_pass_scan_matches_single_shard_scan(spark, monkeypatch, request):
    words = make_prose(1, 300).split()
    items = make_df(
        spark,
        [(1, " ".join(words[:200])), (2, " ".join(words[190:])), (3, make_prose(2, 5))],
        ITEM_SCHEMA,
    )
    texts = [
        " ".join(words[20:260]),
        f"é😀 {' '.join(words[:12])} x, {make_prose(2, 5)}; {make_prose(2, 5)}!",
        "clean",
        None,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [make_document(None, text) for text in texts * 2])
    )
    single_shard_rows = find_contamination(docs, items).collect()
    assert [
        (row.n_hit, len(row.spans), row["items"]) for row in single_shard_rows[:4]
    ] == [
        (240, 1, ["1", "2"]),
        (22, 2, ["1", "3"]),
        (0, 0, []),
        (0, 0, []),
    ]
    assert [texts[1][span.start : span.end] for span in single_shard_rows[1].spans] == [
        " ".join(words[:12]),
        f"{make_prose(2, 5)}; {make_prose(2, 5)}",
    ]

    monkeypatch.setattr(scan, "SHARD_WORDS", 150)
    monkeypatch.setattr(scan, "PIECE_WORDS", 16)
    assert_same_rows(find_contamination(docs, items).collect(), single_shard_rows)
    request.getfixturevalue("as_if_large")
    assert_same_rows(find_contamination(docs, items).collect(), single_shard_rows)


def test_removes_leaked_spans_and_drops_heavily_contaminated_documents(spark):
    items = make_df(spark, [(1, "Which lamp is the brightest in town?")], ITEM_SCHEMA)
    texts = [
        "Él asked: WHICH lamp is the best, and why not?",
        "Is the brightest in town",
        "which lamp is",
        None,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, make_numbered_documents(texts))
    )
    cleaned = decontaminate(docs, items, limits=Limits(coverage=0.5))
    assert cleaned.dtypes == docs.dtypes
    assert [row.text for row in cleaned.collect()] == [
        "Él asked:  best, and why not?",
        "which lamp is",
        None,
    ]
    assert decontaminate(docs, items.limit(0)).collect() == docs.collect()
    assert decontaminate(docs.limit(0), items).collect() == []
    with pytest.raises(ValueError, match="coverage"):
        Limits(coverage=0)
