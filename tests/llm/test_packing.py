import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from asset_triage import InputError
from asset_triage.llm import queries
from asset_triage.llm.packing import (
    assemble_sequences,
    cut_documents,
    pack_pieces,
    token_ids,
    tokenizer_path,
)
from asset_triage.llm.packing.bins import plan_bins
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    read_input_rows,
    make_numbered_documents,
    with_clashing_columns,
    write_tables,
)


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def reference_bin_loads(lengths, capacity):
    sorted_lengths = sorted(lengths, reverse=True)
    large = [length for length in sorted_lengths if 3 * length > capacity]
    loads = []
    small = sorted_lengths[len(large) :]
    while large:
        loads.append(large.pop(0))
        if best_fit := next(
            (length for length in large if loads[-1] + length <= capacity), 0
        ):
            large.remove(best_fit)
            loads[-1] += best_fit
    for length in small:
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


@pytest.mark.parametrize("capacity", [1, 9, 10, 64, 1024])
def test_bin_plan_matches_sequential_packing(capacity):
    for rng in map(random.Random, range(30)):
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 40)),
            k=rng.randrange(200),
        )
        loads, packed_counts = [], Counter()
        for bins in plan_bins(Counter(lengths), capacity):
            loads += [
                sum(length * count for length, count in bins.contents)
            ] * bins.number
            for length, count in bins.contents:
                packed_counts[length] += count * bins.number
        assert sorted(loads) == reference_bin_loads(
            lengths, capacity
        ) and packed_counts == Counter(lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(spark, name):
    fragments = [*"  \n\n\t\r\x1c\x85   　a1.é😀<", "'s", "'", "word", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(2000)),
    ]
    actual = (
        make_documents_df(spark, make_numbered_documents(texts))
        .select(token_ids(spark, tokenizer_path(name)))
        .collect()
    )
    assert [
        np.frombuffer(ids, "<u4").tolist() for (ids,) in actual
    ] == reference_token_ids(texts, name)


def test_packs_each_token_once_with_low_padding(spark, data_dir, tmp_path):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (1022, 1023, 1024, 2047)),
    ]
    rows = (
        read_input_rows(data_dir)
        + make_numbered_documents(edge_cases)
        + [make_document(None, "twice")] * 2
    )
    expected = []
    for row, ids in zip(rows, reference_token_ids(row[1] for row in rows), strict=True):
        ids = np.array([*ids, 2], "<u4")
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for piece_index, (start, tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]), strict=True)
        ):
            expected.append(
                (row[0], piece_index, start, len(tokens), zlib.crc32(tokens.tobytes()))
            )
    actual = queries.packed_pieces(
        spark, write_tables(spark, tmp_path, documents=(rows, DOCUMENT_SCHEMA))
    ).collect()
    assert_same_rows([row[:5] for row in actual], expected)

    sequences = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= 1024
    assert len(sequences) == len(
        reference_bin_loads([row.length for row in actual], 1024)
    )
    assert len(sequences) < 1.01 * sum(row.length for row in actual) / 1024


def test_assembled_sequences_preserve_token_ids(spark, as_if_large):
    texts = [" b" * count for count in range(20)]
    docs = with_clashing_columns(
        make_documents_df(spark, make_numbered_documents(texts))
    )
    packed = pack_pieces(
        with_clashing_columns(cut_documents(docs, tokenizer_path(), capacity=8)),
        capacity=8,
    )
    tokens_by_piece = {
        (member.doc_id, member.piece): np.frombuffer(row.ids, "<u4")[member.offset :][
            : member.length
        ].tolist()
        for row in assemble_sequences(packed).collect()
        for member in row.members
    }
    assert [i for key in sorted(tokens_by_piece) for i in tokens_by_piece[key]] == [
        i for ids in reference_token_ids(texts) for i in (*ids, 2)
    ]


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces = make_df(
        spark, [(1, 0, None), (2, 0, 9)], "doc_id bigint, piece int, length int"
    )
    assert pack_pieces(pieces.limit(0)).collect() == []
    assert [row.sequence_id for row in pack_pieces(pieces, capacity=9).collect()] == [
        0,
        0,
    ]
    with pytest.raises(InputError, match="do not fit"):
        pack_pieces(pieces, capacity=8)
