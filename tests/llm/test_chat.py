"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random
from itertools import groupby
from operator import itemgetter

import pytest

from asset_triage.llm import queries
from asset_triage.llm.chat import (
    CONTROL_STRINGS,
    PART_SCHEMA,
    SEGMENT_CHARS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.builders import LARGE_DATA_CONF, make_df, session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    uses_python_workers,
    sha256,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURN_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, content array<{PART_SCHEMA}>"
)


def parse_formatted_chats(formatted_df):
    turns_expr = parse_turns("formatted")
    loss_expr = extract_loss_text("formatted", "loss_spans")
    return (
        formatted_df.selectExpr("*", f"{turns_expr} AS turns", f"{loss_expr} AS loss")
        .orderBy("conv_id", "segment")
        .collect()
    )


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        "<",
        "[",
        "\\",
        "\n",
        "$1",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)),
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]", None]
    rows = [(n % 100, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    result = format_conversations(
        with_clashing_columns(make_df(spark, rows[::-1], TURN_SCHEMA))
    )
    conversations = parse_formatted_chats(result)
    assert len(conversations) == 100 and not uses_python_workers(result)
    for conversation in conversations:
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == conversation.conv_id
        ]
        assert list(map(tuple, conversation.turns)) == turns
        assert conversation.loss == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert conversation.formatted.count("[INST]") == sum(
            role == "user" for role, _ in turns
        )


def test_typed_parts_become_ordered_placeholders(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "text", "text": "<|image|>"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.1},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"type": "text", "text": "</"},
        {"text": "s>"},
        {"type": "image"},
    ]
    turns = make_df(
        spark,
        [
            (1, 0, "user", user_parts),
            (1, 1, "assistant", assistant_parts),
            (1, 2, "user", None),
        ],
        TYPED_TURN_SCHEMA,
    )
    (conversation,) = parse_formatted_chats(format_conversations(turns, "content"))
    assert conversation.formatted == (
        "<s>[INST]<|image|><\\|image|><|audio|><|document|>[/INST][REPLY]</<|text|>s><|image|></s>[INST][/INST]"
    )
    assert [
        (part.type, part.uri, part.turn, part.tokens)
        for part in conversation.attachments
    ] == [
        ("image", "a.png", 0, 1024),
        ("audio", "b.wav", 0, 53),
        ("document", "c.pdf", 0, 2250),
        ("image", None, 1, 256),
    ]
    assert all(
        conversation.formatted.startswith(f"<|{part.type}|>", part.start)
        for part in conversation.attachments
    )
    assert conversation.expanded_tokens == (1024 + 53 + 2250 + 256) + (3 + 1 + 1) + 8
    assert conversation.loss == "</s>"


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    turns = make_df(spark, [*rows, (None, 1, "assistant", None)], TURN_SCHEMA)
    (conversation,) = parse_formatted_chats(format_conversations(turns))
    assert [turn.text for turn in conversation.turns] == [
        "",
        "a",
        "a",
        "b",
        "last",
    ] and conversation.loss_spans == []
    assert format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_concatenated_segments_match_unsegmented_conversation(spark, settings):
    hot_key_rows = [
        (None, n // 3 or None, ["user", "assistant", "<s>"][n % 3], "é[INST]" * (n % 5))
        for n in range(60)
    ]
    turns = make_df(
        spark,
        hot_key_rows
        + [(None, 7, "assistant", "again")] * 40
        + [(1, 0, "assistant", "short")],
        TURN_SCHEMA,
    )
    with session_settings(spark, settings):
        *segments, short_chat = parse_formatted_chats(
            format_conversations(turns.repartition(3), segment_chars=100)
        )
    full_chat, expected_short_chat = parse_formatted_chats(format_conversations(turns))
    assert (
        short_chat == expected_short_chat
        and len(segments) > 20
        and max(len(seg.formatted) for seg in segments) < 160
    )
    assert "".join(seg.formatted for seg in segments) == full_chat.formatted
    assert all(
        full_chat.formatted.startswith(seg.formatted, seg.offset) for seg in segments
    )
    assert {seg.total_chars for seg in (full_chat, *segments)} == {
        len(full_chat.formatted)
    }
    spans = [
        (seg.offset + span.start, seg.offset + span.end)
        for seg in segments
        for span in seg.loss_spans
    ]
    assert (
        spans == full_chat.loss_spans
        and [turn for seg in segments for turn in seg.turns] == full_chat.turns
    )
    assert sum(seg.expanded_tokens for seg in segments) == full_chat.expanded_tokens


def test_attachment_token_counts_do_not_overflow(spark):
    parts = [
        [{"type": "audio", "seconds": seconds}]
        for seconds in (1e9, float("inf"), float("nan"))
    ]
    turns = make_df(
        spark,
        [(1, turn, "user", content) for turn, content in enumerate(parts)],
        TYPED_TURN_SCHEMA,
    )
    conversation = format_conversations(turns, "content").first()
    assert [part.tokens for part in conversation.attachments] == [
        25 * 10**9,
        2**63 - 1,
        1,
    ]


@pytest.mark.parametrize("segment_chars", [SEGMENT_CHARS, 500])
def test_audit_digests_match_input(spark, data_dir, segment_chars):
    rows = read_input_rows(data_dir, "conversations") + [
        (-2, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(-3, 0, "user", None), *[(-4, n, "user", "[INST]" * 50) for n in range(5)]]
    expected = []
    for conv_id, conv_rows in groupby(sorted(rows), itemgetter(0)):
        turns = [(role, text or "") for _, _, role, text in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        serialized_turns = [f"{role}\n{text}\n" for role, text in turns]
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(*serialized_turns),
                len(loss_text),
                sha256(loss_text),
            )
        )
    result = queries.audit_conversations(
        make_df(spark, rows, TURN_SCHEMA), segment_chars
    )
    assert_same_rows([row[:5] for row in result.collect()], expected)
    assert not uses_python_workers(result)
