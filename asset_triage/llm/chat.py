"""Chat formatting for conversations with typed content parts, in pure Spark SQL.

Each conversation is rendered as one string, split into consecutive segments if it is long:

    <s>[SYS]Be brief.[/SYS][INST]What is this?<|image|>[/INST][REPLY]A lamp.</s>

Any other role is rendered as `[ROLE]name[/ROLE]...[END]`. Control strings in the content are escaped
by inserting a backslash after the first character, even if backslashes are already there. This
prevents text from injecting a turn or placeholder and keeps the escaping lossless.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from asset_triage.functions.sql import double_literal, identifier, string
from asset_triage.llm.expressions import (
    extract_spans,
    string_literals,
    valid_utf8_or_empty,
)
from asset_triage.scaling.checkpoints import measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join
from asset_triage.scaling.ordering import running_total

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT_TYPES = ("image", "audio", "document")
SEGMENT_CHARS = 1_000_000

# Control strings used by the chat template.
BOS_TOKEN = "<s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[END]"
PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in ATTACHMENT_TYPES}
# Separates adjacent text parts, which could otherwise form a control string when concatenated.
TEXT_SEPARATOR = "<|text|>"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *[marker for markers in TURN_MARKERS.values() for marker in markers],
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
    *PLACEHOLDERS.values(),
    TEXT_SEPARATOR,
)

_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in CONTROL_STRINGS
)
_UNESCAPED_PATTERN = rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))"
_ESCAPED_PATTERN = rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))"
_ESCAPE_REPLACEMENT = r"$1\\"


class PartVisitor(ABC):
    """Visitor that derives a value from a content part. Each method takes and returns a SQL expression."""

    def visit(self, part: str) -> str:
        """Dispatch on the part's type. A null or unknown type is treated as text."""
        cases = " ".join(
            f"WHEN '{kind}' THEN {getattr(self, f'visit_{kind}')(part)}"
            for kind in ATTACHMENT_TYPES
        )
        return f"CASE {part}.type {cases} ELSE {self.visit_text(part)} END"

    @abstractmethod
    def visit_text(self, part: str) -> str: ...

    @abstractmethod
    def visit_image(self, part: str) -> str: ...

    @abstractmethod
    def visit_audio(self, part: str) -> str: ...

    @abstractmethod
    def visit_document(self, part: str) -> str: ...


class _PartFormatter(PartVisitor):
    """Renders a part as escaped text or an attachment placeholder."""

    def visit_text(self, part: str) -> str:
        return escape(f"coalesce({part}.text, '')")

    def visit_image(self, part: str) -> str:
        return string(PLACEHOLDERS["image"])

    def visit_audio(self, part: str) -> str:
        return string(PLACEHOLDERS["audio"])

    def visit_document(self, part: str) -> str:
        return string(PLACEHOLDERS["document"])


@dataclass(frozen=True)
class TokenCosts(PartVisitor):
    """Estimates a part's token count after the model expands its placeholder.

    An attachment counts as at least one tile, audio frame or page, even if its size is unknown. Text
    tokens are estimated from the byte length; override `visit_text` if exact counts are available.
    """

    bytes_per_token: float = 4.0
    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: float = 25.0
    tokens_per_page: int = 750

    def visit_text(self, part: str) -> str:
        return f"ceil(coalesce(octet_length({part}.text), 0) / {double_literal(self.bytes_per_token)})"

    def visit_image(self, part: str) -> str:
        tiles_x, tiles_y = (
            _ceil_at_least_one(f"{part}.{dim} / {self.tile_pixels}")
            for dim in ("width", "height")
        )
        return f"{tiles_x} * {tiles_y} * {self.tokens_per_tile}"

    def visit_audio(self, part: str) -> str:
        return _ceil_at_least_one(
            f"{part}.seconds * {double_literal(self.tokens_per_second)}"
        )

    def visit_document(self, part: str) -> str:
        return f"{_ceil_at_least_one(f'{part}.pages')} * {self.tokens_per_page}"


DEFAULT_COSTS = TokenCosts()


def format_conversations(
    turns: DataFrame,
    content: str = "text",
    costs: TokenCosts = DEFAULT_COSTS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `content` (a string or `PART_SCHEMA` array).

    Returns one row per `conv_id` and `segment`. Its `formatted` text starts at `offset` in the full
    conversation, whose length is `total_chars`. Positions are code point offsets into `formatted`:
    `loss_spans` (`start`, exclusive `end`) cover the assistant's text parts, and `attachments` lists the
    `type`, `uri`, `turn`, `start` and `tokens` of each placeholder, in order. `expanded_tokens` is the
    token count of all parts according to `costs`, plus one token per surrounding control string.

    Turns are ordered by `turn` (nulls last), then by role and content. Duplicate rows become duplicate
    turns. A null role, text, part or parts array is treated as empty. Rows with a null `conv_id` form
    one conversation. Other columns are ignored, and empty input produces empty output.

    Args:
        segment_chars: Target segment size in code points. Segment n contains the complete turns that start
            between n and n + 1 times this size. Segments are formatted in separate tasks, so there is no
            limit on conversation length.
    """
    normalized = turns.selectExpr(
        "conv_id",
        "turn",
        f"{valid_utf8_or_empty('role')} AS role",
        f"{_parts(turns, content)} AS parts",
    )
    partition_by = "PARTITION BY conv_id, segment"
    bos_prefix = f"if(segment = 0, {string(BOS_TOKEN)}, '')"
    piece_offset = f"sum(length(piece)) OVER ({partition_by} ORDER BY place, part ROWS UNBOUNDED PRECEDING) - length(piece)"
    pieces = (
        _assign_segments(normalized, segment_chars)
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_by} ORDER BY turn NULLS LAST, role, parts) AS place",
        )
        .selectExpr("* EXCEPT (parts)", f"inline({_format_parts(costs)})")
        .selectExpr(
            "* EXCEPT (body)",
            "concat(opening, body, closing) AS piece",
            "length(body) AS chars",
        )
        .selectExpr(
            "*", f"length({bos_prefix}) + {piece_offset} + length(opening) AS start"
        )
    )
    control_tokens = f"if(part = 0, if(role IN ({string_literals(TURN_MARKERS)}), 2, 3), int(opening != ''))"
    return summarize(
        pieces,
        ["conv_id", "segment"],
        offset=f"if(segment = 0, 0, {len(BOS_TOKEN)} + min(chars_before))",
        total_chars=f"{len(BOS_TOKEN)} + coalesce(max(all_chars), sum(length(piece)))",
        formatted=f"concat_ws('', {bos_prefix}, {_collect_ordered('piece')})",
        loss_spans=_collect_ordered(
            "struct(start, start + chars AS end)",
            "role = 'assistant' AND is_text AND chars > 0",
        ),
        attachments=_collect_ordered(
            "struct(type, uri, turn, start, tokens)", "NOT is_text"
        ),
        expanded_tokens=_clamp_to_bigint(
            f"int(segment = 0) + sum(double(tokens) + {control_tokens})"
        ),
    )


def escape(text: str) -> str:
    """Return SQL that escapes every control string in `text` with a backslash."""
    return f"regexp_replace({text}, {string(_UNESCAPED_PATTERN)}, {string(_ESCAPE_REPLACEMENT)})"


def unescape(text: str) -> str:
    """Return SQL that reverses `escape`."""
    return f"regexp_replace({text}, {string(_ESCAPED_PATTERN)}, '$1')"


def parse_turns(formatted: str) -> str:
    """Return SQL that parses a formatted string into `role` and `text` per turn. Placeholders stay in the text."""
    custom_role_pattern = f"{re.escape(ROLE_OPEN)}(.*?){re.escape(ROLE_CLOSE)}"
    openings = "|".join(
        [
            *(re.escape(opening) for opening, _ in TURN_MARKERS.values()),
            custom_role_pattern,
        ]
    )
    closings = "|".join(
        map(re.escape, [*(closing for _, closing in TURN_MARKERS.values()), TURN_CLOSE])
    )
    pattern = string(f"(?s)({openings})(.*?)(?:{closings})")
    groups = ", ".join(
        f"regexp_extract_all({formatted}, {pattern}, {group})" for group in (1, 2, 3)
    )
    opening, role_name, body = (f"found['{group}']" for group in range(3))
    cases = " ".join(
        f"WHEN {string(marker)} THEN {string(role)}"
        for role, (marker, _) in TURN_MARKERS.items()
    )
    role = f"CASE {opening} {cases} ELSE {unescape(role_name)} END"
    text = f"array_join(transform(split({body}, {string(re.escape(TEXT_SEPARATOR))}), part -> {unescape('part')}), '')"
    return f"transform(arrays_zip({groups}), found -> named_struct('role', {role}, 'text', {text}))"


def extract_loss_text(formatted: str, loss_spans: str) -> str:
    """Return SQL that unescapes and concatenates the training target text covered by `loss_spans`."""
    return f"array_join(transform({extract_spans(formatted, loss_spans)}, part -> {unescape('part')}), '')"


def _parts(turns: DataFrame, content: str) -> str:
    """Return SQL that normalizes the content column to a non-empty array of parts."""

    def wrap_text(text: str) -> str:
        return f"array(CAST(struct('text', {text}, NULL, NULL, NULL, NULL, NULL) AS {PART_SCHEMA}))"

    if turns.schema[content].dataType.typeName() != "array":
        return wrap_text(valid_utf8_or_empty(content))
    return f"if(array_size({identifier(content)}) > 0, {identifier(content)}, {wrap_text(string(''))})"


def _assign_segments(turns: DataFrame, segment_chars: int) -> DataFrame:
    """Add `segment` to each turn, plus the formatted lengths `chars_before` and `all_chars` for long conversations.

    A cheap upper bound on length shows that most conversations fit in one segment. For the rest, exact
    turn lengths are summed with a range-partitioned running total to spread the work across all tasks.
    """
    keyed = turns.selectExpr("*", "array(conv_id) AS conversation")
    max_marker_chars = len(
        ROLE_OPEN + ROLE_CLOSE + TURN_CLOSE + max(CONTROL_STRINGS, key=len)
    )
    upper_bound = f"sum(2L * octet_length(concat_ws('', role, parts.text)) + {max_marker_chars}L * size(parts))"
    long_conversations = measure(
        summarize(keyed, ["conversation"], at_most=upper_bound).filter(
            f"at_most > {segment_chars}"
        )
    )
    single_segment_exprs = [
        *turns.columns,
        "0L AS segment",
        "bigint(NULL) AS chars_before",
        "bigint(NULL) AS all_chars",
    ]
    if not long_conversations.rows:
        return turns.selectExpr(*single_segment_exprs)

    joined = lookup_join(keyed, long_conversations, ["conversation"], "left")
    piece = "each.opening || each.body || each.closing"
    turn_chars = f"aggregate({_format_parts(DEFAULT_COSTS)}, 0L, (total, each) -> total + length({piece}))"
    # The partition ID breaks ties so duplicate rows can go to different range partitions.
    sort_key = "struct(turn IS NULL AS is_last, turn, role, parts, spark_partition_id() AS origin) AS row"
    turn_lengths = joined.filter("at_most IS NOT NULL").selectExpr(
        "conv_id", "conversation", sort_key, f"{turn_chars} AS chars"
    )
    segmented = running_total(turn_lengths, "conversation", "row", "chars").selectExpr(
        "conv_id",
        *[f"row.{name}" for name in ("turn", "role", "parts")],
        f"(running_total - chars) DIV {segment_chars}",
        "running_total - chars",
        "group_total",
    )
    return (
        joined.filter("at_most IS NULL")
        .selectExpr(*single_segment_exprs)
        .union(segmented)
    )


def _format_parts(costs: TokenCosts) -> str:
    needs_separator = f"{_is_text('item')} AND {_is_text('parts[at - 1]')}"
    return f"""transform(parts, (item, at) -> named_struct(
        'part', at, 'type', item.type, 'uri', item.uri, 'is_text', {_is_text("item")},
        'opening', CASE WHEN at = 0 THEN {_opening_marker()} WHEN {needs_separator} THEN {string(TEXT_SEPARATOR)} ELSE '' END,
        'body', {_PartFormatter().visit("item")}, 'closing', if(at = size(parts) - 1, {_closing_marker()}, ''),
        'tokens', {_clamp_to_bigint(costs.visit("item"))}))"""


def _is_text(part: str) -> str:
    return f"coalesce({part}.type NOT IN ({string_literals(ATTACHMENT_TYPES)}), true)"


def _opening_marker() -> str:
    cases = " ".join(
        f"WHEN {string(role)} THEN {string(opening)}"
        for role, (opening, _) in TURN_MARKERS.items()
    )
    return f"CASE role {cases} ELSE concat({string(ROLE_OPEN)}, {escape('role')}, {string(ROLE_CLOSE)}) END"


def _closing_marker() -> str:
    cases = " ".join(
        f"WHEN {string(role)} THEN {string(closing)}"
        for role, (_, closing) in TURN_MARKERS.items()
    )
    return f"CASE role {cases} ELSE {string(TURN_CLOSE)} END"


def _collect_ordered(value: str, condition: str = "true") -> str:
    return f"sort_array(collect_list(struct(place, part, {value} AS value)) FILTER (WHERE {condition})).value"


def _ceil_at_least_one(amount: str) -> str:
    """Return SQL that rounds `amount` up, with a minimum of 1. Null becomes 1."""
    return f"double(greatest(ceil(double({amount})), 1))"


def _clamp_to_bigint(tokens: str) -> str:
    """Return SQL that clamps a count to the bigint range. Counts are summed as doubles to avoid overflow."""
    return f"ceil(double({tokens}))"
