"""Shard the benchmark items, build one automaton per shard on the executors, and scan the corpus with them.

The corpus is scanned once per batch of automata that fits in `spark.assetTriage.broadcastBytes`, about
two million item words by default. A single batch needs no shuffle. With multiple batches, the earlier
passes checkpoint only their findings, which are then joined to those of the final pass.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import double_literal, identifier
from asset_triage.llm.arrays import (
    map_texts,
    get_bytes_and_offsets,
    split_words,
    counts_to_offsets,
)
from asset_triage.llm.decontamination.automaton import Automaton, build_automaton
from asset_triage.llm.expressions import (
    PLAIN_WORD_PATTERN,
    ascii_lower,
    extract_spans,
    let,
    isolate_columns,
    valid_utf8_or_empty,
    words,
)
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import evaluate_once, summarize
from asset_triage.scaling.joins import get_broadcast_limit, lookup_join

# Target words per shard. One task builds each shard's automaton, using about 200 MB of memory.
SHARD_WORDS = 200_000
# Longer items are split into overlapping chunks, which may be assigned to different shards.
PIECE_WORDS = 4096

_SPAN_SCHEMA = (
    "struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>"
)
_FINDINGS_SCHEMA = (
    f"struct<n_words: bigint, spans: array<{_SPAN_SCHEMA}>, items: array<string>>"
)
_SPACE_BYTE = ord(" ")
# Lowercases A-Z and replaces every non-word byte with a space.
_NORMALIZATION_TABLE = bytes(
    byte if re.match(PLAIN_WORD_PATTERN, chr(byte)) else _SPACE_BYTE
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class Limits:
    """Leak thresholds: a match must reach `length` consecutive words or a `coverage` fraction of the item."""

    length: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "length must be at least 1, and coverage must lie in (0, 1]"
            )


DEFAULT_LIMITS = Limits()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Annotate each row with the overlap between its full text and `benchmark` (columns `item_id` and `text`).

    Both sides are tokenized into alphanumeric words, with A-Z lowercased.

    - `n_words`, `n_hit`: the total and leaked word counts.
    - `spans`: the ranges of leaked words, as word offsets (`first_word`, `end_word`) and code point
      offsets (`start`, `end`). End offsets are exclusive.
    - `items`: the sorted, distinct IDs of the leaked items, as strings.

    Null and empty texts have no words, on either side. A null `item_id` is treated as empty, and rows with
    the same ID count as one item. Documents need no ID, and duplicates are preserved. Empty input gives
    empty output, and an empty benchmark gives no hits. New columns replace existing ones of the same name.
    """
    work_df, restore_columns = isolate_columns(docs, text=valid_utf8_or_empty(text))
    return restore_columns(
        _with_findings(work_df, benchmark, limits), "n_words", "n_hit", "spans", "items"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    limits: Limits = DEFAULT_LIMITS,
    max_share: float = 0.5,
) -> DataFrame:
    """Remove the spans detected by `find_contamination` from each text. Columns and clean rows are preserved.

    Args:
        max_share: Documents whose fraction of leaked words exceeds this value are dropped entirely.
    """
    work_df, restore_columns = isolate_columns(
        docs, text=valid_utf8_or_empty(text), original=identifier(text)
    )
    retained = _with_findings(work_df, benchmark, limits).filter(
        f"n_hit <= {double_literal(max_share)} * n_words"
    )
    clean_spans = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(text))),
        (start, end) -> named_struct('start', start, 'end', end))"""
    return restore_columns(
        retained,
        **{
            text: f"if(n_hit = 0, original, array_join({extract_spans('text', clean_spans)}, ''))"
        },
    )


def _with_findings(
    work_df: DataFrame, benchmark: DataFrame, limits: Limits
) -> DataFrame:
    automata = _build_automata(benchmark, limits)

    def scan_with_shards(
        df: DataFrame, shards: list[int]
    ) -> tuple[DataFrame, Broadcast]:
        batch = automata.filter(F.col("shard").isin(shards)).collect()
        broadcast = df.sparkSession.sparkContext.broadcast(
            [bytes(row.automaton) for row in batch]
        )
        return (
            df.select(
                "*",
                F.inline(
                    F.array(
                        map_texts(
                            "text", _FINDINGS_SCHEMA, partial(_make_scanner, broadcast)
                        )
                    )
                ),
            ),
            broadcast,
        )

    *prior_batches, last_batch = _group_shards_for_broadcast(automata)
    prior_findings = []
    for shards in prior_batches:
        findings, broadcast = scan_with_shards(work_df.select("text"), shards)
        contaminated = findings.filter("size(spans) > 0").selectExpr(
            "sha2(text, 256) AS digest", "spans", "items"
        )
        prior_findings.append(checkpoint(contaminated.dropDuplicates(["digest"])))
        broadcast.unpersist()

    findings, _ = scan_with_shards(work_df, last_batch)
    if prior_findings:
        aggregations = {
            f"more_{name}": f"flatten(collect_list({name}))"
            for name in ("spans", "items")
        }
        prior_by_digest = measure(
            summarize(
                reduce(DataFrame.union, prior_findings), ["digest"], **aggregations
            )
        )
        joined = lookup_join(
            findings.selectExpr("*", "sha2(text, 256) AS digest"),
            prior_by_digest,
            ["digest"],
            "left",
        )
        spans, items = (
            f"concat({name}, coalesce(more_{name}, array()))"
            for name in ("spans", "items")
        )
        findings = evaluate_once(
            joined, spans=_merged(spans), items=f"sort_array(array_distinct({items}))"
        )
    return findings.selectExpr(
        "*",
        "aggregate(spans, 0L, (hit, span) -> hit + span.end_word - span.first_word) AS n_hit",
    )


def _build_automata(benchmark: DataFrame, limits: Limits) -> DataFrame:
    """Shard the benchmark items and build one serialized `automaton` per `shard`."""
    coverage = Fraction(limits.coverage).limit_denominator()
    coverage_length = f"(size(words) * {coverage.numerator}L + {coverage.denominator - 1}) DIV {coverage.denominator}"
    items = evaluate_once(
        benchmark.selectExpr(
            f"{valid_utf8_or_empty('item_id')} AS item_id",
            f"{valid_utf8_or_empty('text')} AS words",
        ),
        words=words(ascii_lower("words"), PLAIN_WORD_PATTERN),
    ).selectExpr("*", f"int(least({limits.length}, {coverage_length})) AS window")
    chunk = f"transform(sequence(first, least(first + {PIECE_WORDS} + window - 1, size(words)) - 1), at -> words[at])"
    chunks = f"explode(transform(sequence(0, size(words) - window, {PIECE_WORDS}), first -> {chunk})) AS words"
    chunked = measure(
        items.filter("window > 0").selectExpr("item_id", "window", chunks).distinct(),
        n="sum(size(words))",
    )

    n_shards = math.ceil((chunked.metrics["n"] or 1) / SHARD_WORDS)
    sharded = chunked.table.groupBy(
        F.pmod(F.xxhash64("item_id", "words"), F.lit(n_shards))
    )
    automata = sharded.applyInArrow(build_automaton, "automaton binary")
    return checkpoint(automata.withColumn("shard", F.monotonically_increasing_id()))


def _group_shards_for_broadcast(automata: DataFrame) -> list[list[int]]:
    """Batch shards by size to fit the broadcast limit. Each batch has at least one shard, unless there are none."""
    batches: list[list[int]] = [[]]
    remaining_bytes = max_bytes = get_broadcast_limit(automata.sparkSession)
    for shard, shard_bytes in automata.select("shard", F.length("automaton")).collect():
        if shard_bytes > remaining_bytes and batches[-1]:
            batches.append([])
            remaining_bytes = max_bytes
        batches[-1].append(shard)
        remaining_bytes -= shard_bytes
    return batches


def _merged(spans: str) -> str:
    """Return SQL that merges adjacent or overlapping spans, sorting starts and ends separately to find the gaps."""
    starts = f"sort_array(transform({spans}, span -> struct(span.first_word AS word, span.start AS at)))"
    ends = f"sort_array(transform({spans}, span -> struct(span.end_word AS word, span.end AS at)))"
    merged_spans = """zip_with(
        filter(opens, (open, n) -> n = 0 OR open.word > closes[n - 1].word),
        filter(closes, (close, n) -> n = size(opens) - 1 OR opens[n + 1].word > close.word),
        (open, close) -> struct(open.word AS first_word, close.word AS end_word, open.at AS start, close.at AS end))"""
    return let("opens", starts, let("closes", ends, merged_spans))


def _make_scanner(shared: Broadcast) -> Callable[[pa.Array], pa.Array]:
    return partial(_scan_texts, list(map(Automaton, shared.value)))


def _scan_texts(automata: Sequence[Automaton], texts: pa.Array) -> pa.Array:
    content, offsets = get_bytes_and_offsets(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        content.tobytes().translate(_NORMALIZATION_TABLE)
    )
    normalized = pa.StringArray.from_buffers(len(texts), *buffers)
    all_words, word_counts = split_words(normalized)
    encoded = all_words.dictionary_encode()
    text_starts = counts_to_offsets(word_counts)

    # Difference array: +1 at the start of each matched window and -1 at its exclusive end.
    coverage_deltas = np.zeros(len(all_words) + 1, np.int32)
    items = defaultdict(set)
    for automaton in automata:
        starts, ends, window_ids = automaton.find(encoded, text_starts)
        np.add.at(coverage_deltas, starts, 1)
        np.add.at(coverage_deltas, ends, -1)
        sort_order = np.argsort(starts)
        rows, boundaries = np.unique(
            np.searchsorted(text_starts, starts[sort_order], "right") - 1,
            return_index=True,
        )
        for row, row_window_ids in zip(
            rows.tolist(), np.split(window_ids[sort_order], boundaries)[1:], strict=True
        ):
            items[row].update(automaton.items_of(row_window_ids))
    is_hit = np.cumsum(coverage_deltas) > 0

    def get_spans(row: int) -> list[tuple[int, ...]]:
        return _find_hit_spans(
            normalized[row],
            is_hit[text_starts[row] : text_starts[row] + word_counts[row]],
        )

    span_type = pa.struct(
        dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
    )
    columns = {
        "n_words": word_counts
        - (np.diff(get_bytes_and_offsets(all_words)[1])[text_starts] == 0),
        "spans": pa.array(
            [get_spans(row) if row in items else [] for row in range(len(texts))],
            pa.list_(span_type),
        ),
        "items": pa.array(
            [sorted(items.get(row, ())) for row in range(len(texts))],
            pa.list_(pa.string()),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_hit_spans(
    normalized: pa.StringScalar, is_hit: np.ndarray
) -> list[tuple[int, ...]]:
    """Return the spans of consecutive leaked words in one text, as word and code point offsets."""
    starts, ends = _runs(
        np.frombuffer(normalized.as_py().encode("utf-32-le"), "<u4") != _SPACE_BYTE
    )
    return [
        (first, end, starts[first], ends[end - 1])
        for first, end in zip(*_runs(is_hit), strict=True)
    ]


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
