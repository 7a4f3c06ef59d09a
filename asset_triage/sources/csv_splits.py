"""Track CSV quote state across the splits of a file, each processed in its own task.

Spark precomputes each line's quote state transitions: `from_outside` and `from_inside` hold the number
of delimiters before a quoted field that the line leaves open, or `OUTSIDE_QUOTES` if it ends its record.
Which one applies depends on all preceding lines. These functions run inside tasks, process lines in
file order and propagate that state; they never parse the contents of a line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OUTSIDE_QUOTES = -1

_PARSE_OUTCOME_TYPE = pa.struct({"open_field": pa.int64(), "records": pa.int64()})
_INT64_LIST_TYPE = pa.list_(pa.int64())
_SPLIT_METADATA_FIELDS = {
    "file_path": pa.string(),
    "split": pa.int64(),
    "split_bytes": pa.int64(),
    "filled_lines": pa.int64(),
    "head": pa.binary(),
}

# A split's parse outcome for each possible initial state. Line numbers are relative to the split.
SPLIT_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_METADATA_FIELDS
    | dict.fromkeys(("head_line", "last_quote_line", "filled_after_quote"), pa.int64())
    | dict.fromkeys(("from_outside", "from_inside", "from_header"), _PARSE_OUTCOME_TYPE)
)
# A split's actual initial state, lines that must not open a quoted field, and records that cross its boundaries.
PLAN_SCHEMA = pa.schema(
    _SPLIT_METADATA_FIELDS
    | {
        "open_field": pa.int64(),
        "records": pa.int64(),
        "plain_lines": _INT64_LIST_TYPE,
        "torn": _INT64_LIST_TYPE,
    }
)
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("file_id", "split", "record_no"), pa.int64())
    | {"record": pa.binary(), "is_torn": pa.bool_()}
)


def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one `SPLIT_SUMMARY_SCHEMA` row per split. `head` is the split's first non-empty line."""
    for split_metadata, chunks in _group_by_split(batches, "file_path"):
        states = {
            "from_outside": _ParserState(OUTSIDE_QUOTES),
            "from_inside": _ParserState(0),
            "from_header": _ParserState(OUTSIDE_QUOTES),
        }
        summary = split_metadata | {"filled_lines": 0, "filled_after_quote": 0}
        line_offset = 0
        for lines in chunks:
            non_empty_idx = np.flatnonzero(_non_empty_mask(lines))
            quote_idx = np.flatnonzero(lines["from_inside"].to_numpy())
            if len(non_empty_idx) and not summary["filled_lines"]:
                summary |= {
                    "head": lines["line"][non_empty_idx[0]].as_py(),
                    "head_line": line_offset + non_empty_idx[0],
                }
                states["from_header"].plain_lines = [summary["head_line"]]
            summary["filled_lines"] += len(non_empty_idx)
            summary["filled_after_quote"] += len(non_empty_idx)
            if len(quote_idx):
                summary |= {
                    "last_quote_line": line_offset + quote_idx[-1],
                    "filled_after_quote": (non_empty_idx > quote_idx[-1]).sum(),
                }
            for state in states.values():
                state.advance(lines)
            line_offset += len(lines)
        outcomes = {
            name: (state.open_field, state.records) for name, state in states.items()
        }
        yield pa.RecordBatch.from_pylist([summary | outcomes], SPLIT_SUMMARY_SCHEMA)


def chain_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert split summaries, which must be sorted by file and split, into `PLAN_SCHEMA` rows."""
    summaries = (summary for batch in batches for summary in batch.to_pylist())
    for _, file_summaries in groupby(summaries, itemgetter("file_path")):
        splits = list(file_summaries)
        plans, ends_in_quotes = _plan_file_splits(splits, stray=None)
        if ends_in_quotes:
            # The file's last opening quote is never closed, so treat it as a stray quote that does not span lines.
            plans, _ = _plan_file_splits(
                splits,
                stray=[
                    split for split in splits if split["last_quote_line"] is not None
                ][-1],
            )
        yield pa.RecordBatch.from_pylist(plans, PLAN_SCHEMA)


def cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines within a split into `RECORD_SCHEMA` rows. The header is record 0.

    Lines entirely inside a field that is not in `wanted` are dropped. The record keeps its field
    count and its selected values, regardless of the size of the other fields.
    """
    for plan, chunks in _group_by_split(batches, "file_id"):
        state = _ParserState(plan["open_field"], plan["records"], plan["plain_lines"])
        buffer = []
        for lines in chunks:
            open_fields, record_numbers = state.advance(lines)
            keep_if_quoted = (lines["from_inside"].to_numpy() != 0) | np.isin(
                open_fields[:-1], plan["wanted"]
            )
            keep_mask = np.where(
                open_fields[:-1] == OUTSIDE_QUOTES,
                _non_empty_mask(lines),
                keep_if_quoted,
            )
            buffer.append(
                pa.record_batch(
                    {"record_no": record_numbers, "line": lines["line"]}
                ).filter(keep_mask)
            )
            if (open_fields[1:] == OUTSIDE_QUOTES).any():
                pending_lines = pa.concat_batches(buffer)
                flush_end = np.searchsorted(
                    pending_lines["record_no"],
                    state.records - (state.open_field != OUTSIDE_QUOTES),
                )
                yield _join_lines(pending_lines[:flush_end], plan)
                buffer = [pending_lines[flush_end:]]
        yield _join_lines(pa.concat_batches(buffer), plan)


class _ParserState:
    """CSV parser state: the index of the open quoted field, if any, and the record count so far."""

    def __init__(
        self, open_field: int, records: int = 0, plain_lines: Iterable[int] = ()
    ):
        self.open_field = open_field
        self.records = records
        self.plain_lines = plain_lines
        self._seen = 0

    def advance(self, lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Consume `lines`. Return the open field before each line and after the last, and each line's record number."""
        transitions = np.stack(
            [lines["from_outside"].to_numpy(), lines["from_inside"].to_numpy()]
        ).astype(np.int64)
        transitions[
            :,
            [
                line - self._seen
                for line in self.plain_lines
                if 0 <= line - self._seen < len(lines)
            ],
        ] = OUTSIDE_QUOTES
        # Prepend a sentinel line that transitions to the initial state from either state.
        from_outside, from_inside = np.insert(transitions, 0, self.open_field, axis=1)
        opens = from_outside != OUTSIDE_QUOTES
        stays_open = from_inside != OUTSIDE_QUOTES

        # Each line resets the state (same result from either state), preserves it or toggles it.
        toggle_counts = np.cumsum(opens & ~stays_open)
        last_reset = _last_true_indices(opens == stays_open)
        ends_in_quotes = (
            opens[last_reset] + toggle_counts - toggle_counts[last_reset]
        ) % 2 == 1
        starts_in_quotes = np.insert(ends_in_quotes[:-1], 0, False)

        commas = np.where(starts_in_quotes, from_inside, from_outside)
        cumulative_commas = np.cumsum(commas)
        open_fields = np.where(
            ends_in_quotes,
            cumulative_commas
            - (cumulative_commas - commas)[_last_true_indices(~starts_in_quotes)],
            OUTSIDE_QUOTES,
        )
        records = self.records + np.cumsum(
            ~starts_in_quotes[1:] & _non_empty_mask(lines)
        )
        self.open_field, self.records, self._seen = (
            int(open_fields[-1]),
            int(records[-1]),
            self._seen + len(lines),
        )
        return open_fields, records - 1


def _plan_file_splits(
    splits: list[dict[str, Any]], stray: dict[str, Any] | None
) -> tuple[list[dict[str, Any]], bool]:
    """Return a file's split plans and whether it ends in quotes. `stray` is the split with an unmatched final quote."""
    plans, open_field, records = [], OUTSIDE_QUOTES, 0
    for split in splits:
        plan = split | {
            "open_field": open_field,
            "records": records,
            "plain_lines": [],
            "torn": [],
            "head": None,
        }
        if open_field != OUTSIDE_QUOTES:
            outcome = split["from_inside"]
            plan["torn"].append(records - 1)
        elif records == 0 and split["filled_lines"]:
            outcome = split["from_header"]
            plan |= {"head": split["head"], "plain_lines": [split["head_line"]]}
        else:
            outcome = split["from_outside"]
        same_record = (
            open_field != OUTSIDE_QUOTES
            and outcome["open_field"] != OUTSIDE_QUOTES
            and not outcome["records"]
        )
        open_field = outcome["open_field"] + open_field * same_record
        records = records + outcome["records"]
        if split is stray:
            plan["plain_lines"].append(split["last_quote_line"])
            open_field = OUTSIDE_QUOTES
            records = records + split["filled_after_quote"]
        if open_field != OUTSIDE_QUOTES:
            plan["torn"].append(records - 1)
        plans.append(plan)
    return plans, open_field != OUTSIDE_QUOTES


def _group_by_split(
    batches: Iterator[pa.RecordBatch], file: str
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group lines by split into (`place` struct, line chunks) pairs. `file` names the struct's file key field."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = [
                pc.not_equal(key[1:], key[:-1])
                for key in map(batch["place"].field, (file, "split"))
            ]
            boundaries = (
                np.flatnonzero(pc.or_(*key_changes).to_numpy(zero_copy_only=False)) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
                if start < end
            )

    return groupby(iter_chunks(), lambda lines: lines["place"][0].as_py())


def _join_lines(lines: pa.RecordBatch, plan: dict[str, Any]) -> pa.RecordBatch:
    record_numbers, offsets = np.unique(
        lines["record_no"].to_numpy(), return_index=True
    )
    lines_by_record = pa.ListArray.from_arrays(
        np.append(offsets, len(lines)).astype(np.int32), lines["line"]
    )
    key_columns = [
        np.full(len(record_numbers), plan[name]) for name in ("file_id", "split")
    ]
    return pa.record_batch(
        [
            *key_columns,
            record_numbers,
            pc.binary_join(lines_by_record, b"\n"),
            np.isin(record_numbers, plan["torn"]),
        ],
        RECORD_SCHEMA,
    )


def _non_empty_mask(lines: pa.RecordBatch) -> np.ndarray:
    return lines["is_filled"].to_numpy(zero_copy_only=False)


def _last_true_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position. The first value must be true."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))
