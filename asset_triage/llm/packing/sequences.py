"""Split documents into pieces, assign each piece a position in a sequence, and assemble the sequences.

The corpus is packed globally, so no space is wasted at shard boundaries. Spark counts the pieces by
length, the driver builds a packing plan from that histogram, and Spark numbers the pieces in order of
length. A piece's row number then determines its slot in the plan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.errors import InputError
from asset_triage.functions.sql import identifier
from asset_triage.llm.expressions import let, isolate_columns
from asset_triage.llm.packing.bins import BinGroup, plan_bins
from asset_triage.llm.packing.tokens import token_ids
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.ordering import number_rows

CAPACITY = 1024
END_ID = 2
_ID_BYTES = 4


def cut_documents(
    docs: DataFrame,
    vocabulary_file: str,
    text: str = "text",
    key: str = "doc_id",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split only documents longer than `capacity`.

    Only a document's first piece can be shorter than `capacity`. Returns `key`, `piece` (zero-based),
    `start` (token offset in the document), `length` and `ids` (little-endian 32-bit integers).

    A null or empty text produces one piece containing only `end_id`. Every row is treated as a document,
    including duplicates and rows with a null key. Other columns are ignored, and empty input produces
    an empty DataFrame.
    """
    encoded = docs.select(
        F.col(identifier(key)).alias("key"),
        token_ids(docs.sparkSession, vocabulary_file, text).alias("encoded"),
    )
    num_tokens = f"length(ids) DIV {_ID_BYTES}"
    start = f"greatest(end - {capacity}, 0)"
    length = f"least(end, {capacity})"
    end_offsets = (
        f"sequence(({num_tokens} - 1) % {capacity} + 1, {num_tokens}, {capacity})"
    )
    pieces = f"""transform({end_offsets}, (end, piece) -> named_struct(
        'piece', piece, 'start', {start}, 'length', {length},
        'ids', substring(ids, int({_ID_BYTES} * {start} + 1), int({_ID_BYTES} * {length}))))"""
    ids_with_eos = f"concat(encoded, X'{end_id.to_bytes(_ID_BYTES, 'little').hex()}')"
    return encoded.selectExpr(
        f"key AS {identifier(key)}", f"inline({let('ids', ids_with_eos, pieces)})"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    length: str = "length",
    keys: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Add `sequence_id` (zero-based and contiguous) and `offset`, replacing any existing columns with those names.

    Pieces of equal length are assigned to slots in order of a hash of `keys`, which also randomizes the
    corpus order. Duplicate rows each get their own slot. A null length counts as 0.

    Raises:
        InputError: A piece is longer than `capacity`, or its length is negative.
    """
    work_df, restore = isolate_columns(
        pieces,
        length=f"coalesce(bigint({identifier(length)}), 0L)",
        draw=f"xxhash64({', '.join(map(identifier, keys))})",
    )
    work_df = checkpoint(work_df)
    # Out-of-range lengths share one null bucket, so at most `capacity` + 2 rows are collected.
    histogram = dict(
        work_df.groupBy(F.expr(f"if(length BETWEEN 0 AND {capacity}, length, NULL)"))
        .count()
        .collect()
    )
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces do not fit into a sequence of {capacity} tokens"
        )

    slot_runs = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_runs(plan_bins(histogram, capacity))
    )
    slot_udf = F.arrow_udf(
        lambda numbers: _places(numbers, slot_runs.value),
        "sequence_id bigint, offset bigint",
    )
    assigned = number_rows(work_df, ["length", "draw"], "number").table.withColumn(
        "place", slot_udf("number")
    )
    return restore(assigned, sequence_id="place.sequence_id", offset="place.offset")


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per `sequence_id`, with its unpadded `ids` and the `members` needed for an attention mask.

    Members are sorted by `offset`, which is unique within a sequence. An empty text becomes a one-token
    member, a long text spans several sequences, and duplicate rows become duplicate members. Null keys are
    preserved, other columns are ignored, and empty input produces an empty DataFrame.
    """
    member = f"struct(offset, length, {identifier(key)}, piece)"
    grouped = packed.groupBy("sequence_id").agg(
        F.expr(f"sort_array(collect_list(({member} AS member, ids))) AS parts")
    )
    concatenated_ids = "unhex(array_join(transform(parts, part -> hex(part.ids)), ''))"
    return grouped.selectExpr(
        "sequence_id", f"{concatenated_ids} AS ids", "parts.member AS members"
    )


def _build_slot_runs(plan: list[BinGroup]) -> np.ndarray:
    """Run-length encode the plan's slots, sorted by length, with one run per length in each bin group.

    The result has one column per run. Its rows are: first piece number, piece length, first sequence ID,
    first offset and pieces per bin.
    """
    runs, sequence_id = [], 0
    for bin_group in plan:
        offset = 0
        for length, pieces_per_bin in bin_group.contents:
            runs.append(
                (
                    length,
                    sequence_id,
                    offset,
                    pieces_per_bin,
                    pieces_per_bin * bin_group.number,
                )
            )
            offset += length * pieces_per_bin
        sequence_id += bin_group.number
    *run_fields, slot_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return np.stack([np.cumsum(slot_counts) - slot_counts, *run_fields])


def _places(row_numbers: pa.Array, runs: np.ndarray) -> pa.Array:
    numbers = row_numbers.to_numpy()
    first_number, length, first_sequence, first_offset, pieces_per_bin = runs[
        :, np.searchsorted(runs[0], numbers, "right") - 1
    ]
    bin_in_run, slot_in_bin = np.divmod(numbers - first_number, pieces_per_bin)
    return pa.StructArray.from_arrays(
        [first_sequence + bin_in_run, first_offset + slot_in_bin * length],
        ["sequence_id", "offset"],
    )
