"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from asset_triage.llm.expressions import valid_utf8_or_empty

# Bytes of text a task processes at a time. Intermediate arrays need tens of bytes per input byte.
SLICE_BYTES = 2 * 1024 * 1024


def map_texts(
    column: str,
    result_type: str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Map each text in `column` to one value with an Arrow UDF.

    Each task calls `make_mapper` once and applies the returned function to slices of texts.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield mapper(texts[row_slice].cast(pa.string()))

    return F.arrow_udf(apply, result_type)(F.expr(valid_utf8_or_empty(column)))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` each. A slice exceeds that size by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.unique(counts_to_offsets(sizes) // SLICE_BYTES, return_index=True)[1]
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text.

    A blank text produces one empty word.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return word_lists.flatten(), pc.list_value_length(word_lists).to_numpy().astype(
        np.int64
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based value offsets of a string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def pack_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize named arrays of any length to one binary value, so a task can return them in a single row."""
    lists = [
        pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        for values in arrays.values()
    ]
    batch = pa.record_batch(lists, list(arrays))
    return batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()


def unpack_arrays(packed: bytes) -> dict[str, pa.Array]:
    """Deserialize the output of `pack_arrays` without copying."""
    batch = pa.ipc.open_stream(packed).read_next_batch()
    return {name: batch[name].values for name in batch.schema.names}
