"""64-bit SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from asset_triage.llm.arrays import (
    map_texts,
    concat_ranges,
    get_bytes_and_offsets,
    split_words,
    counts_to_offsets,
)
from asset_triage.llm.simhash.bitslices import majority_bits

SHINGLE_WORDS = 4
_SEED = 42


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text in a column, as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    `shingle_words` words is joined with spaces and hashed with XXH64; a shorter text forms a single
    shingle. A bit is set if it is set in more than half of the hashes, so ties resolve to 0. Null and
    blank texts get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(
        text,
        "bigint",
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words, "", " ")
    )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 1)
    first_word_indices = concat_ranges(counts_to_offsets(word_counts), shingle_counts)
    starts = offsets[first_word_indices]
    ends = (
        offsets[
            first_word_indices
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )

    content = word_bytes.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    seed = _SEED
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = np.array(
        [hash_fn(content[start:end], seed) for start, end in bounds], np.uint64
    )
    hashes[starts == ends] = 0
    return pa.array(
        majority_bits(hashes, counts_to_offsets(shingle_counts)).astype(np.int64)
    )
