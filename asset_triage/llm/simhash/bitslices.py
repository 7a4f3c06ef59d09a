"""Bit-sliced Hamming distance: compare one fingerprint with 64 others per machine word.

Fingerprints are transposed into bit planes: plane p packs bit p of 64 consecutive fingerprints (a
block) into one word. Distances to a block are also bit-sliced, accumulated by carry-save adders over
a few counter words. The counters are initialized to overflow once the distance exceeds the radius,
and a block is pruned when all of its lanes have overflowed. For unrelated blocks this takes about
24 planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from asset_triage.llm.arrays import concat_ranges

_LANES = 64
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(_LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8
# Fingerprint-to-block comparisons per batch. Bounds the number of pairs held in memory.
_BATCH_SIZE = 16_384
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def iter_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs (i, j) with `starts[i] <= j < ends[i]` and Hamming distance <= `radius`."""
    planes = _to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    all_queries = np.repeat(np.arange(len(fingerprints)), block_counts)
    all_blocks = concat_ranges(starts // _LANES, block_counts)
    for start in range(0, len(all_queries), _BATCH_SIZE):
        query = all_queries[start : start + _BATCH_SIZE]
        block = all_blocks[start : start + _BATCH_SIZE]
        lane_masks = _low_lane_mask(ends[query], block) & ~_low_lane_mask(
            starts[query], block
        )
        matches, lane_masks = _filter_within_radius(
            planes, fingerprints[query], block, lane_masks, radius
        )
        match_indices, lane_indices = np.nonzero(_unpack_bits(lane_masks))
        yield query[matches][match_indices], block[matches][
            match_indices
        ] * _LANES + lane_indices


def majority_bits(words: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of the words of each group. Groups start at `group_offsets`.

    Each addition counts eight bit positions, one per byte, so at most 255 words are summed at a time
    to avoid overflow.
    """
    chunk_offsets = np.union1d(group_offsets, np.arange(0, len(words), 255))
    packed_sums = [
        np.add.reduceat(
            (words >> np.uint64(bit)) & _LOW_BIT_OF_EACH_BYTE, chunk_offsets
        )
        for bit in range(8)
    ]
    counts = np.stack(
        [packed.astype("<u8").view(np.uint8) for packed in packed_sums], axis=1
    ).reshape(-1, 64)
    totals = np.add.reduceat(
        counts, np.searchsorted(chunk_offsets, group_offsets), axis=0, dtype=np.int64
    )
    is_set = 2 * totals > np.diff(group_offsets, append=len(words))[:, None]
    return np.packbits(is_set.ravel(), bitorder="little").view("<u8")


def popcount(words: np.ndarray) -> np.ndarray:
    """Count the set bits in each word."""
    return _unpack_bits(words).sum(axis=1, dtype=np.int64)


def _filter_within_radius(
    planes: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the comparisons that have a match within the radius."""
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(query), _LOW_LANE_MASKS[_LANES * (initial_count >> bit & 1)])
        for bit in range(counter_bits)
    ]
    candidates = np.arange(len(query))
    for plane in range(0, 64, 2):
        a, b = (
            planes[bit][block] ^ -(query >> np.uint64(bit) & np.uint64(1))
            for bit in (plane, plane + 1)
        )
        partial_sum = a ^ b
        carry = a & b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        active_lanes &= ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active_lanes)
            candidates, query, block, active_lanes = (
                candidates[remaining],
                query[remaining],
                block[remaining],
                active_lanes[remaining],
            )
            counters = [counter[remaining] for counter in counters]
            if not len(remaining):
                break
    return candidates, active_lanes


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return (
        np.packbits(_unpack_bits(padded).T.ravel(), bitorder="little")
        .view("<u8")
        .reshape(64, -1)
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _low_lane_mask(position: np.ndarray, block: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(position - block * _LANES, 0, _LANES)]
