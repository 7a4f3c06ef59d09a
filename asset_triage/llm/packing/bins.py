"""Bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, as are bins with equal contents. Packing by count produces
the same bins as packing each piece individually, with a runtime that depends only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of `number` bins with identical `contents`, stored as (length, piece count) pairs."""

    gap: int
    contents: tuple[tuple[int, int], ...]
    number: int

    def filled(self, length: int, pieces_per_bin: int, num_bins: int) -> BinGroup:
        """Return a group of `num_bins` of these bins, each with `pieces_per_bin` more pieces of `length`."""
        return BinGroup(
            self.gap - length * pieces_per_bin,
            (*self.contents, (length, pieces_per_bin)),
            num_bins,
        )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack pieces, given as counts by length, into bins of `capacity`. Fuller bins come first.

    A bin holds at most two pieces longer than a third of its capacity, so those are paired first.
    The remaining pieces are packed using best-fit decreasing.
    """
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if 3 * length > capacity and count
    }
    bins = sorted(_pair_large_pieces(large_pieces, capacity))
    for length in sorted(histogram.keys() - large_pieces.keys(), reverse=True):
        _pack_best_fit(bins, length, histogram[length], capacity)
    return bins


def _pair_large_pieces(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[BinGroup]:
    """Greedily pair the longest piece with the longest one that still fits. This maximizes the number of pairs."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        candidates = lengths[: bisect_right(lengths, capacity - longest)][-2:]
        partner = next(
            (
                length
                for length in reversed(candidates)
                if length != longest or remaining[length] > 1
            ),
            None,
        )
        if partner is None:
            contents = ((longest, 1),)
            num_bins = remaining[longest]
        elif partner == longest:
            contents = ((longest, 2),)
            num_bins = remaining[longest] // 2
        else:
            contents = ((longest, 1), (partner, 1))
            num_bins = min(remaining[longest], remaining[partner])
        yield BinGroup(capacity - longest - (partner or 0), contents, num_bins)
        for length, pieces_per_bin in contents:
            remaining[length] -= pieces_per_bin * num_bins
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def _pack_best_fit(
    bins: list[BinGroup], length: int, num_pieces: int, capacity: int
) -> None:
    """Add pieces of one length to `bins` using best fit, keeping `bins` sorted by free space (`gap`).

    A bin that receives a piece remains the best fit for the next one until it runs out of space.
    """
    while num_pieces:
        index = bisect_left(bins, (length,))
        is_new = index == len(bins)
        best_fit = BinGroup(capacity, (), num_pieces) if is_new else bins.pop(index)
        pieces_per_bin = (
            min(best_fit.gap // length, num_pieces) if length else num_pieces
        )
        num_bins = min(best_fit.number, num_pieces // pieces_per_bin)
        insort(bins, best_fit.filled(length, pieces_per_bin, num_bins))
        if num_bins < best_fit.number and not is_new:
            insort(bins, best_fit._replace(number=best_fit.number - num_bins))
        num_pieces -= pieces_per_bin * num_bins
