"""Adjust a sample of whole documents to match its token target as closely as possible.

Documents of equal size are interchangeable, so a task needs only a pattern's size histogram, whose length
is bounded by the largest document size. This is a subset-sum problem, solved exactly with a bitset of
reachable sums. The search starts with a few candidate moves and doubles their number until the remaining
ones cannot improve the result. A large pattern therefore changes by only tens of documents, and only small
patterns are searched exhaustively.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from itertools import zip_longest

import numpy as np
import pyarrow as pa

_INITIAL_MAX_MOVES = 8


def correct_draw(sizes: pa.Table) -> pa.Table:
    """Return the sizes in one `pattern` whose corrected copy count (`wanted`) differs from `drawn`.

    Per-document copy counts stay within one of each other, unless uneven counts get closer to the target.

    Args:
        sizes: One row per positive `size`, with its document count (`rows`), sampled copies (`drawn`),
            documents at the cutoff (`next_in_line`) and a seeded `rank`. Also holds the pattern-level
            number of full `passes`, `max_repeats` and token shortfall (`gap`).
    """
    sizes = sizes.sort_by([("rank", "ascending"), ("size", "ascending")])
    size, rows, drawn, at_cutoff = (
        sizes[name].to_numpy() for name in ("size", "rows", "drawn", "next_in_line")
    )
    passes, max_repeats, gap = (
        sizes[name][0].as_py() for name in ("passes", "max_repeats", "gap")
    )
    copies = drawn.copy()
    for i in np.flatnonzero(at_cutoff):
        copies[i] += min(at_cutoff[i], gap // size[i])
        gap -= int((copies[i] - drawn[i]) * size[i])

    def solve_with_bounds(min_copies: int, max_copies: int) -> np.ndarray:
        slack = (copies - min_copies * rows).tolist(), (
            max_copies * rows - copies
        ).tolist()
        return np.array(find_closest_adjustment(size.tolist(), *slack, gap), np.int64)

    deltas = solve_with_bounds(passes, passes + 1)
    if deltas @ size != gap:
        deltas = min(
            deltas,
            solve_with_bounds(0, max_repeats),
            key=lambda x: _target_error(x @ size, gap),
        )
    return (
        sizes.select(["pattern", "size"])
        .append_column("wanted", [copies + deltas])
        .filter(copies + deltas != drawn)
    )


def find_closest_adjustment(
    sizes: Sequence[int],
    max_removals: Sequence[int],
    max_additions: Sequence[int],
    gap: int,
) -> list[int]:
    """Return the per-size count changes whose token total is closest to the non-negative `gap`.

    Each change is between -`max_removals` and `max_additions` for its size. Ties favor overshooting.
    """
    removable, addable = (
        sum(map(operator.mul, sizes, counts))
        for counts in (max_removals, max_additions)
    )
    # Prune counts that moves in the opposite direction cannot offset, as they are never optimal.
    counts_by_size = [
        list(
            _binary_split_counts(
                min(removals, addable // size),
                min(additions, (gap + removable) // size + 1),
            )
        )
        for size, removals, additions in zip(
            sizes, max_removals, max_additions, strict=True
        )
    ]
    moves = [
        (i, count)
        for counts in zip_longest(*counts_by_size)
        for i, count in enumerate(counts)
        if count
    ]
    amounts = [abs(count) * sizes[i] for i, count in moves]

    max_moves = _INITIAL_MAX_MOVES if gap else 0
    while True:
        # Apply all removals up front so that selecting one undoes it and every amount is positive.
        target = gap + sum(
            amount
            for amount, (_, count) in zip(amounts[:max_moves], moves, strict=False)
            if count < 0
        )
        best = _closest_subset_sum(amounts[:max_moves], target)
        step = math.gcd(*amounts[max_moves:])
        if (
            best == target
            or not step
            or _target_error(best, target)
            <= _error_lower_bound(amounts[:max_moves], target, step)
        ):
            break
        max_moves *= 2

    deltas = [0] * len(sizes)
    for (i, count), selected in zip(
        moves, _reconstruct_subset(amounts[:max_moves], best), strict=False
    ):
        deltas[i] += count * (selected == (count > 0))
    return deltas


def _binary_split_counts(removals: int, additions: int) -> Iterator[int]:
    """Yield signed counts (1, 2, 4, ... and a remainder) whose subset sums cover -`removals` to `additions`."""
    chunk_size = 1
    while removals or additions:
        yield from (min(chunk_size, additions), -min(chunk_size, removals))
        removals = max(removals - chunk_size, 0)
        additions = max(additions - chunk_size, 0)
        chunk_size = 2 * chunk_size


def _target_error(total: int, target: int) -> tuple[int, bool]:
    return abs(total - target), total < target


def _subset_sums(amounts: Sequence[int], limit: int) -> int:
    """Return a bitset of the reachable subset sums, up to `limit`."""
    limit = min(limit, sum(amounts))
    sums, mask = 1, (2 << limit) - 1
    for amount in amounts:
        if amount <= limit:
            sums |= sums << amount & mask
    return sums


def _closest_subset_sum(amounts: Sequence[int], target: int) -> int:
    """Return the subset sum closest to `target`.

    Subset sums are symmetric around half the total, so the search starts from the nearer end.
    """
    total = sum(amounts)
    offset = max(min(target, total - target), 0)
    sums = _subset_sums(amounts, 2 * offset)
    upper = sums >> offset
    candidates = [(sums & (2 << offset) - 1).bit_length() - 1] + [
        offset + (upper & -upper).bit_length() - 1
    ] * bool(upper)
    return min(
        [*candidates, *(total - x for x in candidates)],
        key=lambda x: _target_error(x, target),
    )


def _error_lower_bound(
    amounts: Sequence[int], target: int, step: int
) -> tuple[int, bool]:
    """Return the minimum error from `target` if any multiple of `step` can be added to a subset sum."""
    remainders = 1 << -target % step
    for amount in amounts:
        shifted = remainders << amount % step
        remainders |= shifted & (1 << step) - 1 | shifted >> step
    return min(
        ((remainders & -remainders).bit_length() - 1, False),
        (step + 1 - remainders.bit_length(), True),
    )


def _reconstruct_subset(amounts: Sequence[int], total: int) -> list[bool]:
    """Return a mask selecting amounts that sum to `total`, which must be reachable.

    Uses divide and conquer to avoid storing one bitset per amount.
    """
    if not total:
        return [False] * len(amounts)
    if 2 * total > sum(amounts):
        return [
            not selected
            for selected in _reconstruct_subset(amounts, sum(amounts) - total)
        ]
    left = amounts[: len(amounts) // 2]
    right = amounts[len(amounts) // 2 :]
    right_complements = int(f"{_subset_sums(right, total):0{total + 1}b}"[::-1], 2)
    left_sum = (_subset_sums(left, total) & right_complements).bit_length() - 1
    return _reconstruct_subset(left, left_sum) + _reconstruct_subset(
        right, total - left_sum
    )
