"""Plan a mix: how many tokens each source should contribute, and which documents supply them.

A pattern is the set of sources a document belongs to. Documents with the same pattern are
interchangeable, so the plan needs only one token total per pattern, regardless of corpus size.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]
Arc = tuple[Pattern, Source]

# Number of times the per-token cost increases during each pass over a pattern.
STEPS_PER_PASS = 8


def allocate_budget(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate `budget` by weight, capping each source at its limit and redistributing the excess."""
    targets = dict.fromkeys(limits, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(limits[source]),
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Arc, int]:
    """Return the tokens each pattern supplies to each of its sources, solved as a min-cost max-flow problem.

    A pattern's supply is modeled as parallel arcs, one per step of a pass, with a per-token cost equal
    to the step number. Total cost thus grows quadratically with repeats, so the flow spreads repetition
    across patterns as evenly as the quotas allow. Each token counts toward only one quota.

    Uses the successive shortest path algorithm. Only supply arcs have a cost, so a shortest path is
    any path starting with the cheapest arc from which an unfilled quota is still reachable.
    """
    remaining_quota = dict(quotas)
    flows: dict[Source, dict[Pattern, int]] = defaultdict(dict)
    supplied = dict.fromkeys(sizes, 0)
    blocked: set[Pattern] = set()
    for step in range(1, max_repeats * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            capacity = size * step // STEPS_PER_PASS
            while supplied[pattern] < capacity and (
                path := _find_augmenting_path(pattern, flows, remaining_quota, blocked)
            ):
                supplied[pattern] += _augment(
                    path, capacity - supplied[pattern], flows, remaining_quota
                )
    return {
        (pattern, source): tokens
        for source, inflows in flows.items()
        for pattern, tokens in inflows.items()
    }


def _find_augmenting_path(
    start: Pattern,
    flows: dict[Source, dict[Pattern, int]],
    remaining_quota: dict[Source, int],
    blocked: set[Pattern],
) -> list[Arc]:
    """Find an augmenting path from `start` to an unfilled quota using breadth-first search.

    Each pattern on the path takes over flow that the next one supplies to a shared source. If no path
    exists, the visited patterns are added to `blocked`, since later augmentations cannot create one for them.
    """
    if start in blocked:
        return []
    predecessors: dict[Pattern, Arc | None] = {start: None}
    queue, visited_sources = deque([start]), set()
    while queue:
        pattern = queue.popleft()
        for source in (source for source in pattern if source not in visited_sources):
            if remaining_quota[source] > 0:
                path = [(pattern, source)]
                while previous_arc := predecessors[path[-1][0]]:
                    path.append(previous_arc)
                return path[::-1]
            visited_sources.add(source)
            for supplier in flows[source]:
                if supplier not in predecessors and supplier not in blocked:
                    predecessors[supplier] = (pattern, source)
                    queue.append(supplier)
    blocked.update(predecessors)
    return []


def _augment(
    path: list[Arc],
    limit: int,
    flows: dict[Source, dict[Pattern, int]],
    remaining_quota: dict[Source, int],
) -> int:
    """Push as much flow as possible along `path`, up to `limit`, and return the amount pushed."""
    reverse_arcs = [
        (supplier, source)
        for (_, source), (supplier, _) in zip(path, path[1:], strict=False)
    ]
    tokens = min(
        limit,
        remaining_quota[path[-1][1]],
        *(flows[source][supplier] for supplier, source in reverse_arcs),
    )
    for pattern, source in path:
        flows[source][pattern] = flows[source].get(pattern, 0) + tokens
    for supplier, source in reverse_arcs:
        flows[source][supplier] -= tokens
        if not flows[source][supplier]:
            del flows[source][supplier]
    remaining_quota[path[-1][1]] -= tokens
    return tokens
