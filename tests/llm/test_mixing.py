import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from asset_triage import InputError
from asset_triage.llm import queries
from asset_triage.llm.mixing import cyclic_weights, mix_sources
from asset_triage.llm.mixing.flow import STEPS_PER_PASS, solve_min_cost_flow
from asset_triage.llm.mixing.nearest import find_closest_adjustment
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    read_input_rows,
    with_clashing_columns,
    split_words,
    write_tables,
)

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, tags array<string>, tokens bigint"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_tokens = sum(sizes.values()) - sum(capped.values())
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            source: remaining_tokens * weights[source] / remaining_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in shares
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def nearest_total(sizes, target):
    """Return the total closest to `target` that is reachable with up to three copies of each document."""
    totals_bitset = 1
    for size in sizes * 3:
        totals_bitset |= totals_bitset << size
    reachable = (
        total for total, bit in enumerate(f"{totals_bitset:b}"[::-1]) if bit == "1"
    )
    return min(reachable, key=lambda total: (abs(total - target), total < target))


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {
        tuple(pattern): rng.randint(0, 4)
        for pattern in rng.sample(["a", "b", "c", "ab", "bc", "ac", "abc"], 4)
    }
    quotas = {source: rng.randint(0, 5) for source in "abc"}

    def score_flows(flows):
        supplied = Counter()
        for (pattern, _), tokens in flows:
            supplied[pattern] += tokens
        if any(tokens > 2 * sizes[pattern] for pattern, tokens in supplied.items()):
            return -1, 0
        token_costs = [
            -(-n * STEPS_PER_PASS // sizes[p])
            for p, tokens in supplied.items()
            for n in range(1, tokens + 1)
        ]
        return len(token_costs), -sum(token_costs)

    def enumerate_allocations(source):
        arcs = [(pattern, source) for pattern in sizes if source in pattern]
        allocations = product(range(quotas[source] + 1), repeat=len(arcs))
        return [
            list(zip(arcs, amounts, strict=True))
            for amounts in allocations
            if sum(amounts) <= quotas[source]
        ]

    flows = solve_min_cost_flow(sizes, quotas, max_repeats=2)
    assert all(
        source in pattern and tokens > 0 for (pattern, source), tokens in flows.items()
    )
    assert all(
        sum(n for (_, destination), n in flows.items() if destination == source)
        <= quota
        for source, quota in quotas.items()
    )
    assert score_flows(flows.items()) == max(
        score_flows(a + b + c)
        for a, b, c in product(*map(enumerate_allocations, quotas))
    )


def test_each_source_gets_closest_reachable_total_to_target(spark, data_dir, tmp_path):
    sources = [None, "Z", "é", "", "😀", "￿"]
    rows = read_input_rows(data_dir) + [
        make_document(-1 - n, text, None, sources[n % 6])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    actual = queries.source_mix(
        spark, write_tables(spark, tmp_path, documents=(rows, DOCUMENT_SCHEMA))
    ).collect()
    expected = [
        (row[0], len(split_words(row[1])), sizes[row[3]], float(targets[row[3]]))
        for row in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        sampled_tokens[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    for source, target in targets.items():
        assert sampled_tokens[source] == nearest_total(
            [row.size for row in actual if row.source == source], round(target)
        )
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= 0.5
        for source in {row[3] for row in read_input_rows(data_dir)}
    )
    assert sampled_tokens["é"] >= 30_000


@pytest.mark.parametrize("seed", range(60))
def test_closest_adjustment_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = [
        size * rng.choice([1, 1 + seed % 7, 1 + seed % 7])
        for size in rng.sample(range(1, 40), 1 + seed % 5)
    ]
    max_removals, max_additions = (
        [rng.choice([0, 0, 1, 2, 6]) for _ in sizes] for _ in range(2)
    )
    token_deltas = [
        range(-down * size, up * size + 1, size)
        for size, down, up in zip(sizes, max_removals, max_additions, strict=True)
    ]
    totals = set(map(sum, product(*token_deltas)))
    for gap in [*range(40), 400, 9000]:
        adjustment = find_closest_adjustment(sizes, max_removals, max_additions, gap)
        assert all(
            -down <= count <= up
            for down, count, up in zip(
                max_removals, adjustment, max_additions, strict=True
            )
        )
        assert np.dot(adjustment, sizes) == min(
            totals, key=lambda total: (abs(total - gap), total < gap)
        )


@pytest.mark.parametrize(
    ("unit", "odd_ones", "miss"), [(1, [], 0), (10, [], 5), (10, [1], -4)]
)
def test_adjustment_for_large_pattern_changes_few_documents(unit, odd_ones, miss):
    sizes = [
        unit * size for size in random.Random(0).sample(range(1, 3000), 300)
    ] + odd_ones
    counts = [10**9] * 300
    adjustment = find_closest_adjustment(
        sizes, counts + [0] * len(odd_ones), counts + odd_ones, 2995
    )
    assert np.dot(adjustment, sizes) - 2995 == miss and (
        odd_ones or sum(map(abs, adjustment)) < 20
    )


def test_search_for_large_pattern_is_bounded_by_tighter_limit():
    assert find_closest_adjustment([100, 101], [1, 0], [10**12, 10**12], 3) == [-1, 1]
    assert find_closest_adjustment([100, 101], [10**12, 10**12], [0, 1], 3) == [-1, 1]


def test_single_documents_and_duplicate_rows_get_closest_reachable_total(
    spark, as_if_large
):
    cases = {
        "lone": ([1000], 971),
        "far too long": ([1000], 499),
        "repeated": ([10] * 1000, 9714),
        "uneven wear": ([10, 1000], 31),
        "without ids": ([7, 7, 7, 11, 11, 13, 0], 31),
        "twice over": ([5, 5, 9, 40, 41], 222),
    }
    rows = [
        (None, [source], size) for source, (sizes, _) in cases.items() for size in sizes
    ]
    targets = {source: target for source, (_, target) in cases.items()}
    share = sum(targets.values()) / sum(size for _, _, size in rows)
    mix = mix_sources(
        make_df(spark, rows, SIZED_DOCUMENT_SCHEMA).repartition(3),
        targets,
        "tokens",
        "tags",
        share=share,
    )
    actual = mix.counted.collect()
    assert len(actual) == len(rows) and {row.copies for row in actual} == {0, 1, 2, 3}
    assert {row.copies for row in actual if row.tags == ["repeated"]} == {0, 1}
    for source, (sizes, target) in cases.items():
        assert sum(
            row.copies * row.tokens for row in actual if row.tags == [source]
        ) == nearest_total(sizes, target)


def test_multi_source_documents_are_allocated_to_minimize_repeats(spark, as_if_large):
    rows = [
        (n, [["web"], ["web", "news", "web"], ["news"]][n % 3], 10) for n in range(300)
    ]
    mix = mix_sources(
        make_df(spark, rows, SIZED_DOCUMENT_SCHEMA),
        {"web": 1, "news": 5},
        "tokens",
        "tags",
    )
    assert mix.flows == {
        (("web",), "web"): 500,
        (("news", "web"), "news"): 1250,
        (("news",), "news"): 1250,
    }
    assert Counter(row.doc_id % 3 for row in mix.repeated.collect()) == {
        0: 50,
        1: 125,
        2: 125,
    }


def test_mix_is_deterministic_per_seed_and_handles_edge_cases(spark):
    edge_cases = [
        (None, None, None),
        (None, [], 4),
        (7, [None], -1),
        (8, ["a"], 5),
        (8, ["a"], 5),
    ]
    docs = with_clashing_columns(
        make_df(
            spark,
            [(n, ["a"], n) for n in range(60)] + edge_cases,
            SIZED_DOCUMENT_SCHEMA,
        )
    )

    def collect_mix(df, seed):
        return mix_sources(
            df, cyclic_weights(1), "tokens", "tags", share=0.5, seed=seed
        ).repeated.collect()

    baseline = collect_mix(docs, 1)
    assert_same_rows(baseline, collect_mix(docs.repartition(3), 1))
    assert {row.doc_id for row in baseline} != {
        row.doc_id for row in collect_mix(docs, 2)
    }
    assert sum(row.tags == [] for row in baseline) == 3 and {
        row.copies for row in baseline
    } == {"mine"}
    assert collect_mix(docs.limit(0), 1) == []
    with pytest.raises(InputError, match="sets of sources"):
        mix_sources(docs, {}, "tokens", "tags", max_patterns=1)
