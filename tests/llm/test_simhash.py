import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from asset_triage.llm import queries
from asset_triage.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from asset_triage.llm.simhash.bitslices import iter_pairs_within_radius
from asset_triage.scaling.checkpoints import checkpoint
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_document,
    make_documents_df,
    read_input_rows,
    make_numbered_documents,
    make_prose,
    with_clashing_columns,
    split_words,
    write_tables,
)


def fingerprint_by_hand(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_adjacency(fingerprints, radius):
    return np.array(
        [[(a ^ b).bit_count() <= radius for b in fingerprints] for a in fingerprints]
    )


def reference_component_ids(fingerprints, radius):
    adjacency = brute_force_adjacency(fingerprints, radius)
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def make_clustered_fingerprints(count, seed):
    """Generate chains and dense clusters of fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_pair_search_matches_brute_force_per_bucket(radius):
    fingerprints = make_clustered_fingerprints(400, radius) * 2
    bucket_ends = np.repeat(
        [1, 64, 65, 130, len(fingerprints)], [1, 63, 1, 65, len(fingerprints) - 130]
    )
    batches = iter_pairs_within_radius(
        np.array(fingerprints, np.uint64),
        np.arange(len(bucket_ends)) + 1,
        bucket_ends,
        radius,
    )
    expected = [
        (a, b)
        for a, b in np.argwhere(brute_force_adjacency(fingerprints, radius))
        if a < b < bucket_ends[a]
    ]
    assert (
        sorted(pair for batch in batches for pair in zip(*batch, strict=True))
        == expected
        != []
    )


def test_near_duplicate_groups_match_brute_force(spark, data_dir, tmp_path):
    texts = (
        [row[1] for row in read_input_rows(data_dir)]
        + EDGE_CASE_TEXTS
        + [make_prose(1, n) for n in (3, 4, 5, 258, 259, 260, 514)]
    )
    fingerprints = list(map(fingerprint_by_hand, texts))
    expected = zip(
        range(len(texts)),
        map("{:016x}".format, fingerprints),
        reference_component_ids(fingerprints, 4),
        strict=True,
    )
    input_dir = write_tables(
        spark, tmp_path, documents=(make_numbered_documents(texts), DOCUMENT_SCHEMA)
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, input_dir).collect(), expected
    )


def make_templated_fingerprints(count, mean_flips):
    """Simulate templated pages with distinct fingerprints about `mean_flips` bits away from a common base."""
    noise = np.packbits(
        np.random.default_rng(0).random((4 * count, 64)) < mean_flips / 64
    ).view("<u8")
    return list(dict.fromkeys((noise ^ np.uint64(0x9E3779B97F4A7C15)).tolist()))[:count]


def brute_force_groups(fingerprints):
    unvisited = np.array(fingerprints, np.uint64)
    groups = []
    while len(unvisited):
        group, unvisited, cursor = [unvisited[0]], unvisited[1:], 0
        while cursor < len(group):
            is_near = np.bitwise_count(unvisited ^ group[cursor]) <= 4
            group.extend(unvisited[is_near])
            unvisited = unvisited[~is_near]
            cursor = cursor + 1
        groups.append(sorted(map(int, group)))
    return sorted(group for group in groups if group[1:])


def collect_groups(spark, fingerprints, **options):
    signed_fingerprints = np.array(fingerprints, np.uint64).astype(np.int64).tolist()
    groups = defaultdict(list)
    for row in group_fingerprints(
        checkpoint(make_df(spark, zip(signed_fingerprints), "fingerprint bigint")),
        **options,
    ).collect():
        groups[row.label].append(row.fingerprint % 2**64)
    return sorted(map(sorted, groups.values()))


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(600, 0) + make_templated_fingerprints(
        1500, 4
    )
    assert collect_groups(spark, fingerprints, bucket_size=16) == brute_force_groups(
        fingerprints
    )


def test_comparisons_scale_near_linearly_with_dense_cluster_size(spark):
    costs = []
    for count in (1_500, 6_000, 12_000, 48_000):
        fingerprints = make_templated_fingerprints(count, 3)
        comparisons = spark.sparkContext.accumulator(0)
        assert collect_groups(
            spark, fingerprints, compared=comparisons
        ) == brute_force_groups(fingerprints)
        costs.append(comparisons.value)
    assert (
        costs[1] < 5 * costs[0]
        and costs[3] < 4.6 * costs[2]
        and costs[3] < 48_000**2 / 2 / 50
    )


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    originals = [
        make_document(1, make_prose(1, 900)),
        make_document(1, make_prose(2, 50)),
        make_document(5, None),
        make_document(None, make_prose(3, 50)),
    ]
    duplicates = [
        originals[0],
        originals[3],
        make_document(2, make_prose(1, 901)),
        make_document(None, make_prose(2, 50).upper()),
        make_document(6, " "),
    ]
    docs = with_clashing_columns(make_documents_df(spark, duplicates + originals))
    assert_same_rows(
        drop_near_duplicates(docs).collect(), docs.collect()[len(duplicates) :]
    )


def test_component_id_ignores_null_doc_ids(spark):
    docs = make_documents_df(
        spark,
        [
            make_document(None, "a"),
            make_document(3, "a"),
            make_document(3, "a"),
            make_document(None, "b"),
        ],
    )
    actual = group_near_duplicates(docs).select("doc_id", "component_id").collect()
    assert_same_rows(actual, [(None, 3), (3, 3), (3, 3), (None, None)])
    assert group_near_duplicates(docs.limit(0)).collect() == []
