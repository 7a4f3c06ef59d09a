import math
from collections import Counter

import numpy as np
import pytest

from asset_triage import InputError
from asset_triage.llm import queries
from asset_triage.llm.vector_codes import ball_trees, codebooks, compress_vectors
from asset_triage.llm.vector_codes.ball_trees import BallTree
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    read_input_rows,
    sha256,
    with_clashing_columns,
    write_tables,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def reference_nearest_centroids(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_codes(rows):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    vectors = np.array(
        [
            [math.floor(4096 * float(np.float32(x))) for x in row[1]]
            for row in valid_rows
        ]
    )
    flat_codebooks, subspace_results = [], []
    for points in np.split(vectors, 8, axis=1):
        centroids = points[:16].copy()
        for _ in range(6):
            assignments, _ = reference_nearest_centroids(points, centroids)
            for cluster in set(assignments):
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        flat_codebooks += centroids.ravel().tolist()
        subspace_results.append(reference_nearest_centroids(points, centroids))
    assignments, errors = np.transpose(subspace_results, (1, 2, 0)).tolist()
    error_by_label = Counter()
    for row, row_errors in zip(valid_rows, errors, strict=True):
        error_by_label[row[2]] += sum(row_errors)
    digest = sha256(",".join(map(str, flat_codebooks)))
    encoded = zip(valid_rows, assignments, errors, strict=True)
    return [
        (row[0], bytes(code).hex(), sum(row_errors), error_by_label[row[2]], digest)
        for row, code, row_errors in encoded
    ]


@pytest.mark.parametrize("seed", range(30))
def test_ball_tree_assignments_match_brute_force_including_ties(seed):
    rng = np.random.default_rng(seed)
    spread = [1, 2, 4, 1000, 10**8][seed % 5]
    points = rng.integers(-spread, spread, size=([1, 30, 900][seed % 3], 1 + seed % 4))
    centroids = rng.integers(-spread, spread + 1, size=(1 + seed % 16, points.shape[1]))
    tree = BallTree.unpack(BallTree.of(points).pack())
    assignments, errors = reference_nearest_centroids(points, centroids)
    assert np.array_equal(tree.assign(centroids), (assignments, errors))
    expected = [
        [*points[assignments == cluster].sum(axis=0), (assignments == cluster).sum()]
        for cluster in range(len(centroids))
    ]
    assert np.array_equal(tree.tally(centroids), expected)


POINT_DISTRIBUTIONS = {
    "cloud": np.random.default_rng(0).integers(-999, 999, size=(3000, 8)),
    "two stacks": np.repeat([[0, 0], [5, 5]], [2000, 30], axis=0),
    "all equally far apart": np.eye(300, dtype=np.int64),
    "ever wider steps": np.repeat(2 ** np.arange(30), 20)[:, None],
}


@pytest.mark.parametrize(
    "points", POINT_DISTRIBUTIONS.values(), ids=POINT_DISTRIBUTIONS
)
def test_nodes_bound_their_points_and_split_until_leaf_size_or_zero_radius(points):
    tree = BallTree.of(points)
    assert sorted(tree.order) == list(range(len(points))) and np.array_equal(
        tree.points, points[tree.order]
    )
    for node, (start, count, left_child) in enumerate(
        zip(tree.firsts, tree.counts, tree.halves, strict=True)
    ):
        node_points = tree.points[start : start + count]
        assert np.array_equal(tree.sums[node], node_points.sum(axis=0))
        assert (
            tree.squared_radii[node]
            == ((node_points - node_points.sum(axis=0) // count) ** 2).sum(axis=1).max()
        )
        if left_child:
            assert tree.firsts[left_child : left_child + 2].tolist() == [
                start,
                start + tree.counts[left_child],
            ]
            assert tree.counts[left_child : left_child + 2].sum() == count
        else:
            assert count <= ball_trees.LEAF_POINTS or tree.squared_radii[node] == 0


def test_ball_tree_prunes_distance_computations_for_clustered_points(monkeypatch):
    rng = np.random.default_rng(0)
    distance_counts = []
    original_distances = ball_trees._distances
    centroids = rng.integers(-5000, 5000, size=(16, 8))
    tree = BallTree.of(
        np.repeat(centroids, 256, axis=0) + rng.integers(-50, 50, size=(4096, 8))
    )
    monkeypatch.setattr(
        ball_trees,
        "_distances",
        lambda *args: distance_counts.append(args[2].sum())
        or original_distances(*args),
    )
    assert tree.tally(centroids)[:, -1].tolist() == [256] * 16
    assert sum(distance_counts) < 4096 * 16 / 100


def test_codes_match_reference_k_means(
    spark, data_dir, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(codebooks, "BLOCK_VECTORS", 300)
    rows = read_input_rows(data_dir, "embeddings")
    valid_vector = rows[40][1]
    invalid_rows = [
        (-9, None, 1),
        *[
            (-n, [invalid_value, *valid_vector[1:]], 1)
            for n, invalid_value in enumerate([None, math.nan, -math.inf])
        ],
    ]
    rows += [
        *invalid_rows,
        (None, valid_vector, None),
        (3, valid_vector, None),
        rows[2],
        *[(9000, [0.25] * 64, 77)] * 200,
    ]
    result = queries.embedding_codes(
        spark, write_tables(spark, tmp_path, embeddings=(rows, EMBEDDING_SCHEMA))
    )
    assert_same_rows(result.collect(), reference_codes(rows))


def test_small_set_of_variable_length_vectors_round_trips(spark):
    rows = [(1, [0.5, -0.25, 1.0], 0), (2, [], None), (2, [-3.0], 1)]
    vectors = with_clashing_columns(make_df(spark, rows, EMBEDDING_SCHEMA)).selectExpr(
        "*", "'mine' AS Code"
    )
    compressed = compress_vectors(vectors, parts=2, iterations=1)
    assert compressed.codebooks.shape == (2, 3, 2)
    assert compressed.codes.columns == [
        "vec_id",
        *vectors.columns[2:-1],
        "code",
        "error",
    ]
    decoded = compressed.codes.select("row", "error", compressed.decode()).collect()
    assert decoded == [
        ("mine", 0, pytest.approx([*row[1], 0, 0, 0, 0][:4], abs=1 / 8000))
        for row in rows
    ]
    decoded_with_null = (
        compressed.codes.selectExpr("if(vec_id = 1, NULL, code) AS code")
        .coalesce(1)
        .select(compressed.decode())
    )
    assert decoded_with_null.collect() == [(None,), *[row[2:] for row in decoded[1:]]]


def test_null_or_empty_vectors_produce_empty_codebooks_and_out_of_range_values_raise(
    spark,
):
    vectors = make_df(
        spark, [(1, None, 0), (2, [], 0), (3, [-1e30], 0)], EMBEDDING_SCHEMA
    )
    for max_id, expected_codes in ((1, []), (2, [(2, 0, bytes(8), 0)])):
        compressed = compress_vectors(
            vectors.filter(f"vec_id <= {max_id}"), iterations=1
        )
        assert (
            compressed.codes.collect() == expected_codes
            and compressed.codebooks.size == 0
        )
    with pytest.raises(InputError, match="too large"):
        compress_vectors(vectors)
