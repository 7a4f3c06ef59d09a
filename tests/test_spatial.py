"""Check the spatial joins against a brute-force, all-pairs reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from asset_triage.operators.spatial import cells, tiles
from asset_triage.operators.spatial.clusters import cluster_assets
from asset_triage.operators.spatial.nearest import (
    AssetIndex,
    join_nearest_unbounded,
    join_nearest_in_both,
    join_nearest_within,
)
from asset_triage.operators.spatial.neighbours import (
    to_points,
    count_in_range,
    find_points_in_range,
)
from asset_triage.scaling import components
from asset_triage.scaling.components import connected_components
from tests.builders import FEET_PER_DEGREE, haversine_feet, make_df
from tests.compare import assert_same_rows

ASSET_SCHEMA = "asset_index bigint, asset_latitude double, asset_longitude double"
POINT_SCHEMA = "point_id bigint, latitude double, longitude double"
LOCATIONS = [
    (0, 0),
    (0, 180),
    (-33.9, -179.9999),
    (81.3, 15),
    (89.9995, 0),
    (-89.9999, 120),
    (47.1, -122.3),
]


def random_point_near(rng, latitude, longitude, max_offset_ft):
    point_lat = max(
        -89.999999,
        min(
            latitude + rng.uniform(-max_offset_ft, max_offset_ft) / FEET_PER_DEGREE,
            89.999999,
        ),
    )
    point_lon = longitude + rng.uniform(
        -max_offset_ft, max_offset_ft
    ) / FEET_PER_DEGREE / math.cos(math.radians(latitude))
    return point_lat, (point_lon + 180) % 360 - 180


@pytest.fixture(scope="module")
def world():
    rng = random.Random(3)
    assets = [
        random_point_near(rng, *coords, 400) for coords in LOCATIONS for _ in range(15)
    ]
    assets += [assets[0]] * 12 + [
        random_point_near(rng, *LOCATIONS[-1], 15) for _ in range(180)
    ]
    rng.shuffle(assets)
    points = [
        random_point_near(rng, *coords, max_offset_ft)
        for coords in LOCATIONS
        for max_offset_ft in (30, 500, 50_000)
        for _ in range(25)
    ]
    points += (
        assets[:20]
        + [points[0]] * 5
        + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    )
    return [(n, *coords) for n, coords in enumerate(assets)], [
        (n, *coords) for n, coords in enumerate(points)
    ]


@pytest.fixture(params=["roomy", "crowded", "crowded and shuffled"])
def conditions(request, monkeypatch):
    if "crowded" in request.param:
        monkeypatch.setattr(cells, "CELL_CAPACITY", 8)
    if "shuffled" in request.param:
        request.getfixturevalue("as_if_large")


def brute_force_neighbors(assets, latitude, longitude, radius=math.inf):
    distances = sorted(
        (haversine_feet(latitude, longitude, *coords), index)
        for index, *coords in assets
    )
    return [(index, distance) for distance, index in distances if distance <= radius]


def collect_groups(node_labels):
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return sorted(map(sorted, members.values()))


@pytest.mark.parametrize("radius", [0, 100, 30_000, math.inf])
def test_nearest_within_any_radius(spark, world, radius):
    assets, points = world
    matched_df = join_nearest_within(
        make_df(spark, points, POINT_SCHEMA),
        make_df(spark, assets, ASSET_SCHEMA),
        radius,
    )
    expected = [
        (point_id, *neighbors[0])
        for point_id, *coords in points
        if (neighbors := brute_force_neighbors(assets, *coords, radius))
    ]
    assert_same_rows(
        matched_df.select("point_id", "asset_index", "matched_distance_ft").collect(),
        expected,
    )


def test_finds_two_nearest_assets_and_keeps_unmatched_points(spark, world, conditions):
    assets, points = world
    index = AssetIndex(make_df(spark, assets, ASSET_SCHEMA), 100, rivals=True)
    matched_df = index.nearest(
        make_df(spark, [*points, (-1, None, None)], POINT_SCHEMA), keep_unmatched=True
    )
    expected = [(-1, None, None, None, None)]
    for point_id, *coords in points:
        nearest, second_nearest, *_ = (
            brute_force_neighbors(assets, *coords, 100) + [(None, None)] * 2
        )
        expected.append((point_id, *nearest, *second_nearest))
    assert_same_rows(matched_df.drop("latitude", "longitude").collect(), expected)


@pytest.mark.parametrize(
    "own_cell", [cells._OWN_CELL, "-1L"], ids=["hashed", "all colliding"]
)
def test_dense_cells_handle_signed_zeros_and_key_collisions(
    spark, monkeypatch, own_cell
):
    monkeypatch.setattr(cells, "CELL_CAPACITY", 1)
    monkeypatch.setattr(cells, "_OWN_CELL", own_cell)
    assets = [(n, n / FEET_PER_DEGREE, 0.0) for n in range(9)]
    points = [
        *assets,
        (0, -0.0, 0.0),
        (0, -0.0, -0.0),
        (4, 4.4 / FEET_PER_DEGREE, -0.0),
    ]
    matched_df = join_nearest_within(
        make_df(spark, points, POINT_SCHEMA), make_df(spark, assets, ASSET_SCHEMA), 100
    )
    assert_same_rows(
        matched_df.select("point_id", "asset_index").collect(),
        [(n, n) for n, *_ in points],
    )


def test_nearest_in_both_handles_overlapping_sets_with_different_indexes(
    spark, world, conditions
):
    assets, points = world
    first_assets = assets[:200]
    second_assets = [(1000 - index, *coords) for index, *coords in assets[80:]]
    asset_dfs = make_df(spark, first_assets, ASSET_SCHEMA), make_df(
        spark, second_assets, ASSET_SCHEMA
    )
    matched_df = join_nearest_in_both(
        make_df(spark, [*points, (-1, None, None)], POINT_SCHEMA), *asset_dfs, 100
    )
    expected = [(-1, None, None, None)]
    for point_id, *coords in points:
        first_match, second_match = (
            [*brute_force_neighbors(candidates, *coords, 100), (None, None)][0]
            for candidates in (first_assets, second_assets)
        )
        expected.append((point_id, first_match[0], *second_match))
    assert_same_rows(matched_df.drop("latitude", "longitude").collect(), expected)


def test_nearest_in_both_preserves_coordinates_exactly(spark):
    rng = random.Random(4)
    edge_cases = [
        0.0,
        5e-324,
        5e-8,
        math.nextafter(5e-8, 1),
        1.5e-7,
        0.0065535,
        0.0065536,
        math.nextafter(90, 0),
        90.0,
    ]
    values = edge_cases + [
        round(rng.uniform(0, 90), digits) for digits in range(18) for _ in range(50)
    ]
    points = [
        (n, sign * value, -2 * sign * value)
        for n, value in enumerate(values)
        for sign in (1, -1)
    ]
    empty_assets_df = make_df(spark, [], ASSET_SCHEMA)
    result_df = join_nearest_in_both(
        make_df(spark, points, POINT_SCHEMA), empty_assets_df, empty_assets_df, 100
    )
    assert sorted(
        result_df.select("point_id", "latitude", "longitude").collect()
    ) == sorted(points)


def test_partitions_scale_with_assets_and_balance_stationary_sensor_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(tiles, "SPOTS_PER_TASK", 2)
    assets_df = make_df(spark, [(n, float(n), 20.0) for n in range(12)], ASSET_SCHEMA)
    stationary_df = spark.range(0, 6000, numPartitions=6).selectExpr(
        "3D AS latitude", "20D AS longitude"
    )
    matched_df = join_nearest_in_both(
        stationary_df, assets_df, assets_df, 100
    ).selectExpr("spark_partition_id()", "asset_index")
    assert Counter(matched_df.collect()) == {
        (partition_id, 3): 1000 for partition_id in range(6)
    }


def test_nearest_at_any_distance(spark, world, conditions):
    assets, points = world
    matched_df = join_nearest_unbounded(
        make_df(spark, points, POINT_SCHEMA), make_df(spark, assets, ASSET_SCHEMA)
    )
    expected = [
        (point_id, *brute_force_neighbors(assets, *coords)[0])
        for point_id, *coords in points
    ]
    assert_same_rows(
        matched_df.select("point_id", "asset_index", "distance_ft").collect(), expected
    )


def test_pairs_and_counts_in_range(spark, world, conditions):
    assets, points = world
    input_dfs = make_df(spark, assets, ASSET_SCHEMA), make_df(
        spark, points, POINT_SCHEMA
    )
    expected = [
        (index, point_id, distance)
        for point_id, *coords in points
        for index, distance in brute_force_neighbors(assets, *coords, 100)
    ]
    pairs_df = find_points_in_range(*input_dfs, 100, bundle=False)
    assert_same_rows(
        pairs_df.select("asset_index", "point_id", "distance_ft").collect(), expected
    )
    assert dict(count_in_range(*input_dfs, 100).collect()) == Counter(
        index for index, *_ in expected
    )


@pytest.mark.parametrize(
    ("link_ft", "conditions"),
    [(3, "crowded"), (120, "crowded"), (120, "roomy")],
    indirect=["conditions"],
)
def test_clusters_include_transitively_linked_assets(spark, world, conditions, link_ft):
    assets, _ = world
    labels = {index: index for index, *_ in assets}
    for index, *coords in assets:
        neighbor_labels = {
            labels[neighbor]
            for neighbor, _ in brute_force_neighbors(assets, *coords, link_ft)
        }
        labels = {
            node: labels[index] if old_label in neighbor_labels else old_label
            for node, old_label in labels.items()
        }
    clustered_df = cluster_assets(make_df(spark, assets, ASSET_SCHEMA), link_ft)
    assert collect_groups(
        clustered_df.select("asset_index", "cluster").collect()
    ) == collect_groups(labels.items())


def test_dense_area_is_counted_without_materializing_all_pairs(spark):
    rng = random.Random(5)
    assets_df = make_df(
        spark,
        [(n, *random_point_near(rng, 30, 30, 10)) for n in range(3000)],
        ASSET_SCHEMA,
    )
    row_count, pair_count = (
        find_points_in_range(assets_df, to_points(assets_df), 100)
        .selectExpr("count(1)", "sum(weight)")
        .first()
    )
    assert pair_count == 3000**2
    assert row_count <= 3000 * 16


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_SLICE", 1)
    rng = random.Random(9)
    nodes = rng.sample(range(100_000), 30_000)
    chain = nodes[:20_000]
    star = nodes[20_000:-2]
    pair = nodes[-2:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(star[0], leaf) for leaf in star],
        pair,
    ]
    edges_df = make_df(
        spark,
        [(a, b, rng.randrange(10**6)) for a, b in edges],
        "a bigint, b bigint, place bigint",
    )
    assert collect_groups(connected_components(edges_df).collect()) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_tolerance_is_inclusive_and_ties_resolve_to_lowest_index(spark):
    offset = 2.0**-13
    assets_df = make_df(
        spark,
        [(4, 30.0, 10 + offset), (2, 30.0, 10 - offset), (3, 30.0, 10 - offset)],
        ASSET_SCHEMA,
    )
    midpoint_df = make_df(spark, [(0, 30.0, 10.0)], POINT_SCHEMA)
    index, distance = (
        join_nearest_within(midpoint_df, assets_df, 100)
        .select("asset_index", "matched_distance_ft")
        .first()
    )
    assert index == 2
    assert join_nearest_within(midpoint_df, assets_df, distance).count() == 1
    assert (
        join_nearest_within(midpoint_df, assets_df, math.nextafter(distance, 0)).count()
        == 0
    )


def test_joins_without_assets_are_empty(spark):
    empty_assets_df = make_df(spark, [], ASSET_SCHEMA)
    points_df = make_df(spark, [(0, 1.0, 1.0)], POINT_SCHEMA)
    assert join_nearest_within(points_df, empty_assets_df, 100).count() == 0
    assert count_in_range(empty_assets_df, points_df, 100).count() == 0
    assert cluster_assets(empty_assets_df, 100).count() == 0
