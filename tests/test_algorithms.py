"""Test the distributed operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from blocklens.functions.draws import seeded_random
from blocklens.functions.sql import to_named_columns
from blocklens.operators import joins
from blocklens.operators.components import connected_components
from blocklens.operators.dealing import assign_random_splits
from blocklens.operators.neighbors import nearest_neighbors
from blocklens.operators.proximity import cluster_by_distance
from blocklens.operators.running_totals import running_totals
from tests.support import make_df, collect_tuples

KM_PER_DEGREE = 6371 * math.pi / 180


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    skewed_df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 1, id % 50), 7) AS code"
    )
    lookup_df = make_df(
        spark, "code long, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    joined_df = joins.salted_join(
        skewed_df, lookup_df, ["code"], spread_by=["id"], how=how
    )
    assert collect_tuples(joined_df) == collect_tuples(
        skewed_df.join(lookup_df, "code", how)
    )
    key_partitions = collect_tuples(
        joined_df.selectExpr("code", "spark_partition_id()")
    )
    assert len({partition_id for code, partition_id in key_partitions if code == 1}) > 4


def test_running_totals_accumulate_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(1)
    amounts = {
        group: [rng.randint(0, 9) for _ in range(n)]
        for group, n in [("a", 900), ("b", 1)]
    }
    expected = [
        (group, position, amount, running_total - amount, sum(values))
        for group, values in amounts.items()
        for position, (amount, running_total) in enumerate(
            zip(values, accumulate(values))
        )
    ]
    shuffled = [row[:3] for row in rng.sample(expected, len(expected))]
    input_df = make_df(spark, "name string, place int, amount long", shuffled)
    assert (
        collect_tuples(running_totals(input_df, ["name"], "place", "amount"))
        == expected
    )


def test_random_splits_have_exact_sizes_regardless_of_partitioning(spark):
    input_df = spark.range(300_003).selectExpr(
        "id", "if(id < 3, 'few', 'many') AS kind"
    )

    def build_split_expr(df):
        return assign_random_splits(
            df,
            "kind",
            seeded_random(1, "test", "id"),
            lambda _, n: [0, n // 3, n // 3 + 1, n],
        )

    assert build_split_expr(input_df) == build_split_expr(input_df.repartition(3))
    sizes_df = input_df.groupBy(
        "kind", *to_named_columns(part=build_split_expr(input_df))
    ).count()
    assert collect_tuples(sizes_df) == [
        *(("few", split, 1) for split in (1, 2, 3)),
        ("many", 1, 100_000),
        ("many", 2, 1),
        ("many", 3, 199_999),
    ]


def test_connected_components_of_long_chains_stars_and_random_edges(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    nodes = rng.sample(range(-(10**12), 10**12), 1500)
    edges = list(zip(nodes[:400], nodes[1:401]))
    edges += [(nodes[500], leaf) for leaf in nodes[501:800]]
    edges += [(rng.choice(nodes[800:]), rng.choice(nodes[800:])) for _ in range(400)]
    edges += [(nodes[450], nodes[450]), edges[0]]
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    connected_nodes = {node for edge in edges for node in edge}
    assert collect_tuples(components_df) == sorted(
        reference_components(connected_nodes, edges).items()
    )


def scattered_places(rng):
    corners = [(40, -100), (-0.5, -0.5), (20, 179.5), (89, -170), (-90, 30)]
    coordinates = [
        (
            lat + rng.random(),
            (lon + rng.random() * (300 if abs(lat) > 80 else 1) + 180) % 360 - 180,
        )
        for lat, lon in corners
        for _ in range(220)
    ]
    return [*coordinates, *coordinates[:20], (90, 0), (90, 120), (0, 180), (0, -180)]


def facing_lines(rng):
    """Generate pairs of dense diagonal lines just within and just beyond the distance threshold."""
    coordinates = []
    for start_lon, distance_km in [(0.0, 9.9999), (1.0, 10.0001), (2.0, 10.02)]:
        shift = distance_km / KM_PER_DEGREE / math.sqrt(2)
        for _ in range(200):
            offset_a = rng.random() / 10
            offset_b = rng.random() / 10
            coordinates += [
                (offset_a, start_lon + offset_a),
                (offset_b - shift, start_lon + offset_b + shift),
            ]
    return coordinates


@pytest.mark.parametrize("make_places", [scattered_places, facing_lines])
def test_distance_clusters_match_brute_force(spark, make_places):
    rng = random.Random(3)
    points = [
        (n, rng.choice([2019, 2020]), *lat_lon)
        for n, lat_lon in enumerate(make_places(rng))
    ]
    _, year, lat, lon = np.array(points).T
    lat, lon = np.radians(lat), np.radians(lon)
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    adjacency = (haversine <= math.sin(10 / 6371 / 2) ** 2) & (year[:, None] == year)
    expected = reference_components(range(len(points)), np.argwhere(adjacency).tolist())

    points_df = make_df(
        spark, "id int, year int, latitude double, longitude double", points
    )
    actual = collect_tuples(
        cluster_by_distance(points_df, "year", 10).select("id", "cluster")
    )
    min_id_by_cluster = {cluster: point_id for point_id, cluster in reversed(actual)}
    assert [
        (point_id, min_id_by_cluster[cluster]) for point_id, cluster in actual
    ] == list(expected.items())


def test_clusters_dense_points_without_pairwise_comparison(spark):
    points_df = spark.range(300_000).selectExpr(
        "id",
        "1 AS year",
        "40 + rand(1) / 9 AS latitude",
        "rand(2) / 9 + id % 2 AS longitude",
    )
    sizes_df = (
        cluster_by_distance(points_df, "year", 10)
        .groupBy("cluster")
        .count()
        .select("count")
    )
    assert collect_tuples(sizes_df) == [(150_000,), (150_000,)]


@pytest.mark.parametrize("distributed", [False, True])
def test_nearest_neighbors_match_brute_force(spark, request, distributed):
    if distributed:
        request.getfixturevalue("as_on_a_cluster")
    rng = random.Random(4)
    scattered = [(rng.gauss(10, 0.5), rng.random()) for _ in range(400)]
    near_duplicates = [
        (10 + rng.random() * 1e-9, 0.5 + rng.random() * 1e-9) for _ in range(50)
    ]
    collinear = [(rng.uniform(-3, 3), 0.0) for _ in range(50)]
    layers = [
        [
            *scattered,
            *near_duplicates,
            *collinear,
            *[scattered[0]] * 200,
            *scattered[:9],
            (-40.0, 1e12),
        ],
        [(0.0, 0.0), (1.0, 1.0), (3.0, -2.0)],
        [(5.0, 5.0)] * 2,
        [(7.0, 7.0)],
    ]
    points = [
        (layer, n, *xy)
        for layer, coordinates in enumerate(layers)
        for n, xy in enumerate(coordinates)
    ]
    neighbors_df = nearest_neighbors(
        make_df(spark, "layer int, id int, x double, y double", points), k=5
    )

    rows = neighbors_df.collect()
    assert Counter(row[:4] for row in rows) == Counter(points)
    for row in rows:
        by_distance = sorted(
            (math.dist((row.x, row.y), xy), n) for n, xy in enumerate(layers[row.layer])
        )
        expected_ids = [n for _, n in by_distance if n != row.id][:5]
        assert [neighbor.id for neighbor in row.neighbors] == expected_ids
