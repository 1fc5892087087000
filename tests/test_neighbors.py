"""Tests for nearest neighbor search: shuffles and correctness across tile boundaries."""

from functools import reduce

import numpy as np
import pytest

from blocklens.operators import neighbors
from tests.support import executed_plan, make_df

AXES = ("x", "y", "z")


def test_search_shuffles_points_without_pairwise_join(spark):
    coord_exprs = (f"rand({seed}) AS {axis}" for seed, axis in enumerate(AXES))
    points = spark.range(500).selectExpr("0 AS layer", "id", *coord_exprs)
    plan = executed_plan(neighbors.nearest_neighbors(points, 8, AXES))
    assert "Join" not in plan and "Generate" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("k", [1, 8])
def test_neighbors_are_exact_across_many_small_tiles(spark, monkeypatch, k):
    monkeypatch.setattr(neighbors, "POINTS_PER_TILE", 40)
    monkeypatch.setattr(neighbors, "SAMPLE_PER_TILE", 4)
    rng = np.random.default_rng(1)
    tied = rng.integers(0, 6, (400, 3))
    duplicates = np.full((100, 3), 2.5)
    dense = rng.normal(3, 1e-9, (100, 3))
    sparse = rng.normal(0, 1e4, (30, 3))
    layers = [
        np.vstack([tied, duplicates, dense, sparse]),
        6 * rng.random((12, 3)),
        np.zeros((1, 3)),
    ]
    rows = [
        (layer, n, *point)
        for layer, coords in enumerate(layers)
        for n, point in enumerate(coords)
    ]
    points = make_df(spark, "layer int, n int, x double, y double, z double", rows)
    points = points.selectExpr("*", "struct(lpad(n DIV 2, 4, '0') AS key, n) AS id")

    actual = neighbors.nearest_neighbors(points, k, AXES).collect()
    assert sorted(row[:5] for row in actual) == rows
    for row in actual:
        distances = reduce(np.hypot, (layers[row.layer] - row[2:5]).T)
        nearest = [n for n in distances.argsort(kind="stable") if n != row.n][:k]
        assert [neighbor.id.n for neighbor in row.neighbors] == nearest
        assert [neighbor.distance for neighbor in row.neighbors] == distances[
            nearest
        ].tolist()
