"""Exact k-nearest-neighbor search in two or three dimensions, in roughly linear time.

Space is partitioned into *tiles* with similar point counts. Within its own tile, each point gets a
search radius (`reach`) guaranteed to contain k neighbors. The few points whose radius crosses a
tile boundary send requests to the overlapped tiles, which return their nearest points as *halo*
points. Each tile then searches its local and halo points. Only points are shuffled, never pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from blocklens.functions.sql import to_named_columns
from blocklens.operators.joins import join_lookup
from blocklens.operators.kdtree import KdTree, places
from blocklens.operators.staging import union_all
from blocklens.sources.scratch import materialize

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_TILE = 60_000
# Tile boundaries come from a sample, which affects only tile balance, not the results.
SAMPLE_PER_TILE = 64
MAX_SAMPLE_SIZE = 1_000_000
# Co-located points cannot be split across tiles, so groups above this size are handled separately.
DENSE_GROUP_SIZE = 64


def nearest_neighbors(
    points: DataFrame, k: int, axes: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Add a `neighbors` column with the `k` nearest other points in the same layer (all, if fewer).

    `points` must have non-null `layer`, `id` and `axes` columns, and is scanned several times.
    `layer` should have low cardinality, such as years or folds, and coordinates must be finite
    doubles. Each neighbor is a struct of `distance`, `id` and the axes, sorted by distance with
    ties broken by id.
    """
    location_keys = ["layer", *axes]
    location_counts_df = points.groupBy(*location_keys).agg(
        *to_named_columns(crowd="count(*)")
    )
    dense_groups_df = materialize(
        location_counts_df.filter(f"crowd > {max(DENSE_GROUP_SIZE, k)}")
    )
    if dense_groups_df.isEmpty():
        return _search_tiles(points, k, axes)

    # Only a dense group's first k + 1 points can be neighbors of any point, inside or outside it.
    flagged_df = join_lookup(
        points, dense_groups_df, location_keys, spread_by=["id"], how="left"
    )
    dense_points_df = flagged_df.filter("crowd IS NOT NULL")
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(location_keys)} ORDER BY id)"
    )
    candidates_df = dense_points_df.select(
        "*", *to_named_columns(place=row_number_expr)
    ).filter(f"place <= {k + 1}")
    candidates_df = materialize(candidates_df.drop("place"))
    tile_results_df = _search_tiles(
        union_all([flagged_df.filter("crowd IS NULL"), candidates_df]), k, axes
    )

    candidate_list_expr = (
        f"sort_array(collect_list(struct(0D AS distance, id, {', '.join(axes)})))"
    )
    candidate_lists_df = materialize(
        candidates_df.groupBy(*location_keys).agg(
            *to_named_columns(nearest=candidate_list_expr)
        )
    )
    neighbor_cols = to_named_columns(
        neighbors=f"slice(filter(nearest, other -> other.id != id), 1, {k})"
    )
    dense_results_df = join_lookup(
        dense_points_df, candidate_lists_df, location_keys, spread_by=["id"]
    ).select(*points.columns, *neighbor_cols)
    return union_all(
        [
            tile_results_df.filter("crowd IS NULL").select(dense_results_df.columns),
            dense_results_df,
        ]
    )


def _search_tiles(points: DataFrame, k: int, axes: Sequence[str]) -> DataFrame:
    tile_tree = _build_tile_tree(points, axes)

    @F.arrow_udf("long")
    def assign_tile(*coordinates: pa.Array) -> pa.Array:
        return pa.array(tile_tree.leaf_of(np.column_stack(coordinates)))

    def build_requests(tile: pa.Table) -> pa.Table:
        return _build_cross_tile_requests(tile, tile_tree, k, axes)

    def get_halo(tile: pa.Table) -> pa.Table:
        return _get_halo_points(tile, k, axes)

    def find_neighbors(tile: pa.Table) -> pa.Table:
        return _with_neighbors(tile, k, axes)

    tile_keys = ("layer", "tile")
    tiled_df = points.withColumn("tile", assign_tile(*axes))
    coordinates_df = tiled_df.select(*tile_keys, *axes)
    points_with_id_df = tiled_df.select(*tile_keys, "id", *axes)
    request_schema = (
        StructType(list(coordinates_df.schema))
        .add("home", "long")
        .add("reach", "double")
    )
    requests_df = coordinates_df.groupBy(*tile_keys).applyInArrow(
        build_requests, request_schema
    )
    grouped_by_tile = union_all([points_with_id_df, requests_df]).groupBy(*tile_keys)
    halo_df = grouped_by_tile.applyInArrow(
        get_halo, points_with_id_df.schema
    ).withColumn("lent", F.lit(True))

    neighbor_schema = StructType().add("distance", "double")
    for name in ("id", *axes):
        neighbor_schema.add(name, points.schema[name].dataType)
    result_schema = StructType(list(points.schema)).add(
        "neighbors", ArrayType(neighbor_schema)
    )
    return (
        union_all([tiled_df, halo_df])
        .groupBy(*tile_keys)
        .applyInArrow(find_neighbors, result_schema)
    )


def _build_tile_tree(points: DataFrame, axes: Sequence[str]) -> KdTree:
    """Build a k-d tree whose leaves define the tiles, shared by all layers."""
    fraction = min(
        SAMPLE_PER_TILE / POINTS_PER_TILE, MAX_SAMPLE_SIZE / max(points.count(), 1), 1.0
    )
    sample = points.select(*axes).sample(fraction, seed=0).toArrow()
    return KdTree(_to_coordinates(sample, axes), SAMPLE_PER_TILE)


def _build_cross_tile_requests(
    tile: pa.Table, tile_tree: KdTree, k: int, axes: Sequence[str]
) -> pa.Table:
    """Return one request per point and other tile within its search radius, keyed by that tile."""
    coordinates = _to_coordinates(tile, axes)
    home_tile = tile["tile"][0].as_py()
    radii = KdTree(coordinates).reach(coordinates, k + 1)
    overlaps = tile_tree.leaves_within(coordinates, radii)
    point_idx, target_tiles = overlaps[:, overlaps[1] != home_tile]
    requests = tile.take(point_idx)
    requests = requests.append_column("home", requests["tile"]).append_column(
        "reach", pa.array(radii[point_idx])
    )
    return _with_target_tile(requests, target_tiles)


def _get_halo_points(tile: pa.Table, k: int, axes: Sequence[str]) -> pa.Table:
    """Return the tile's points nearest to each request, deduplicated per requesting tile."""
    requests = tile.filter(tile["home"].is_valid())
    local_points = tile.filter(tile["home"].is_null()).drop_columns(["home", "reach"])
    if not (len(local_points) and len(requests)):
        return local_points.schema.empty_table()
    request_idx, point_idx, _ = KdTree(_to_coordinates(local_points, axes)).nearest(
        _to_coordinates(requests, axes),
        k + 1,
        _id_ranks(local_points),
        requests["reach"].to_numpy(),
    )
    requesting_tiles, point_idx = np.unique(
        [requests["home"].to_numpy()[request_idx], point_idx], axis=1
    )
    return _with_target_tile(local_points.take(point_idx), requesting_tiles)


def _with_neighbors(tile: pa.Table, k: int, axes: Sequence[str]) -> pa.Table:
    """Return the tile's local points with their nearest neighbors among local and halo points."""
    local_idx = np.flatnonzero(tile["lent"].is_null().to_numpy())
    coordinates = _to_coordinates(tile, axes)
    ranks = _id_ranks(tile)
    query_idx, point_idx, distances = KdTree(coordinates).nearest(
        coordinates[local_idx], k + 1, ranks
    )
    non_self_idx = np.flatnonzero(ranks[point_idx] != ranks[local_idx[query_idx]])
    top_k = non_self_idx[places(query_idx[non_self_idx]) < k]

    neighbor_points = tile.select(["id", *axes]).take(point_idx[top_k])
    fields = [
        pa.array(distances[top_k]),
        *(column.combine_chunks() for column in neighbor_points.columns),
    ]
    neighbors = pa.ListArray.from_arrays(
        pa.array(
            query_idx[top_k].searchsorted(np.arange(len(local_idx) + 1)), pa.int32()
        ),
        pa.StructArray.from_arrays(fields, ["distance", *neighbor_points.column_names]),
    )
    return (
        tile.drop_columns(["tile", "lent"])
        .take(local_idx)
        .append_column("neighbors", neighbors)
    )


def _to_coordinates(table: pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in axes])


def _with_target_tile(table: pa.Table, tiles: np.ndarray) -> pa.Table:
    return table.set_column(
        table.column_names.index("tile"), "tile", pa.array(tiles, pa.int64())
    )


def _id_ranks(table: pa.Table) -> np.ndarray:
    """Return dense ranks of the `id` column, which holds scalars or structs of scalars."""
    ranks = np.zeros(len(table), dtype=np.int64)
    for field in table.select(["id"]).flatten().columns:
        field_ranks = pc.rank(
            field, null_placement="at_start", tiebreaker="dense"
        ).to_numpy()
        _, ranks = np.unique(
            ranks * (len(table) + 1) + field_ranks.astype(np.int64), return_inverse=True
        )
    return ranks.astype(np.min_scalar_type(len(table)))
