"""Single-linkage clustering of points by a distance limit, without a point-level self-join.

Space is divided into cubic grid cells whose diagonal is the limit, so all points in a cell are
connected (the grid method of Gan and Tao, "DBSCAN Revisited", SIGMOD 2015). This leaves only the
edges between neighboring cells. Usually their extreme points confirm an edge or their bounding
boxes rule it out. Unresolved cells are recursively subdivided into boxes until one of the two
tests is conclusive. The result is exact, and each cell is a single row regardless of density.
"""

from __future__ import annotations

import math
from itertools import count, product

from pyspark.sql import DataFrame

from blocklens.errors import JobError
from blocklens.functions.geography import EARTH_RADIUS_KM, to_cartesian
from blocklens.functions.sql import Sql, to_named_columns
from blocklens.operators.components import connected_components
from blocklens.operators.joins import join_lookup
from blocklens.operators.staging import union_all
from blocklens.sources.scratch import materialize

_AXES = ("x", "y", "z")
# Lengths are in cell widths. The limit slightly exceeds the diagonal to allow for rounding error.
_DISTANCE_LIMIT_IN_CELLS = math.sqrt(3) * (1 + 1e-9)
_NEIGHBOR_CELL_RADIUS = 2
_CELLS_PER_AXIS = 2**17
_SPLITS_PER_STEP = 4
# Boxes at this depth are narrower than the rounding error of a coordinate.
_MAX_DEPTH = 22


def cluster_by_distance(points_df: DataFrame, layer: str, limit_km: float) -> DataFrame:
    """Add a `cluster` ID to the input rows, which need a valid `latitude` and `longitude`.

    Rows share a cluster when a path of great-circle steps of at most `limit_km` connects them.
    `layer` names a column with values from 0 to 4095, such as a year; clusters never span layers.
    """
    gridded_df = materialize(_assign_grid_cells(points_df, layer, limit_km))
    components_df = _find_cell_components(gridded_df).withColumnRenamed("node", "cube")
    labelled_df = join_lookup(
        gridded_df, components_df, ["cube"], spread_by=points_df.columns, how="left"
    )
    return labelled_df.select(
        *points_df.columns, *to_named_columns(cluster="nvl(component, cube)")
    )


def _assign_grid_cells(points_df: DataFrame, layer: str, limit_km: float) -> DataFrame:
    """Add Cartesian coordinates in cell widths and `cube`, an ID encoding the layer and cell."""
    if not 0.2 <= limit_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(
            f"The limit must be from 0.2 km to half the globe, but is {limit_km} km"
        )
    chord_per_radius = 2 * math.sin(limit_km / EARTH_RADIUS_KM / 2)
    cell_id = f"bigint({layer})"
    for axis in _AXES:
        cell_id = f"({cell_id} * {_CELLS_PER_AXIS} + floor({axis}))"
    cartesian_df = points_df.select(
        "*",
        *to_named_columns(
            to_cartesian(radius=_DISTANCE_LIMIT_IN_CELLS / chord_per_radius)
        ),
    )
    return cartesian_df.select("*", *to_named_columns(cube=cell_id))


def _find_cell_components(gridded_df: DataFrame) -> DataFrame:
    """Return `(node, component)` for each grid cell that is connected to another."""
    edges_df, unresolved_df = _classify_box_pairs(
        _find_neighbor_cell_pairs(_build_boxes(gridded_df, depth=0))
    )
    components_df = connected_components(edges_df)
    unresolved_df = _filter_unconnected_pairs(unresolved_df, components_df)

    refined_edge_dfs = []
    for depth in count(1):
        unresolved_df = materialize(unresolved_df)
        if unresolved_df.isEmpty():
            break
        if depth > _MAX_DEPTH:
            raise JobError(
                "Some distances cannot be told from the limit; change it slightly"
            )
        cells_df = unresolved_df.selectExpr("explode(array(a, b)) AS cube").distinct()
        boxes_df = _build_boxes(
            join_lookup(gridded_df, cells_df, ["cube"], spread_by=_AXES), depth
        )
        new_edges_df, unresolved_df = _classify_box_pairs(
            _expand_to_child_pairs(unresolved_df, boxes_df)
        )
        refined_edge_dfs.append(new_edges_df)
    if not refined_edge_dfs or union_all(refined_edge_dfs).isEmpty():
        return components_df
    return _merge_components(components_df, union_all(refined_edge_dfs))


def _filter_unconnected_pairs(
    pairs_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Keep cell pairs in different components, adding `component_a` and `component_b`."""
    for side in ("a", "b"):
        component_cols = to_named_columns(
            {f"component_{side}": f"nvl(component, {side})"}
        )
        labelled_df = pairs_df.join(components_df.toDF(side, "component"), side, "left")
        pairs_df = labelled_df.select(*pairs_df.columns, *component_cols)
    return pairs_df.filter("component_a != component_b")


def _merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Merge components joined by new edges, using the smaller component-level graph."""
    component_edges_df = (
        _filter_unconnected_pairs(edges_df, components_df)
        .select("component_a", "component_b")
        .toDF("a", "b")
    )
    merged_df = connected_components(materialize(component_edges_df))
    mapping_df = merged_df.toDF("component", "merged")
    remapped_df = join_lookup(
        components_df, mapping_df, ["component"], spread_by=["node"], how="left"
    )
    new_nodes_df = merged_df.join(components_df, "node", "left_anti")
    return materialize(
        new_nodes_df.union(remapped_df.selectExpr("node", "nvl(merged, component)"))
    )


def _build_boxes(gridded_df: DataFrame, depth: int) -> DataFrame:
    """Return the non-empty boxes at `depth`, each with its `parent` box and a `shape` struct.

    `shape` holds the bounding box, the extreme points and the point count.
    """

    def box_index(level: int) -> Sql:
        return f"array({', '.join(f'floor({axis} * {_SPLITS_PER_STEP**level}D)' for axis in _AXES)})"

    agg_axis_pairs = list(product(("min", "max"), _AXES))
    bounds = ", ".join(f"{agg}({axis}) AS {agg}_{axis}" for agg, axis in agg_axis_pairs)
    extreme_points = ", ".join(
        f"{agg}_by(struct(x, y, z), {axis})" for agg, axis in agg_axis_pairs
    )
    shape = f"struct({bounds}, array_distinct(array({extreme_points})) AS outermost, count(*) AS size)"
    group_keys = to_named_columns(
        parent=box_index(max(depth - 1, 0)), box=box_index(depth)
    )
    return materialize(
        gridded_df.groupBy("cube", *group_keys).agg(*to_named_columns(shape=shape))
    )


def _alias_join_side(boxes_df: DataFrame, side: str) -> DataFrame:
    aliases = {f"{column}_{side}": column for column in ("parent", "box", "shape")}
    return boxes_df.select(*to_named_columns({side: "cube", **aliases})).hint("merge")


def _find_neighbor_cell_pairs(cells_df: DataFrame) -> DataFrame:
    """Return each unordered pair of non-empty cells that are close enough to share an edge."""
    deltas = product(
        range(-_NEIGHBOR_CELL_RADIUS, _NEIGHBOR_CELL_RADIUS + 1), repeat=len(_AXES)
    )
    offsets = (
        (dx * _CELLS_PER_AXIS + dy) * _CELLS_PER_AXIS + dz for dx, dy, dz in deltas
    )
    forward_neighbors = ", ".join(
        f"cube + {offset}L" for offset in offsets if offset > 0
    )
    return (
        cells_df.selectExpr("cube AS a", f"explode(array({forward_neighbors})) AS b")
        .join(_alias_join_side(cells_df, "b"), "b")
        .join(_alias_join_side(cells_df, "a"), "a")
    )


def _expand_to_child_pairs(unresolved_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Expand each unresolved box pair into all pairs of its child boxes."""
    return (
        unresolved_df.selectExpr("a", "b", "box_a AS parent_a", "box_b AS parent_b")
        .join(_alias_join_side(boxes_df, "a"), ["a", "parent_a"])
        .join(_alias_join_side(boxes_df, "b"), ["b", "parent_b"])
    )


def _classify_box_pairs(pairs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the confirmed cell edges `(a, b)` and the box pairs that remain unresolved."""

    def within_limit(differences: list[Sql]) -> Sql:
        return f"{' + '.join(f'pow({d}, 2)' for d in differences)} <= {_DISTANCE_LIMIT_IN_CELLS**2!r}D"

    box_gaps = [
        f"greatest(0D, shape_a.min_{axis} - shape_b.max_{axis}, shape_b.min_{axis} - shape_a.max_{axis})"
        for axis in _AXES
    ]
    points_within_limit = within_limit([f"p.{axis} - q.{axis}" for axis in _AXES])
    is_linked = f"exists(shape_a.outermost, p -> exists(shape_b.outermost, q -> {points_within_limit}))"
    has_unchecked_points = " OR ".join(
        f"shape_{side}.size > size(shape_{side}.outermost)" for side in ("a", "b")
    )
    candidates_df = materialize(
        pairs_df.filter(within_limit(box_gaps))
        .select(
            "a",
            "b",
            "box_a",
            "box_b",
            *to_named_columns(linked=is_linked, has_untried=has_unchecked_points),
        )
        .filter("linked OR has_untried")
    )
    edges_df = candidates_df.filter("linked").select("a", "b")
    unconfirmed_df = candidates_df.filter("NOT linked").select(
        "a", "b", "box_a", "box_b"
    )
    return edges_df, unconfirmed_df.join(edges_df, ["a", "b"], "left_anti")
