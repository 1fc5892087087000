"""K-means clustering of block groups by their three outcome rates.

MLlib first clusters the cell means of a fine grid, weighted by row count. This is cheap and gives
good initial centres, so k-means on the full dataset needs few iterations, often just one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.config import DEFAULT_MODEL, GRAIN, Scoring
from blocklens.functions.sql import to_named_columns
from blocklens.operators.copies import deduplicate_by_key
from blocklens.sources.scratch import materialize

Point = tuple[float, ...]

CENTER_TOLERANCE = 0.002

_CELLS_PER_UNIT = 25
_GRID_PARTITIONS = 4


def outcome_clusters(
    fact_df: DataFrame, k: int, seed: int, scoring: Scoring = DEFAULT_MODEL.scoring
) -> DataFrame:
    """Return each block group's cluster ID and centre, with rates divided by their scoring scale.

    Produces `k` non-empty clusters, or one per distinct point if there are fewer than `k`.
    """
    feature_exprs = {
        c.name: f"coalesce({c.rate}, 0) / {c.scale}" for c in scoring.components
    }
    points_df = materialize(
        deduplicate_by_key(fact_df).select(*GRAIN, *to_named_columns(feature_exprs))
    )
    initial_centers = _fit_initial_centers(points_df, list(feature_exprs), k, seed)
    centers = (
        _refine_centers(points_df, list(feature_exprs), initial_centers, k)
        if initial_centers
        else [(0.0,) * len(feature_exprs)]
    )
    center_exprs = {
        f"center_{col}": f"array({', '.join(f'{value!r}D' for value in values)})[cluster_id]"
        for col, values in zip(feature_exprs, zip(*centers))
    }
    return _assign_clusters(points_df, list(feature_exprs), centers).select(
        *GRAIN, "cluster_id", *to_named_columns(center_exprs)
    )


def _fit_initial_centers(
    points_df: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> list[Point]:
    # asinh widens cells away from the origin, so erroneous outlier rates cannot blow up the grid.
    cell_exprs = {
        f"{col}_cell": f"floor(asinh({col}) * {_CELLS_PER_UNIT})"
        for col in feature_cols
    }
    cell_mean = F.array(*map(F.avg, feature_cols)).alias("features")
    cells_df = materialize(
        points_df.groupBy(*to_named_columns(cell_exprs)).agg(
            cell_mean, *to_named_columns(weight="count(*)")
        )
    )
    first_cells = cells_df.take(k + 1)
    if len(first_cells) <= k:
        return [tuple(row.features) for row in first_cells]
    # Initial centres are sampled per partition, so repartition and sort for a deterministic fit.
    partitioned_df = cells_df.repartition(
        _GRID_PARTITIONS, *cell_exprs
    ).sortWithinPartitions(*cell_exprs)
    kmeans = KMeans(
        k=k, weightCol="weight", tol=CENTER_TOLERANCE / 2, maxIter=100, seed=seed
    )
    model = kmeans.fit(
        partitioned_df.withColumn("features", array_to_vector(F.col("features")))
    )
    return [tuple(center.tolist()) for center in model.clusterCenters()]


def _refine_centers(
    points_df: DataFrame, feature_cols: Sequence[str], centers: list[Point], k: int
) -> list[Point]:
    """Run k-means iterations until no cluster is empty and the centres converge.

    An empty cluster is reseeded from an extreme point of the widest cluster. Every iteration
    reduces the sum of squared distances, so the loop terminates.
    """
    agg_exprs = {
        agg_func: f"array({', '.join(f'{agg_func}({col})' for col in feature_cols)})"
        for agg_func in ("avg", "min", "max")
    }
    while True:
        centers = sorted(centers, key=sum)
        assigned_df = _assign_clusters(points_df, feature_cols, centers)
        clusters = (
            assigned_df.groupBy("cluster_id")
            .agg(*to_named_columns(agg_exprs))
            .collect()
        )
        means = {cluster.cluster_id: tuple(cluster.avg) for cluster in clusters}
        widest = max(
            sorted(clusters), key=lambda cluster: math.dist(cluster.min, cluster.max)
        )
        if len(clusters) < k and widest.min != widest.max:
            members_df = assigned_df.filter(f"cluster_id = {widest.cluster_id}")
            (extreme_point,) = members_df.agg(F.min(F.struct(*feature_cols))).first()
            centers = [*means.values(), tuple(extreme_point)]
        elif any(
            math.dist(centers[i], mean) > CENTER_TOLERANCE for i, mean in means.items()
        ):
            centers = list(means.values())
        else:
            return [centers[i] for i in sorted(means)]


def _assign_clusters(
    points_df: DataFrame, feature_cols: Sequence[str], centers: Sequence[Point]
) -> DataFrame:
    """Add `cluster_id`, the index of the nearest centre."""
    distance_exprs = (
        " + ".join(
            f"pow({col} - ({value!r}D), 2)" for col, value in zip(feature_cols, center)
        )
        for center in centers
    )
    distances_df = points_df.select(
        "*", *to_named_columns(distances=f"array({', '.join(distance_exprs)})")
    )
    nearest_expr = "int(array_position(distances, array_min(distances))) - 1"
    return distances_df.select(
        *points_df.columns, *to_named_columns(cluster_id=nearest_expr)
    )
