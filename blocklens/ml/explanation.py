"""Exact Shapley values for the random forest's two features.

A feature excluded from a coalition is marginalised over its values in all explained rows. The
forest is piecewise constant between split thresholds, so this only needs the prediction and row
count for each cell of the threshold grid. The grid size depends on the forest, not the data volume.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from blocklens.config import GRAIN
from blocklens.functions.sql import explode_records, literal, to_named_columns
from blocklens.ml.features import FEATURES
from blocklens.ml.forest import Forest, predict
from blocklens.operators.joins import join_lookup

_GRID_CELL_COLUMNS = ("cell_row", "cell_column")


def explain(forest: Forest, examples_df: DataFrame) -> DataFrame:
    """Return one row per example and feature, with its `contribution` and global feature rank.

    An example's contributions sum to its probability minus `base_probability`. Features are
    ranked by their `mean_abs_contribution` over all examples.
    """
    thresholds = _get_split_thresholds(forest)
    bucketized_df = _bucketize_features(examples_df, thresholds)
    probabilities = _grid_probabilities(examples_df.sparkSession, forest, thresholds)
    counts = _dataframe_to_grid(
        bucketized_df.groupBy(*_GRID_CELL_COLUMNS).count(), "count", probabilities.shape
    )
    cell_weights = counts / max(counts.sum(), 1)

    base_value, contributions = _shapley_values(probabilities, cell_weights)
    importances = [
        float((np.abs(values) * cell_weights).sum()) for values in contributions
    ]
    cells_df = _grids_to_dataframe(
        examples_df.sparkSession,
        high_risk_probability=probabilities,
        **{f"from_{name}": values for name, values in zip(FEATURES, contributions)},
    )
    feature_records = explode_records(
        {
            "feature": literal(name),
            "feature_value": name,
            "contribution": f"from_{name}",
            "mean_abs_contribution": f"{importance!r}D",
            "feature_rank": 1 + sum(other > importance for other in importances),
        }
        for name, importance in zip(FEATURES, importances)
    )
    return join_lookup(
        bucketized_df, cells_df, _GRID_CELL_COLUMNS, spread_by=GRAIN
    ).select(
        *GRAIN,
        "risk_label",
        "high_risk_probability",
        *to_named_columns(base_probability=f"{base_value!r}D"),
        feature_records,
    )


def _shapley_values(
    probabilities: np.ndarray, cell_weights: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the base value (empty coalition) and each feature's Shapley value per grid cell."""
    first_marginal = cell_weights.sum(axis=1)
    second_marginal = cell_weights.sum(axis=0)
    mean_given_first = (probabilities @ second_marginal)[:, np.newaxis]
    mean_given_second = (first_marginal @ probabilities)[np.newaxis, :]
    base_value = float(first_marginal @ probabilities @ second_marginal)
    return base_value, [
        ((mean_given_first - base_value) + (probabilities - mean_given_second)) / 2,
        ((mean_given_second - base_value) + (probabilities - mean_given_first)) / 2,
    ]


def _get_split_thresholds(forest: Forest) -> list[np.ndarray]:
    """Return each feature's sorted split thresholds. An unused feature gets a dummy threshold."""
    splits = re.findall(r"If \(feature (\d+) <= (\S+)\)", forest.toDebugString)
    return [
        np.unique(
            [float(value) for feature, value in splits if int(feature) == index]
            or [0.0]
        )
        for index in range(len(FEATURES))
    ]


def _bucketize_features(
    examples_df: DataFrame, thresholds: list[np.ndarray]
) -> DataFrame:
    # Trees split on `<=` but buckets include their lower bound, so shift each threshold up one ULP.
    bucket_edges = [
        [-np.inf, *np.nextafter(values, np.inf).tolist(), np.inf]
        for values in thresholds
    ]
    bucketizer = Bucketizer(
        splitsArray=bucket_edges,
        inputCols=list(FEATURES),
        outputCols=list(_GRID_CELL_COLUMNS),
    )
    cell_cols = to_named_columns({col: f"bigint({col})" for col in _GRID_CELL_COLUMNS})
    return bucketizer.transform(examples_df).select(*examples_df.columns, *cell_cols)


def _grid_probabilities(
    spark: SparkSession, forest: Forest, thresholds: list[np.ndarray]
) -> np.ndarray:
    representative_values = [
        np.append(values, np.nextafter(values[-1], np.inf)) for values in thresholds
    ]
    points = np.meshgrid(*representative_values, indexing="ij")
    predictions_df = predict(
        forest, _grids_to_dataframe(spark, **dict(zip(FEATURES, points)))
    )
    return _dataframe_to_grid(predictions_df, "high_risk_probability", points[0].shape)


def _grids_to_dataframe(spark: SparkSession, **grids: np.ndarray) -> DataFrame:
    indices = np.indices(next(iter(grids.values())).shape)
    columns = dict(zip(_GRID_CELL_COLUMNS, indices)) | grids
    return spark.createDataFrame(
        pa.table({name: grid.ravel() for name, grid in columns.items()})
    )


def _dataframe_to_grid(
    cells_df: DataFrame, value_col: str, shape: tuple[int, ...]
) -> np.ndarray:
    grid = np.zeros(shape)
    for *index, value in cells_df.select(*_GRID_CELL_COLUMNS, value_col).collect():
        grid[tuple(index)] = value
    return grid
