"""Random forest classifier that predicts the risk label from the income features.

Training uses every real and synthetic row, without rounding. Rows are hash-partitioned, with the
partition count derived from the row count, and sorted within partitions. This makes the model
independent of the input partitioning and row order.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.config import DEFAULT_SEED, GRAIN, HIGH_RISK, LOW_RISK
from blocklens.functions.sql import explode_records, case_when, to_named_columns
from blocklens.ml.features import FEATURES, LABEL, feature_vector
from blocklens.ml.oversampling import TRAINING_SET_COL, oversample_each_set
from blocklens.operators.staging import union_all
from blocklens.session import in_parallel
from blocklens.sources.scratch import discard, materialize

log = logging.getLogger(__name__)

Forest = RandomForestClassificationModel

NO_FOLD = 0
ROWS_PER_PARTITION = 25_000
# Every partition shuffles statistics for every tree node, regardless of its row count. Past this
# soft limit, partitions grow to MAX_ROWS_PER_PARTITION before more are added.
AMPLE_PARTITIONS = 48
MAX_ROWS_PER_PARTITION = 250_000
# Training caches each row with a bootstrap count per tree. Limit concurrent fits to bound memory.
MAX_ROWS_FITTED_AT_ONCE = 4_000_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. Each leaf must hold at least `min_leaf_share` of the balanced rows."""

    trees: int = 30
    depth: int = 6
    thresholds_per_feature: int = 63
    min_leaf_share: float = 0.005


def fit_forests(
    examples_df: DataFrame,
    held_out_folds: Iterable[int],
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> dict[int, Forest]:
    """Fit one forest per held-out fold, training on the remaining folds after oversampling.

    Include `NO_FOLD` to fit a forest on all folds.
    """
    held_out_folds = list(held_out_folds)
    training_sets_df = examples_df.select(
        "*", explode_records({TRAINING_SET_COL: fold} for fold in held_out_folds)
    )
    training_sets_df = training_sets_df.filter(f"fold != {TRAINING_SET_COL}")
    synthetic_df = _materialize_training_rows(
        oversample_each_set(training_sets_df, seed), TRAINING_SET_COL, [*GRAIN, "gap"]
    )
    real_df = _materialize_training_rows(examples_df, "fold", GRAIN)

    def build_balanced_set(fold: int) -> DataFrame:
        dfs = real_df.filter(f"fold != {fold}"), synthetic_df.filter(
            f"{TRAINING_SET_COL} = {fold}"
        )
        return union_all(dfs)

    def fit_fold(fold: int) -> Forest:
        return _fit(build_balanced_set(fold), row_counts[fold], settings, seed)

    row_counts = in_parallel(
        examples_df.sparkSession,
        lambda fold: build_balanced_set(fold).count(),
        held_out_folds,
    )
    forests = {}
    for batch in _batch_folds(row_counts):
        forests |= in_parallel(examples_df.sparkSession, fit_fold, batch)
    discard(real_df, synthetic_df)
    return forests


def fit_forest(
    examples_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Fit a forest on all of `examples_df` after oversampling the minority class."""
    return fit_forests(
        examples_df.withColumn("fold", F.lit(1)), [NO_FOLD], settings, seed
    )[NO_FOLD]


def _materialize_training_rows(
    df: DataFrame, part: str, key_cols: Sequence[str]
) -> DataFrame:
    """Materialize only the columns needed for training.

    `key_cols` are only used for partitioning, so storing their hash is enough.
    """
    derived_cols = to_named_columns(label=LABEL, placing=f"hash({', '.join(key_cols)})")
    return materialize(df.select(part, *FEATURES, *derived_cols))


def _batch_folds(row_counts: Mapping[int, int]) -> list[list[int]]:
    """Group the folds into batches small enough to fit concurrently."""
    batch_size = max(MAX_ROWS_FITTED_AT_ONCE // max([1, *row_counts.values()]), 1)
    folds = list(row_counts)
    return [
        folds[start : start + batch_size] for start in range(0, len(folds), batch_size)
    ]


def _partition_count(row_count: int) -> int:
    """Derive the partition count from the row count alone, so any cluster fits the same forest."""
    max_partitions, min_partitions = (
        -(-row_count // size) for size in (ROWS_PER_PARTITION, MAX_ROWS_PER_PARTITION)
    )
    return max(min(max_partitions, AMPLE_PARTITIONS), min_partitions)


def _fit(
    balanced_df: DataFrame, total: int, settings: ForestSettings, seed: int
) -> Forest:
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.thresholds_per_feature + 1,
        minWeightFractionPerNode=settings.min_leaf_share,
        seed=seed,
    )
    if total:
        # Bagging samples row by row per partition, so repartition and sort for a deterministic fit.
        num_partitions = _partition_count(total)
        keyed_df = balanced_df.select(
            *FEATURES,
            "label",
            *to_named_columns(place=f"pmod(placing, {num_partitions})"),
        )
        partitioned_df = keyed_df.repartitionById(num_partitions, "place").drop("place")
        train_df = partitioned_df.sortWithinPartitions(*FEATURES, "label")
    else:
        log.warning(
            "There are no training rows, so the forest will give every row even odds"
        )
        placeholder_cols = to_named_columns(
            dict.fromkeys(FEATURES, "0D"), label="double(id)"
        )
        train_df = balanced_df.sparkSession.range(2).select(*placeholder_cols)
        classifier.setBootstrap(False)
    label = F.col("label").alias("label", metadata=_BINARY_LABEL_METADATA)
    forest = classifier.fit(train_df.select(feature_vector(), label))
    # Copying drops the training summary, which holds the session and cannot be serialized to tasks.
    return forest.copy()


def predict(forest: Forest, df: DataFrame) -> DataFrame:
    """Add `high_risk_probability` and the corresponding `predicted_label`."""
    probability = vector_to_array(F.col("probability"))[1].alias(
        "high_risk_probability"
    )
    label_expr = case_when(
        {HIGH_RISK: "high_risk_probability > 0.5"}, otherwise=LOW_RISK
    )
    scored_df = forest.transform(df.select("*", feature_vector())).select(
        *df.columns, probability
    )
    return scored_df.select("*", *to_named_columns(predicted_label=label_expr))


def predict_held_out(forests: dict[int, Forest], examples_df: DataFrame) -> DataFrame:
    """Return out-of-fold predictions, scoring each fold with the forest that held it out."""
    return union_all(
        predict(forest, examples_df.filter(f"fold = {fold}"))
        for fold, forest in forests.items()
        if fold != NO_FOLD
    )
