"""Modelling jobs. Results are deterministic for a given seed and input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, DEFAULT_SEED, GRAIN, YEAR_COL, Model
from blocklens.ml import clusters, evaluation, features, oversampling, splits
from blocklens.ml.explanation import explain
from blocklens.ml.forest import (
    NO_FOLD,
    Forest,
    ForestSettings,
    fit_forest,
    fit_forests,
    predict,
    predict_held_out,
)
from blocklens.ml.logistic import fit_logistic, predict_logistic
from blocklens.operators.copies import collapse_duplicates
from blocklens.operators.dashboard import DISPLAY_COLUMNS, build_block_group_view
from blocklens.operators.places import geography_rollup
from blocklens.plans.exports import export_fact
from blocklens.plans.layers import Layers
from blocklens.session import in_parallel
from blocklens.sources.scratch import discard, materialize
from blocklens.sources.warehouse import Warehouse

__all__ = [
    "model_features",
    "stratified_split",
    "oversample_minority",
    "train_risk_classifier",
    "cross_validate_classifier",
    "score_new_vintage",
    "explain_risk_predictions",
    "feature_auc_baseline",
    "risk_logistic_fit",
    "outcome_clusters",
    "publish_dashboard",
]

_PREDICTION_COLUMNS = ("high_risk_probability", "predicted_label")


def model_features(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Derive the classifier's two income features and its label from the fact table."""
    return features.model_features(Layers(spark, source, model).fact)


def stratified_split(
    spark: SparkSession,
    source: str,
    *,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Split the block groups into training and test sets, preserving the class proportions."""
    stratified_df = splits.with_strata(model_features(spark, source, model=model))
    split_df = splits.stratified_split(stratified_df, test_fraction, seed)
    return split_df.select(*GRAIN, "risk_label", "stratum", "data_split")


def oversample_minority(
    spark: SparkSession,
    source: str,
    *,
    seed: int = DEFAULT_SEED,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Generate synthetic minority-class rows with SMOTE to balance the classes."""
    return oversampling.oversample_minority(
        materialize(_load_examples(spark, source, model)), seed
    )


def train_risk_classifier(
    spark: SparkSession,
    source: str,
    *,
    test_fraction: float = 0.2,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Export the fact table, fit a random forest on the training set, and score every row.

    The forest is saved to `models/risk_forest`. Cross-validation metrics for the training set and
    holdout metrics for the test set are written to `reports/risk_forest.json`.
    """
    warehouse = Warehouse.open(spark, target)
    exported_df = export_fact(
        spark, source, file_format="parquet", target=warehouse.root.path, model=model
    )
    return _train_and_predict(
        exported_df, warehouse, settings, seed, test_fraction, folds
    )


def _train_and_predict(
    fact_df: DataFrame,
    warehouse: Warehouse,
    settings: ForestSettings,
    seed: int,
    test_fraction: float,
    folds: int,
) -> DataFrame:
    stratified_df = splits.with_strata(features.get_complete_examples(fact_df))
    examples_df = splits.stratified_split(stratified_df, test_fraction, seed)
    train_df = splits.stratified_folds(
        examples_df.filter(splits.IS_TRAINING), folds, seed
    )

    forests = fit_forests(train_df, [NO_FOLD, *range(1, folds + 1)], settings, seed)
    forests[NO_FOLD].write().overwrite().save((warehouse.models / "risk_forest").path)
    predictions_df = materialize(predict(forests[NO_FOLD], examples_df))
    evaluators = {
        "cross_validation": lambda: evaluation.compute_fold_metrics(
            predict_held_out(forests, train_df)
        ),
        "test": lambda: evaluation.compute_holdout_metrics(
            predictions_df.filter(splits.IS_TEST)
        ),
    }
    metrics = in_parallel(
        fact_df.sparkSession, lambda name: evaluators[name](), evaluators
    )
    warehouse.save_figures("risk_forest", metrics)
    return predictions_df.select(
        *GRAIN, "risk_label", "data_split", *_PREDICTION_COLUMNS
    )


def cross_validate_classifier(
    spark: SparkSession,
    source: str,
    *,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return an out-of-fold prediction for every row, with folds grouped by block group.

    The per-fold and mean ROC AUC are written to `reports/cross_validation.json`.
    """
    stratified_df = splits.with_strata(_load_examples(spark, source, model))
    examples_df = splits.stratified_folds(stratified_df, folds, seed)
    forests = fit_forests(examples_df, range(1, folds + 1), settings, seed)
    predictions_df = materialize(predict_held_out(forests, examples_df))
    metrics = evaluation.compute_fold_metrics(predictions_df)
    Warehouse.open(spark, target).save_figures("cross_validation", metrics)
    return predictions_df.select(*GRAIN, "risk_label", "fold", *_PREDICTION_COLUMNS)


def score_new_vintage(
    spark: SparkSession,
    source: str,
    *,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Fit and save a forest on the first year, then reload it to score the last year."""
    examples_df = materialize(_load_examples(spark, source, model))
    model_path = (
        Warehouse.open(spark, target).models / f"risk_forest_{model.first_year}"
    ).path
    forest = fit_forest(
        examples_df.filter(f"{YEAR_COL} = {model.first_year}"), settings, seed
    )
    forest.write().overwrite().save(model_path)
    predictions_df = predict(
        Forest.load(model_path), examples_df.filter(f"{YEAR_COL} = {model.last_year}")
    )
    return predictions_df.select(*GRAIN, "risk_label", *_PREDICTION_COLUMNS)


def explain_risk_predictions(
    spark: SparkSession,
    source: str,
    *,
    saved_forest: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: ForestSettings = ForestSettings(),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compute Shapley values for every prediction and rank the features by importance.

    Loads the forest from `saved_forest` if given, and otherwise fits one on all rows.
    """
    examples_df = materialize(_load_examples(spark, source, model))
    forest = (
        Forest.load(saved_forest)
        if saved_forest
        else fit_forest(examples_df, settings, seed)
    )
    return explain(forest, examples_df)


def feature_auc_baseline(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the ROC AUC of each individual feature as a baseline for the classifier."""
    return evaluation.feature_auc_baseline(_load_examples(spark, source, model))


def risk_logistic_fit(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Fit a logistic regression on all rows and return each row's high-risk probability.

    The coefficients are written to `reports/risk_logistic.json`. If the classes are linearly
    separable or one is missing, no maximum-likelihood fit exists and every probability is null.
    """
    examples_df = materialize(_load_examples(spark, source, model))
    coefficients = fit_logistic(examples_df)
    Warehouse.open(spark, target).save_figures(
        "risk_logistic", {"coefficients": coefficients}
    )
    predictions_df = predict_logistic(coefficients, examples_df)
    return predictions_df.select(*GRAIN, "risk_label", "high_risk_probability")


def outcome_clusters(
    spark: SparkSession,
    source: str,
    *,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Cluster block groups by their outcome rates to reveal patterns that a single score hides."""
    return clusters.outcome_clusters(
        Layers(spark, source, model).fact, k, seed, model.scoring
    )


def publish_dashboard(
    spark: SparkSession,
    source: str,
    *,
    test_fraction: float = 0.2,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Write the national and block-group dashboard marts from the same fact table.

    Returns the block-group mart. The classifier is trained, saved and evaluated as in
    `train_risk_classifier`.
    """
    warehouse = Warehouse.open(spark, target)
    layers = Layers(spark, source, model)
    fact_df = layers.in_years(layers.stored_fact(warehouse))
    deduplicated_df = materialize(
        collapse_duplicates(
            fact_df.select(*DISPLAY_COLUMNS, "hh_total", "hh_under_25k")
        )
    )
    predictions_df = _train_and_predict(
        deduplicated_df, warehouse, settings, seed, test_fraction, folds
    )
    warehouse.mart("dashboard_national").replace(geography_rollup(fact_df))
    block_groups_df = build_block_group_view(
        deduplicated_df, predictions_df.drop("risk_label"), model
    )
    published_df = warehouse.mart("dashboard_block_groups").replace(block_groups_df)
    discard(deduplicated_df)
    return published_df


def _load_examples(spark: SparkSession, source: str, model: Model) -> DataFrame:
    return features.get_complete_examples(Layers(spark, source, model).fact)
