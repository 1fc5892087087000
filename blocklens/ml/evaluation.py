"""Evaluation metrics for high-risk versus low-risk classification."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame

from blocklens.config import YEAR_COL
from blocklens.functions.scoring import IS_HIGH_RISK, IS_LOW_RISK
from blocklens.functions.sql import explode_records, literal, to_named_columns
from blocklens.operators.running_totals import running_totals

# Features signed so that a higher score means a poorer block group.
_POVERTY_SCORES = {
    "log_median_income": "-log_median_income",
    "pct_under_25k": "pct_under_25k",
}


def compute_roc_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute the row count per label and the exact ROC AUC (`auc`) for each group.

    AUC is the fraction of (high-risk, low-risk) pairs in which the high-risk row scores higher,
    with ties counting as half. It is derived from label counts per score to avoid a cross join.
    """
    counts_df = df.groupBy(*group_cols, score_col).agg(
        *to_named_columns(
            high=f"count_if({IS_HIGH_RISK})", low=f"count_if({IS_LOW_RISK})"
        )
    )
    metrics = to_named_columns(
        high_risk_rows="sum(high)",
        low_risk_rows="sum(low)",
        auc="try_divide(sum(high * (before + low / 2)), double(sum(high)) * sum(low))",
    )
    return (
        running_totals(counts_df, group_cols, order=score_col, amount="low")
        .groupBy(*group_cols)
        .agg(*metrics)
    )


def feature_auc_baseline(examples_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each individual feature, per year."""
    feature_records = explode_records(
        {"feature": literal(name), "poorness": expr}
        for name, expr in _POVERTY_SCORES.items()
    )
    scores_df = examples_df.select(YEAR_COL, "risk_label", feature_records)
    return compute_roc_auc(scores_df, [YEAR_COL, "feature"], "poorness")


def compute_fold_metrics(predictions_df: DataFrame) -> dict[str, object]:
    """Compute the per-fold and mean ROC AUC. A fold with only one class has an AUC of None."""
    fold_aucs = (
        compute_roc_auc(predictions_df, ["fold"], "high_risk_probability")
        .select("fold", "auc")
        .collect()
    )
    valid_aucs = [auc for _, auc in fold_aucs if auc is not None]
    return {
        "fold_auc": dict(sorted(fold_aucs)),
        "mean_auc": fmean(valid_aucs) if valid_aucs else None,
    }


def compute_holdout_metrics(predictions_df: DataFrame) -> dict[str, object]:
    """Compute the confusion matrix counts and ROC AUC for a single data split."""
    is_correct = "predicted_label = risk_label"
    confusion_counts = to_named_columns(
        true_positives=f"count_if({IS_HIGH_RISK} AND {is_correct})",
        false_negatives=f"count_if({IS_HIGH_RISK} AND NOT {is_correct})",
        true_negatives=f"count_if({IS_LOW_RISK} AND {is_correct})",
        false_positives=f"count_if({IS_LOW_RISK} AND NOT {is_correct})",
    )
    auc_row = compute_roc_auc(
        predictions_df, ["data_split"], "high_risk_probability"
    ).first()
    return {
        **predictions_df.agg(*confusion_counts).first().asDict(),
        "auc": auc_row.auc if auc_row else None,
    }
