"""Feature definitions for the risk classifier."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocklens.config import GRAIN
from blocklens.functions.scoring import IS_HIGH_RISK, LOG_MEDIAN_INCOME
from blocklens.functions.sql import to_named_columns
from blocklens.operators.copies import deduplicate_by_key

# The label is derived from the three rates, so using them or their counts would leak the target.
FEATURES = {
    "log_median_income": LOG_MEDIAN_INCOME,
    "pct_under_25k": "try_divide(hh_under_25k, hh_total)",
}
LABEL = f"double({IS_HIGH_RISK})"


def model_features(fact_df: DataFrame) -> DataFrame:
    """Return the features and label for each block group and year."""
    return deduplicate_by_key(fact_df).select(
        *GRAIN, *to_named_columns(FEATURES), "risk_label"
    )


def get_complete_examples(fact_df: DataFrame) -> DataFrame:
    """Return the feature rows that have no null features."""
    return model_features(fact_df).dropna(subset=list(FEATURES))


def feature_vector() -> Column:
    """Assemble the features into the `features` vector column that MLlib expects."""
    return array_to_vector(F.array(*FEATURES)).alias("features")
