"""The fact table: one scored row per block group and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from blocklens.config import DEFAULT_MODEL, BLOCK_GROUP_COL, YEAR_COL, Model, Scoring
from blocklens.functions.scoring import assign_tier, composite_score, risk_label
from blocklens.functions.sql import to_named_columns
from blocklens.operators.copies import COPIES_COL, join_counted

FACT_SCHEMA = (
    StructType()
    .add(BLOCK_GROUP_COL, StringType())
    .add(YEAR_COL, IntegerType())
    .add("state", StringType())
    .add("county", StringType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("median_hh_income", LongType())
    .add("income_tier", StringType())
    .add("hh_total", LongType())
    .add("hh_under_25k", LongType())
    .add("hh_25k_to_50k", LongType())
    .add("hh_50k_to_100k", LongType())
    .add("hh_over_100k", LongType())
    .add("labor_force", LongType())
    .add("unemployed", LongType())
    .add("unemployment_rate_pct", DoubleType())
    .add("renter_hh_total", LongType())
    .add("rent_burdened_30_plus", LongType())
    .add("rent_severely_burdened", LongType())
    .add("rent_burden_rate_pct", DoubleType())
    .add("uninsured_working_age", LongType())
    .add("uninsured_rate_pct", DoubleType())
    .add("adversity_score", DoubleType())
    .add("risk_label", StringType())
)

OUTCOME_COLUMNS = (
    "unemployment_rate_pct",
    "rent_burden_rate_pct",
    "uninsured_rate_pct",
    "adversity_score",
)


def filter_reliable(income: DataFrame, min_households: int) -> DataFrame:
    """Keep block groups with a non-null median income and strictly more than `min_households`."""
    return income.filter(
        f"median_hh_income IS NOT NULL AND hh_total > {min_households:d}"
    )


def join_topics(income: DataFrame, *other_topics: DataFrame) -> DataFrame:
    """Inner join the staged topics on block group and year, returning counted form.

    The tier is dropped: without string columns, duplicates are counted with a hash aggregation
    instead of a sort. `score_topics` recomputes the tier from the median income.
    """
    joined = income.drop("income_tier")
    for topic in other_topics:
        joined = join_counted(joined, topic)
    return joined


def with_score(
    df: DataFrame,
    scoring: Scoring,
    score_col: str = "adversity_score",
    label_col: str = "risk_label",
) -> DataFrame:
    """Add the score and risk label columns. `df` must contain the rates used by `scoring`."""
    scored = df.select("*", *to_named_columns({score_col: composite_score(scoring)}))
    return scored.select(
        "*", *to_named_columns({label_col: risk_label(score_col, scoring.threshold)})
    )


def score_topics(topics: DataFrame, model: Model) -> DataFrame:
    """Score the joined topics and select the fact columns. Input and output are in counted form."""
    tier_expr = f"{assign_tier('median_hh_income', model.tiers)} AS income_tier"
    columns = (
        tier_expr if name == "income_tier" else name for name in FACT_SCHEMA.names
    )
    return with_score(topics, model.scoring).selectExpr(*columns, COPIES_COL)


def scored_fact(
    income: DataFrame, labor: DataFrame, health: DataFrame, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Build the fact table in counted form from the three staged DataFrames, counted or uncounted."""
    reliable_income = filter_reliable(income, model.min_households)
    return score_topics(join_topics(reliable_income, labor, health), model)
