"""Data quality checks on the staged DataFrames and the marts. Counts include duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blocklens.config import (
    DEFAULT_MODEL,
    RATE_DECIMALS,
    TIER_AND_YEAR,
    YEAR_COL,
    Model,
)
from blocklens.functions.sql import explode_records, literal, to_named_columns, quoted
from blocklens.operators.copies import COPIES_COL, collapse_duplicates
from blocklens.operators.measures import (
    ROW_COUNT,
    count_where,
    finalize_measures,
    mean,
    merge_partial_sums,
    aggregate_partial_sums,
    summarize,
)
from blocklens.operators.staging import union_all

# The fifty states, the District of Columbia and Puerto Rico.
EXPECTED_STATES = 52

_COUNT_MEASURES = {"cbg_count": ROW_COUNT}
_LABOR_MEANS = {
    "avg_unemployment": mean("unemployment_rate_pct", RATE_DECIMALS),
    "avg_rent_burden": mean("rent_burden_rate_pct", RATE_DECIMALS),
}
_HEALTH_MEANS = {"avg_uninsured_rate": mean("uninsured_rate_pct", RATE_DECIMALS)}


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as `total_rows`."""
    return summarize(df, [], {"total_rows": ROW_COUNT})


def null_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Return a single row with the null count of `column`, aliased as `name`."""
    return summarize(df, [], {name: count_where(f"{quoted(column)} IS NULL")})


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the exact number of distinct non-null values as `<column>_count`."""
    return df.agg(
        *to_named_columns({f"{column}_count": f"count(DISTINCT {quoted(column)})"})
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary rows, expanding duplicates if `df` is in counted form."""
    limited_df = df.limit(num_rows)
    if COPIES_COL not in df.columns:
        return limited_df
    explode_expr = (
        f"explode(array_repeat(0, int(least({COPIES_COL}, {num_rows})))) AS copy"
    )
    return (
        limited_df.selectExpr("*", explode_expr)
        .drop(COPIES_COL, "copy")
        .limit(num_rows)
    )


def tier_distribution(income: DataFrame) -> DataFrame:
    """Count staged income rows per tier and year."""
    return summarize(income, TIER_AND_YEAR, _COUNT_MEASURES).orderBy(
        YEAR_COL, "income_tier"
    )


def risk_split(fact: DataFrame) -> DataFrame:
    """Count fact rows per risk label and year."""
    return summarize(fact, ["risk_label", YEAR_COL], _COUNT_MEASURES).orderBy(
        YEAR_COL, "risk_label"
    )


def labor_housing_means(labor: DataFrame) -> DataFrame:
    """Compute the mean unemployment and rent-burden rates per year."""
    return summarize(labor, [YEAR_COL], _LABOR_MEANS).orderBy(YEAR_COL)


def uninsured_mean(health: DataFrame) -> DataFrame:
    """Compute the mean uninsured rate per year."""
    return summarize(health, [YEAR_COL], _HEALTH_MEANS)


def income_figures(income: DataFrame) -> DataFrame:
    """Count the income view's rows and null medians per tier and year, in one pass."""
    null_medians = count_where("median_hh_income IS NULL")
    return summarize(
        income, TIER_AND_YEAR, {**_COUNT_MEASURES, "null_medians": null_medians}
    )


def labor_figures(labor: DataFrame) -> DataFrame:
    """Compute the labor and housing view's row count and mean rates per year, in one pass."""
    return summarize(labor, [YEAR_COL], _COUNT_MEASURES | _LABOR_MEANS)


def health_figures(health: DataFrame) -> DataFrame:
    """Compute the health view's row count, mean rate and distinct `states` per year, in one pass."""
    measures = _COUNT_MEASURES | _HEALTH_MEANS
    yearly_sums = (
        aggregate_partial_sums(health, [YEAR_COL, "state"], measures)
        .groupBy(YEAR_COL)
        .agg(
            *to_named_columns(states="collect_set(state)"),
            *merge_partial_sums(measures),
        )
    )
    return finalize_measures(yearly_sums, measures)


def qa_checks(
    income: DataFrame,
    health: DataFrame,
    fact: DataFrame,
    summary: DataFrame,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return the observed and expected count per check. Informational checks have a null `expected`."""
    expected = {
        "income_rows": "NULL",
        "tier_year_groups": len(model.tiers.labels) * len(model.years),
        "null_median_income": 0,
        "state_count": EXPECTED_STATES,
        "fact_rows": "NULL",
        "fact_repeated_rows": 0,
        "summary_cbg_total": "fact_rows",
    }
    income_aggs = to_named_columns(
        income_rows="sum(cbg_count)",
        tier_year_groups="count(*)",
        null_median_income="sum(null_medians)",
    )
    fact_aggs = to_named_columns(
        fact_rows=f"sum({COPIES_COL})", fact_repeated_rows=f"sum({COPIES_COL} - 1)"
    )
    metric_dfs = [
        income_figures(income).agg(*income_aggs),
        distinct_count(health, "state"),
        collapse_duplicates(fact).agg(*fact_aggs),
        summary.agg(*to_named_columns(summary_cbg_total="sum(cbg_count)")),
    ]
    observed = to_named_columns(
        {check: f"coalesce(max({check}), 0)" for check in expected}
    )
    checks = explode_records(
        {
            "check_name": literal(check),
            "observed": check,
            "expected": f"bigint({value})",
        }
        for check, value in expected.items()
    )
    return (
        union_all(metric_dfs)
        .agg(*observed)
        .select(checks)
        .select("*", *to_named_columns(passed="observed = expected"))
    )
