"""Build the published report's tables and headline findings from the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blocklens.config import (
    ALL_TIERS,
    DEFAULT_MODEL,
    RATE_DECIMALS,
    YEAR_COL,
    Model,
    Tiers,
)
from blocklens.functions.exact import (
    change_pct,
    exact_difference,
    rate_pct,
    exact_ratio,
)
from blocklens.functions.formatting import (
    format_dollars,
    format_multiplier,
    format_percent,
    format_signed_percent,
)
from blocklens.functions.scoring import in_tier
from blocklens.functions.sql import Sql, explode_records, literal, to_named_columns
from blocklens.operators.measures import Total, summarize
from blocklens.operators.summary import (
    OUTCOME_MEANS,
    SUMMARY_MEASURES,
    sort_by_year_and_tier,
    select_summary_measures,
)

# Chart column prefixes and legend labels, keyed by summary measure.
CHART_COLUMNS = {
    "avg_unemployment_pct": "avg_unemp",
    "avg_rent_burden_pct": "avg_rent",
    "avg_uninsured_pct": "avg_uninsu",
    "avg_adversity_score": "adversity",
    "cbg_count": "cbg_count",
}
CHART_LEGEND = {
    "avg_unemployment_pct": "Unemployment %",
    "avg_rent_burden_pct": "Rent burden %",
    "avg_uninsured_pct": "Uninsured %",
    "avg_adversity_score": "Adversity score",
}
HEADLINE_MEASURES = {
    "unemployment": "avg_unemployment_pct",
    "rent_burden": "avg_rent_burden_pct",
    "adversity": "avg_adversity_score",
}
COUNT_MEASURES = ("cbg_count", "high_risk_cbg_count")
CHARTED_MEASURES = tuple(CHART_COLUMNS)
TRACKED_MEASURES = (*COUNT_MEASURES, *OUTCOME_MEANS)
COMPARED_MEASURES = (
    "avg_median_income",
    "total_unemployed",
    "total_severely_burdened_hh",
    "high_risk_pct",
    "avg_adversity_score",
)


def summary_display(summary_df: DataFrame) -> DataFrame:
    """Format the summary for display, with short column names and income in dollars."""
    display_cols = {
        "avg_income": format_dollars("avg_median_income"),
        "unemployed_%": "avg_unemployment_pct",
        "rent_burden_%": "avg_rent_burden_pct",
        "uninsured_%": "avg_uninsured_pct",
        "adversity_score": "avg_adversity_score",
        "high_risk_%": "high_risk_pct",
    }
    return sort_by_year_and_tier(summary_df).select(
        "income_tier", YEAR_COL, *to_named_columns(display_cols)
    )


def baseline_table(summary_df: DataFrame, year: int) -> DataFrame:
    """Return one row per tier for `year`, formatted for publication."""
    formatted_cols = to_named_columns(
        avg_income=format_dollars("avg_median_income"),
        unemployment=format_percent("avg_unemployment_pct"),
        rent_burden=format_percent("avg_rent_burden_pct"),
        uninsured=format_percent("avg_uninsured_pct"),
        adversity_score="avg_adversity_score",
    )
    year_df = summary_df.filter(f"{YEAR_COL} = {year:d}")
    return year_df.select("income_tier", *formatted_cols).orderBy("income_tier")


def pivot_vintages(
    summary_df: DataFrame,
    years: Sequence[int],
    measures: Sequence[str] = CHARTED_MEASURES,
) -> DataFrame:
    """Pivot to one row per tier: the first year's mean income, then each measure by year."""

    def value_for_year(measure: str, year: int) -> Sql:
        return f"max({measure}) FILTER (WHERE {YEAR_COL} = {year:d})"

    columns = {"avg_median_income": value_for_year("avg_median_income", years[0])}
    for measure in _validate_measures(measures):
        prefix = CHART_COLUMNS.get(measure, measure)
        columns |= {f"{prefix}_{year}": value_for_year(measure, year) for year in years}
    return summary_df.groupBy("income_tier").agg(*to_named_columns(columns))


def outcomes_long(summary_df: DataFrame, year: int) -> DataFrame:
    """Unpivot the summary for `year` to one row per tier and outcome."""
    outcomes = explode_records(
        {"outcome": literal(label), "value": measure}
        for measure, label in CHART_LEGEND.items()
    )
    return summary_df.filter(f"{YEAR_COL} = {year:d}").select("income_tier", outcomes)


def vintage_change(
    summary_df: DataFrame, measures: Sequence[str] = TRACKED_MEASURES
) -> DataFrame:
    """Compute year-over-year changes per tier, and across all tiers for additive measures."""
    additive_measures = [
        name
        for name in _validate_measures(measures)
        if isinstance(SUMMARY_MEASURES[name], Total)
    ]
    series = [("income_tier", measure) for measure in _validate_measures(measures)]
    series += [(literal(ALL_TIERS), measure) for measure in additive_measures]
    exploded_series = explode_records(
        {
            "income_tier": tier,
            "measure": literal(measure),
            "value": f"double({measure})",
        }
        for tier, measure in series
    )
    previous_year_window = (
        f"PARTITION BY income_tier, measure ORDER BY {YEAR_COL} "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    change_cols = to_named_columns(
        difference=exact_difference("value", "previous_value", RATE_DECIMALS),
        change_pct=change_pct("value", "previous_value"),
    )
    return (
        summary_df.select(YEAR_COL, exploded_series)
        .groupBy("income_tier", "measure", YEAR_COL)
        .agg(*to_named_columns(value="sum(value)"))
        .select(
            "*",
            *to_named_columns(
                previous_value=f"max(value) OVER ({previous_year_window})"
            ),
        )
        .select("*", *change_cols)
    )


def tier_disparity(
    summary_df: DataFrame,
    tiers: Tiers = DEFAULT_MODEL.tiers,
    measures: Sequence[str] = OUTCOME_MEANS,
) -> DataFrame:
    """Return the poorest and richest tiers' values and their ratio, per measure and year."""
    tier_value_cols = to_named_columns(
        tier1_value=f"max(value) FILTER (WHERE {in_tier(tiers.poorest)})",
        tier4_value=f"max(value) FILTER (WHERE {in_tier(tiers.richest)})",
    )
    return (
        _unpivot_measures(summary_df, measures)
        .groupBy(YEAR_COL, "measure")
        .agg(*tier_value_cols)
        .select("*", *to_named_columns(ratio=exact_ratio("tier1_value", "tier4_value")))
    )


def compare_measures(
    summary_df: DataFrame,
    measures: Sequence[str] = COMPARED_MEASURES,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Compare two years per measure and tier: values, change and ratios to the richest tier."""
    years = model.compared_years
    before_col, after_col = (f"value_{year}" for year in years)
    year_values = {
        f"value_{year}": f"max(value) FILTER (WHERE {YEAR_COL} = {year})"
        for year in years
    }
    is_richest = in_tier(model.tiers.richest)
    richest_values = {
        f"richest_{year}": f"max(if({is_richest}, value_{year}, NULL)) OVER (PARTITION BY measure)"
        for year in years
    }
    metrics = {
        "difference": exact_difference(after_col, before_col, RATE_DECIMALS),
        "change_pct": change_pct(after_col, before_col),
        **{
            f"ratio_{year}": exact_ratio(f"value_{year}", f"richest_{year}")
            for year in years
        },
    }
    return (
        _unpivot_measures(summary_df, measures)
        .groupBy("measure", "income_tier")
        .agg(*to_named_columns(year_values))
        .select("*", *to_named_columns(richest_values))
        .select("measure", "income_tier", *year_values, *to_named_columns(metrics))
    )


def _unpivot_measures(summary_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    records = (
        {"measure": literal(name), "value": f"double({name})"}
        for name in _validate_measures(measures)
    )
    return summary_df.select("income_tier", YEAR_COL, explode_records(records))


def _validate_measures(measures: Sequence[str]) -> list[str]:
    if not measures or not set(measures) <= set(SUMMARY_MEASURES):
        raise ValueError(
            f"Cannot report {list(measures)}; choose from {list(SUMMARY_MEASURES)}"
        )
    return list(dict.fromkeys(measures))


def coverage_summary(fact_df: DataFrame) -> DataFrame:
    """Summarize the fact table in one row: row and state counts, year range and high-risk share."""
    coverage_cols = to_named_columns(
        total_rows="coalesce(sum(cbg_count), 0)",
        state_count="count(DISTINCT state)",
        first_year=f"min({YEAR_COL})",
        last_year=f"max({YEAR_COL})",
        high_risk_rows="coalesce(sum(high_risk_cbg_count), 0)",
    )
    return (
        summarize(
            fact_df, ["state", YEAR_COL], select_summary_measures(*COUNT_MEASURES)
        )
        .agg(*coverage_cols)
        .select(
            "*",
            *to_named_columns(
                high_risk_pct=rate_pct("high_risk_rows", "total_rows", places=1)
            ),
        )
    )


def headline_findings(
    summary_df: DataFrame, fact_df: DataFrame, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return poorest-to-richest tier ratios, growth in the high-risk count, and coverage totals."""

    def tier_value(measure: str, tier: str, year: int) -> Sql:
        return f"max({measure}) FILTER (WHERE {in_tier(tier)} AND {YEAR_COL} = {year})"

    def high_risk_count(year: int) -> Sql:
        return (
            f"coalesce(sum(high_risk_cbg_count) FILTER (WHERE {YEAR_COL} = {year}), 0)"
        )

    comparisons = []
    for year in model.years:
        for name, measure in HEADLINE_MEASURES.items():
            poorest = tier_value(measure, model.tiers.poorest, year)
            richest = tier_value(measure, model.tiers.richest, year)
            comparisons.append(
                _finding_expressions(
                    f"{name}_{year}",
                    poorest,
                    richest,
                    format_multiplier(exact_ratio(poorest, richest)),
                )
            )
    latest_count = high_risk_count(model.last_year)
    baseline_count = high_risk_count(model.first_year)
    growth = format_signed_percent(change_pct(latest_count, baseline_count, places=0))
    comparisons.append(
        _finding_expressions("high_risk_growth", latest_count, baseline_count, growth)
    )

    coverage = explode_records(
        _finding_expressions(name, name) for name in ("total_rows", "state_count")
    )
    return summary_df.agg(explode_records(comparisons)).unionByName(
        coverage_summary(fact_df).select(coverage)
    )


def _finding_expressions(
    name: str, value: Sql, compared_to: Sql = "NULL", headline: Sql = "NULL"
) -> dict[str, Sql]:
    return {
        "finding": literal(name),
        "value": f"double({value})",
        "compared_to": f"double({compared_to})",
        "headline": f"string({headline})",
    }
