"""Changes in block groups between two years. Duplicate fact rows are counted once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from blocklens.config import (
    DEFAULT_MODEL,
    BLOCK_GROUP_COL,
    RATE_DECIMALS,
    SCORE_DECIMALS,
    YEAR_COL,
    Tiers,
)
from blocklens.functions.exact import exact_difference, rate_pct, to_scaled_int
from blocklens.functions.geography import COUNTY_CODE, STATE_CODE
from blocklens.functions.scoring import (
    IS_HIGH_RISK,
    assign_tier,
    in_tier,
    to_risk_label,
)
from blocklens.functions.sql import Sql, explode_records, literal, to_named_columns
from blocklens.operators.measures import ROW_COUNT, mean, summarize

PROFILE_COLUMNS = (
    "state",
    "county",
    "median_hh_income",
    "income_tier",
    "adversity_score",
    "risk_label",
)

# Maps each change metric to its source fact column and that column's decimal places.
_CHANGE_METRICS = {
    "unemployment_change": ("unemployment_rate_pct", RATE_DECIMALS),
    "rent_burden_change": ("rent_burden_rate_pct", RATE_DECIMALS),
    "uninsured_change": ("uninsured_rate_pct", RATE_DECIMALS),
    "score_change": ("adversity_score", SCORE_DECIMALS),
}


def pivot_before_after(
    fact: DataFrame, values: Mapping[str, Sql], before_year: int, after_year: int
) -> DataFrame:
    """Pivot each value to `<name>_before` and `<name>_after`, one row per block group in either year.

    Avoid string values, which force Spark to use a sort-based aggregation.
    """
    columns = {
        f"{name}_{suffix}": f"max({value}) FILTER (WHERE {YEAR_COL} = {year:d})"
        for name, value in values.items()
        for suffix, year in (("before", before_year), ("after", after_year))
    }
    return (
        fact.filter(f"{YEAR_COL} IN ({before_year}, {after_year})")
        .groupBy(BLOCK_GROUP_COL)
        .agg(*to_named_columns(columns))
    )


def block_group_change(fact: DataFrame, before_year: int, after_year: int) -> DataFrame:
    """Compute the change in income, rates and score for block groups present in both years."""
    values = {"income": "median_hh_income", "high": IS_HIGH_RISK}
    values |= {column: column for column, _ in _CHANGE_METRICS.values()}
    changes = {"income_change": "income_after - income_before"}
    for name, (column, places) in _CHANGE_METRICS.items():
        changes[name] = exact_difference(f"{column}_after", f"{column}_before", places)
    labels = {
        f"label_{before_year}": to_risk_label("high_before"),
        f"label_{after_year}": to_risk_label("high_after"),
    }
    return (
        pivot_before_after(fact, values, before_year, after_year)
        .filter("high_before IS NOT NULL AND high_after IS NOT NULL")
        .select(BLOCK_GROUP_COL, *to_named_columns(changes | labels))
    )


def tier_transitions(
    fact: DataFrame,
    before_year: int,
    after_year: int,
    tiers: Tiers = DEFAULT_MODEL.tiers,
) -> DataFrame:
    """Count block groups per (old tier, new tier) pair. The tier of a missing year is `Absent`."""

    def assign_tier_or_absent(income: Sql) -> Sql:
        return f"if({income} IS NULL, 'Absent', {assign_tier(income, tiers)})"

    old_tier = f"tier_{before_year}"
    new_tier = f"tier_{after_year}"
    values = {"income": "median_hh_income", "score": "adversity_score"}
    transitions = summarize(
        pivot_before_after(fact, values, before_year, after_year),
        to_named_columns(
            {
                old_tier: assign_tier_or_absent("income_before"),
                new_tier: assign_tier_or_absent("income_after"),
            }
        ),
        {
            "cbg_count": ROW_COUNT,
            "avg_score_change": mean("score_after - score_before", places=2),
        },
    )
    old_tier_total = to_named_columns(
        started=f"sum(cbg_count) OVER (PARTITION BY {old_tier})"
    )
    share = to_named_columns(share_pct=rate_pct("cbg_count", "started", places=1))
    with_totals = transitions.select("*", *old_tier_total)
    return with_totals.select(
        old_tier, new_tier, "cbg_count", *share, "avg_score_change"
    )


def high_risk_growth_breakdown(
    fact: DataFrame, before_year: int, after_year: int
) -> DataFrame:
    """Count high-risk block groups by transition type, per state and in an `all` total row."""
    conditions = {
        f"high_{before_year}": "high_before",
        f"high_{after_year}": "high_after",
        "stayed_high": "high_before AND high_after",
        "became_high": "NOT high_before AND high_after",
        "became_low": "high_before AND NOT high_after",
        "entered_high": "high_before IS NULL AND high_after",
        "left_high": "high_before AND high_after IS NULL",
    }
    state_counts = (
        pivot_before_after(fact, {"high": IS_HIGH_RISK}, before_year, after_year)
        .groupBy(*to_named_columns(state_code=STATE_CODE))
        .agg(
            *to_named_columns(
                {
                    name: f"count_if({condition})"
                    for name, condition in conditions.items()
                }
            )
        )
    )
    total_aggs = to_named_columns(
        {name: f"coalesce(sum({name}), 0)" for name in conditions}, state_code="'all'"
    )
    return state_counts.unionByName(state_counts.agg(*total_aggs))


def tier_shock_effects(
    fact: DataFrame,
    before_year: int,
    after_year: int,
    tiers: Tiers = DEFAULT_MODEL.tiers,
) -> DataFrame:
    """Estimate the difference in differences per outcome and baseline tier, against the richest tier.

    Standard errors are clustered by county. Window functions run on data already aggregated by
    county and tier.
    """
    values = {
        column: to_scaled_int(column, RATE_DECIMALS)
        for column, _ in _CHANGE_METRICS.values()
    }
    changes = explode_records(
        {"outcome": literal(name), "change": f"{column}_after - {column}_before"}
        for name, (column, _) in _CHANGE_METRICS.items()
    )
    group_cols = to_named_columns(
        income_tier=assign_tier("income_before", tiers), county_code=COUNTY_CODE
    )
    tier_window = "OVER (PARTITION BY income_tier, outcome)"
    is_control = in_tier(tiers.richest)
    control_cols = to_named_columns(
        control_mean=f"max(if({is_control}, mean_change, NULL)) OVER (PARTITION BY outcome)",
        control_squares=f"sum(if({is_control}, share * share, 0)) OVER (PARTITION BY outcome)",
        control_share=f"sum(if({is_control}, share, 0)) OVER (PARTITION BY outcome, county_code)",
    )
    control_only_variance = (
        "greatest(max(control_squares) - sum(pow(control_share, 2)), 0)"
    )
    effect_aggs = to_named_columns(
        cbg_count="sum(n)",
        county_count="count(*)",
        mean_change="max(mean_change)",
        effect=f"max(if({is_control}, NULL, mean_change - control_mean))",
        variance=f"sum(pow(share - control_share, 2)) + {control_only_variance}",
    )
    return (
        pivot_before_after(
            fact, values | {"income": "median_hh_income"}, before_year, after_year
        )
        .select(*group_cols, changes)
        .filter("change IS NOT NULL")
        .groupBy("income_tier", "outcome", "county_code")
        .agg(
            *to_named_columns(n="count(*)", total=f"sum(change) / {10**RATE_DECIMALS}")
        )
        .select(
            "*",
            *to_named_columns(
                mean_change=f"sum(total) {tier_window} / sum(n) {tier_window}"
            ),
        )
        .select(
            "*",
            *to_named_columns(
                share=f"(total - n * mean_change) / sum(n) {tier_window}"
            ),
        )
        .select("*", *control_cols)
        .groupBy("income_tier", "outcome")
        .agg(*effect_aggs)
        .select(
            "*", *to_named_columns(std_error="if(effect IS NULL, NULL, sqrt(variance))")
        )
        .drop("variance")
    )


def upsert_profile(profile: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of fact rows into the block group profile. `None` is an empty profile.

    Only a strictly newer year overwrites a block group's values; an older one can still lower its
    `first_year`. The upsert is idempotent.
    """
    candidates = batch.select(
        BLOCK_GROUP_COL,
        YEAR_COL,
        *PROFILE_COLUMNS,
        *to_named_columns(first_year=YEAR_COL, kept="false"),
    )
    if profile is not None:
        candidates = candidates.unionByName(
            profile.select("*", *to_named_columns(kept="true"))
        )
    latest = f"max_by(struct({YEAR_COL}, {', '.join(PROFILE_COLUMNS)}), struct({YEAR_COL}, kept))"
    return (
        candidates.groupBy(BLOCK_GROUP_COL)
        .agg(*to_named_columns(first_year="min(first_year)", latest=latest))
        .select(BLOCK_GROUP_COL, "first_year", "latest.*")
    )
