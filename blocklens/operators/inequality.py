"""Concentration indexes and smoothed small-area rates, computed from case and population counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from blocklens.config import (
    DEFAULT_MODEL,
    GRAIN,
    BLOCK_GROUP_COL,
    YEAR_COL,
    Model,
    Rate,
)
from blocklens.functions.exact import divide_rounded, to_wide_decimal
from blocklens.functions.geography import COUNTY_CODE, STATE_CODE
from blocklens.functions.sql import explode_records, literal, to_named_columns
from blocklens.operators.copies import deduplicate_by_key, extend_counted
from blocklens.operators.joins import join_lookup
from blocklens.operators.running_totals import running_totals
from blocklens.sources.scratch import materialize


def outcome_concentration(
    fact_df: DataFrame, insurance_df: DataFrame, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the concentration index (Kakwani, 1980) by year and outcome, per state and for `all`.

    People are ranked by their block group's median income. A negative index means that cases are
    concentrated at lower incomes. Input rows are deduplicated.
    """
    group_keys = ["area_code", YEAR_COL, "outcome"]
    deduped_df = deduplicate_by_key(extend_counted(fact_df, insurance_df))
    counts_by_income_df = materialize(
        _unpivot_outcome_counts(
            deduped_df, _labor_rates(model) | _health_rates(model), "median_hh_income"
        )
        .select(
            "*", explode_records({"area_code": code} for code in (STATE_CODE, "'all'"))
        )
        .groupBy(*group_keys, "median_hh_income")
        .agg(
            *to_named_columns(
                cbg_count="count(*)", cases="sum(cases)", base="sum(base)"
            )
        )
    )
    total_exprs = {
        "cbg_count": "sum(cbg_count)",
        "total_cases": "sum(cases)",
        "total_base": "sum(base)",
    }
    index_expr = divide_rounded(
        "tilt", f"{to_wide_decimal('total_cases')} * total_base", places=4
    )
    return (
        running_totals(
            counts_by_income_df, group_keys, order="median_hh_income", amount="base"
        )
        .groupBy(*group_keys)
        .agg(
            *to_named_columns(
                total_exprs,
                tilt=f"sum({to_wide_decimal('cases')} * (2 * before + base - total))",
            )
        )
        .select(
            *group_keys, *total_exprs, *to_named_columns(concentration_index=index_expr)
        )
    )


def small_area_rates(
    labor_df: DataFrame, health_df: DataFrame, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Shrink each rate toward its county's rate with empirical Bayes smoothing (Marshall, 1991).

    Rates with smaller denominators are shrunk more. `spread` is the variance between a county's
    block groups in excess of sampling variance. Input rows are deduplicated.
    """
    labor_counts_df = _unpivot_outcome_counts(
        deduplicate_by_key(labor_df), _labor_rates(model)
    )
    combined_df = labor_counts_df.union(
        _unpivot_outcome_counts(deduplicate_by_key(health_df), _health_rates(model))
    )
    counts_df = materialize(
        combined_df.select("*", *to_named_columns(county_code=COUNTY_CODE))
    )
    county_keys = ["county_code", YEAR_COL, "outcome"]
    county_rate = "(sum(cases) / sum(base))"
    excess_variance = f"(sum(pow(cases, 2) / base) - {county_rate} * (sum(cases) + count(*))) / sum(base)"
    county_stats_df = materialize(
        counts_df.groupBy(*county_keys).agg(
            *to_named_columns(pooled=county_rate, spread=excess_variance)
        )
    )
    rate_cols = to_named_columns(
        raw_pct="100D * cases / base",
        county_pct="100 * pooled",
        own_weight="if(spread > 0, spread / (spread + pooled / base), 0)",
    )
    return (
        join_lookup(
            counts_df, county_stats_df, county_keys, spread_by=[BLOCK_GROUP_COL]
        )
        .select(*GRAIN, "outcome", *rate_cols)
        .select(
            "*",
            *to_named_columns(
                smoothed_pct="county_pct + own_weight * (raw_pct - county_pct)"
            ),
        )
    )


def _labor_rates(model: Model) -> dict[str, Rate]:
    return {"unemployment": model.labor.rate, "rent": model.renters.rate}


def _health_rates(model: Model) -> dict[str, Rate]:
    return {"uninsured": model.insurance.rate}


def _unpivot_outcome_counts(
    df: DataFrame, rates: Mapping[str, Rate], *extra_cols: str
) -> DataFrame:
    """Unpivot to one row per outcome, keeping those with non-negative `cases` and positive `base`."""
    outcome_records = explode_records(
        {"outcome": literal(name), "cases": rate.numerator, "base": rate.denominator}
        for name, rate in rates.items()
    )
    return df.select(*GRAIN, *extra_cols, outcome_records).filter(
        "base > 0 AND cases >= 0"
    )
