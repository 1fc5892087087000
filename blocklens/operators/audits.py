"""Audits of rows that the model's filters and inner joins silently drop or duplicate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from blocklens.config import DEFAULT_MODEL, GRAIN, BLOCK_GROUP_COL, YEAR_COL, Model
from blocklens.functions.geography import (
    COUNTY_CODE,
    LOOKUP_COUNTY_CODE,
    PADDED_LOOKUP_COUNTY_CODE,
    STATE_CODE,
)
from blocklens.functions.sql import Sql, case_when, literal, to_named_columns
from blocklens.operators.copies import (
    COPIES_COL,
    collapse_duplicates,
    deduplicate_by_key,
    extend_counted,
)
from blocklens.operators.joins import join_lookup
from blocklens.operators.staging import (
    replicate_per_year,
    stack_vintages,
    topic_rows,
    union_all,
)
from blocklens.sources.census import Vintages


def dropped_rows_audit(
    subjects: Mapping[str, Vintages],
    counties: DataFrame,
    geography: DataFrame,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return income keys (block group, year) dropped from the fact table, with the first reason."""
    households_col = model.income.renamed["hh_total"]
    median_col = model.income.renamed["median_hh_income"]
    income = subjects[model.income.subject]
    tables_by_flag = {
        "has_labor": topic_rows(subjects[model.labor.subject], model.labor),
        "has_housing": topic_rows(subjects[model.renters.subject], model.renters),
        "has_insurance": topic_rows(subjects[model.insurance.subject], model.insurance),
        "has_centroid": replicate_per_year(
            geography.select(BLOCK_GROUP_COL), years=income
        ),
    }
    df = stack_vintages(income, [households_col, median_col])
    for flag, table in tables_by_flag.items():
        df = extend_counted(df, table.select(*GRAIN, *to_named_columns({flag: "true"})))
    df = df.select("*", *to_named_columns(county_code=COUNTY_CODE))
    df = _flag_matching_counties(
        df, counties, LOOKUP_COUNTY_CODE, "has_county", spread_by=BLOCK_GROUP_COL
    )

    reason = case_when(
        {
            "no_households": f"coalesce({households_col}, 0) <= 0",
            "no_median": f"{median_col} IS NULL",
            "few_households": f"{households_col} <= {model.min_households}",
            "no_labor": "has_labor IS NULL",
            "no_housing": "has_housing IS NULL",
            "no_insurance": "has_insurance IS NULL",
            "no_county": "has_county IS NULL",
            "no_centroid": "has_centroid IS NULL",
        }
    )
    audit_df = df.select(
        *GRAIN, *to_named_columns(reason=reason, hh_total=households_col)
    )
    return audit_df.filter("reason IS NOT NULL")


def find_duplicate_keys(
    tables: Mapping[str, DataFrame], table_years: Mapping[str, int]
) -> DataFrame:
    """Return each table's duplicate keys. `table_year` is null for tables shared by all years."""

    def select_labeled_keys(name: str) -> DataFrame:
        year = f"int({table_years.get(name, 'NULL')})"
        return tables[name].select(
            BLOCK_GROUP_COL,
            *to_named_columns(table_name=literal(name), table_year=year),
        )

    keys_df = union_all(map(select_labeled_keys, tables))
    return collapse_duplicates(keys_df, ["table_name", BLOCK_GROUP_COL]).filter(
        f"{COPIES_COL} > 1"
    )


def duplicate_key_audit(duplicate_keys: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the fact rows for each key from `find_duplicate_keys`, in the years its table covers."""
    fact_counts = collapse_duplicates(fact).select(
        *GRAIN, *to_named_columns(fact_copies=COPIES_COL)
    )
    fact_rows = (
        f"sum(fact_copies) FILTER (WHERE table_year IS NULL OR table_year = {YEAR_COL})"
    )
    return (
        duplicate_keys.join(fact_counts, BLOCK_GROUP_COL, "left")
        .groupBy("table_name", BLOCK_GROUP_COL, COPIES_COL)
        .agg(*to_named_columns(fact_rows=f"coalesce({fact_rows}, 0)"))
    )


def unmatched_counties(insurance: DataFrame, counties: DataFrame) -> DataFrame:
    """Return insurance county codes missing from the lookup, with block group and population totals."""
    county_totals = (
        deduplicate_by_key(insurance)
        .groupBy(*to_named_columns(county_code=COUNTY_CODE), YEAR_COL)
        .agg(
            *to_named_columns(
                cbg_count="count(*)", lost_population="sum(insurance_universe)"
            )
        )
    )
    county_totals = _flag_matching_counties(
        county_totals, counties, LOOKUP_COUNTY_CODE, "listed", spread_by=YEAR_COL
    )
    county_totals = _flag_matching_counties(
        county_totals, counties, PADDED_LOOKUP_COUNTY_CODE, "padded", spread_by=YEAR_COL
    )
    return (
        county_totals.filter("listed IS NULL")
        .select("*", *to_named_columns(fixed_by_padding="padded IS NOT NULL"))
        .drop("listed", "padded")
    )


def vintage_overlap(
    vintages: Vintages, geography: DataFrame, before_year: int, after_year: int
) -> DataFrame:
    """Count keys per state that are in both years, in only one, or missing from `geography`."""
    tables = {
        "in_before": vintages[before_year],
        "in_after": vintages[after_year],
        "on_map": geography,
    }
    flagged_keys = union_all(
        table.select(BLOCK_GROUP_COL, *to_named_columns({flag: "true"}))
        for flag, table in tables.items()
    )
    conditions = {
        "both_years": "in_before AND in_after",
        f"only_{before_year}": "NOT in_after",
        f"only_{after_year}": "NOT in_before",
        f"unmapped_{before_year}": "in_before AND NOT on_map",
        f"unmapped_{after_year}": "in_after AND NOT on_map",
    }
    return (
        flagged_keys.groupBy(BLOCK_GROUP_COL)
        .agg(*to_named_columns({flag: f"count({flag}) > 0" for flag in tables}))
        .filter("in_before OR in_after")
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


def _flag_matching_counties(
    df: DataFrame, counties: DataFrame, code_expr: Sql, flag_col: str, spread_by: str
) -> DataFrame:
    """Add `flag_col`: true if `county_code` matches `code_expr` for any county, otherwise null."""
    lookup_df = counties.select(
        *to_named_columns({"county_code": code_expr, flag_col: "true"})
    ).distinct()
    return join_lookup(
        df, lookup_df, on=["county_code"], spread_by=[spread_by], how="left"
    )
