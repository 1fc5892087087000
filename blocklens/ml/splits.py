"""Stratified random splits that keep all years of a block group in the same split.

A block group is in the high-risk stratum if it has that label in any year. Split sizes are exact
within each stratum, and assignments depend only on the seed and the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blocklens.config import HIGH_RISK, BLOCK_GROUP_COL, LOW_RISK, YEAR_COL
from blocklens.functions.draws import seeded_random
from blocklens.functions.scoring import IS_HIGH_RISK
from blocklens.functions.sql import Sql, case_when, to_named_columns
from blocklens.operators.dealing import assign_random_splits
from blocklens.sources.scratch import materialize

IS_TRAINING = "data_split = 'train'"
IS_TEST = "data_split = 'test'"


def with_strata(examples: DataFrame) -> DataFrame:
    """Add `stratum` and `is_first_year` (true once per block group), and materialize the result."""
    block_group_window = f"OVER (PARTITION BY {BLOCK_GROUP_COL})"
    columns = to_named_columns(
        stratum=case_when(
            {HIGH_RISK: f"max({IS_HIGH_RISK}) {block_group_window}"}, otherwise=LOW_RISK
        ),
        is_first_year=f"{YEAR_COL} = min({YEAR_COL}) {block_group_window}",
    )
    return materialize(examples.select("*", *columns))


def stratified_split(
    stratified_df: DataFrame, test_fraction: float, seed: int
) -> DataFrame:
    """Add `data_split` (`train` or `test`) to the output of `with_strata`."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test fraction must be from 0 to 1, but is {test_fraction}"
        )
    split_index = _split_block_groups(
        stratified_df, [test_fraction], seeded_random(seed, "split", BLOCK_GROUP_COL)
    )
    return stratified_df.select(
        "*", *to_named_columns(data_split=f"if({split_index} = 0, 'test', 'train')")
    )


def stratified_folds(stratified_df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add `fold` (1 to `num_folds`) to the output of `with_strata`."""
    if num_folds < 2:
        raise ValueError(
            f"Cross-validation needs at least two folds, but got {num_folds}"
        )
    cumulative_fractions = [fold / num_folds for fold in range(1, num_folds)]
    split_index = _split_block_groups(
        stratified_df,
        cumulative_fractions,
        seeded_random(seed, "fold", BLOCK_GROUP_COL),
    )
    return stratified_df.select("*", *to_named_columns(fold=f"1 + {split_index}"))


def _split_block_groups(
    stratified_df: DataFrame, cumulative_fractions: Sequence[float], random_expr: Sql
) -> Sql:
    def get_cutoffs(_stratum: str, size: int) -> list[int]:
        return [round(fraction * size) for fraction in cumulative_fractions]

    return assign_random_splits(
        stratified_df.filter("is_first_year"), "stratum", random_expr, get_cutoffs
    )
