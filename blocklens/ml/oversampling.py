"""SMOTE: oversample the minority class by interpolating between neighbors (Chawla et al., JAIR 2002)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from blocklens.config import GRAIN, HIGH_RISK, BLOCK_GROUP_COL, LOW_RISK, YEAR_COL
from blocklens.functions.draws import seeded_random, uniform
from blocklens.functions.scoring import IS_HIGH_RISK, IS_LOW_RISK
from blocklens.functions.sql import literal, to_named_columns
from blocklens.ml.features import FEATURES
from blocklens.operators.copies import COPIES_COL, explode_with_copy_number
from blocklens.operators.dealing import assign_random_splits
from blocklens.operators.neighbors import nearest_neighbors
from blocklens.sources.scratch import materialize

TRAINING_SET_COL = "training_set"
NUM_NEIGHBORS = 5

_AXES = dict(zip(("x", "y"), FEATURES, strict=True))


class _ClassDeficit(NamedTuple):
    """Synthetic rows needed: `per_row` for each row of the minority `label`, plus `left_over`."""

    label: str
    per_row: int
    left_over: int


def oversample_minority(
    examples: DataFrame, seed: int, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return the synthetic minority rows needed to balance the two classes in `examples`."""
    single_set = examples.select("*", *to_named_columns({TRAINING_SET_COL: "0"}))
    return oversample_each_set(single_set, seed, k).drop(TRAINING_SET_COL)


def oversample_each_set(
    training_sets: DataFrame, seed: int, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return synthetic rows that balance each of a small number of training sets independently.

    Each synthetic row is interpolated a random fraction (`gap`) of the way from its base row to one
    of that row's `k` nearest minority neighbors. Sets with fewer than two minority rows are skipped.
    """
    deficits = _compute_class_deficits(training_sets)
    minority_df = _with_synthetic_counts(
        _get_minority_points(training_sets, deficits), deficits, seed
    )
    base_df = nearest_neighbors(minority_df, k).filter(f"{COPIES_COL} > 0")

    sample_key = (*GRAIN, "copy_no")
    random_cols = to_named_columns(
        neighbor=f"neighbors[int({seeded_random(seed, 'neighbor', *sample_key)} % size(neighbors))]",
        gap=uniform(seed, "gap", *sample_key),
    )
    output_cols = to_named_columns(
        {
            TRAINING_SET_COL: "layer",
            BLOCK_GROUP_COL: BLOCK_GROUP_COL,
            YEAR_COL: YEAR_COL,
        },
        copy_no="int(copy_no)",
        neighbor_block_group=f"neighbor.id.{BLOCK_GROUP_COL}",
        neighbor_year=f"neighbor.id.{YEAR_COL}",
        gap="gap",
        **{
            name: f"{axis} + gap * (neighbor.{axis} - {axis})"
            for axis, name in _AXES.items()
        },
    )
    return (
        explode_with_copy_number(base_df)
        .select("*", *random_cols)
        .select(*output_cols, "risk_label")
    )


def _compute_class_deficits(training_sets: DataFrame) -> dict[int, _ClassDeficit]:
    """Return the class deficit of each imbalanced training set with at least two minority rows."""
    label_counts = to_named_columns(
        high=f"count_if({IS_HIGH_RISK})", low=f"count_if({IS_LOW_RISK})"
    )
    deficits = {}
    for set_id, high, low in (
        training_sets.groupBy(TRAINING_SET_COL).agg(*label_counts).collect()
    ):
        if high != low and min(high, low) >= 2:
            label = HIGH_RISK if high < low else LOW_RISK
            deficits[set_id] = _ClassDeficit(
                label, *divmod(abs(high - low), min(high, low))
            )
    return deficits


def _get_minority_points(
    training_sets: DataFrame, deficits: dict[int, _ClassDeficit]
) -> DataFrame:
    """Return each training set's minority rows as points, with the set ID as `layer`."""
    is_minority = " OR ".join(
        f"{TRAINING_SET_COL} = {set_id} AND risk_label = {literal(deficit.label)}"
        for set_id, deficit in deficits.items()
    )
    point_cols = to_named_columns(
        _AXES, layer=TRAINING_SET_COL, id=f"struct({BLOCK_GROUP_COL}, {YEAR_COL})"
    )
    return materialize(
        training_sets.filter(is_minority or "false").select(
            *GRAIN, "risk_label", *point_cols
        )
    )


def _with_synthetic_counts(
    minority_df: DataFrame, deficits: dict[int, _ClassDeficit], seed: int
) -> DataFrame:
    """Distribute each set's deficit evenly across its rows, assigning the remainder at random."""

    def get_remainder_cutoff(layer: str, _size: int) -> list[int]:
        return [deficits[int(layer)].left_over]

    split_index = assign_random_splits(
        minority_df,
        "layer",
        seeded_random(seed, "copies", *GRAIN),
        cut_after=get_remainder_cutoff,
    )
    base_counts = (
        f"if(layer = {set_id}, {deficit.per_row}L, 0L)"
        for set_id, deficit in deficits.items()
    )
    return minority_df.select(
        "*",
        *to_named_columns(
            {COPIES_COL: " + ".join([f"bigint({split_index} = 0)", *base_counts])}
        ),
    )
