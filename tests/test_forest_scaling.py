"""How forests share the cluster, and how their rows are laid out."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from blocklens.config import GRAIN
from blocklens.ml import forest
from blocklens.ml.oversampling import oversample_minority
from blocklens.operators.staging import union_all
from blocklens.session import in_parallel
from tests.support import executed_plan, collect_tuples


@pytest.fixture
def examples(spark, monkeypatch):
    """Rows in two folds. While they are in use, a fit returns the rows that it was given."""

    def given_rows(_classifier, rows):
        return [rows]

    monkeypatch.setattr(RandomForestClassifier, "fit", given_rows)
    monkeypatch.setattr(forest, "discard", lambda *tables: None)
    return spark.range(200, numPartitions=2).selectExpr(
        "string(id) AS census_block_group",
        "2019 AS acs_year",
        "double(id) AS log_median_income",
        "id % 7 / 7 AS pct_under_25k",
        "if(id < 40, 'High Risk', 'Low Risk') AS risk_label",
        "int(1 + id % 2) AS fold",
    )


def test_large_fits_take_turns_with_larger_partitions_and_all_rows(
    examples, monkeypatch
):
    turns = []

    def noting_fits(spark, action, folds):
        if action.__name__ == "fit":
            turns.append(folds)
        return in_parallel(spark, action, folds)

    monkeypatch.setattr(forest, "in_parallel", noting_fits)
    monkeypatch.setattr(forest, "MAX_ROWS_FITTED_AT_ONCE", 700)
    monkeypatch.setattr(forest, "ROWS_PER_PARTITION", 10)
    monkeypatch.setattr(forest, "AMPLE_PARTITIONS", 3)
    monkeypatch.setattr(forest, "MAX_ROWS_PER_PARTITION", 100)
    fits = forest.fit_forests(examples, [forest.NO_FOLD, 1, 2])
    assert turns == [[forest.NO_FOLD, 1], [2]]
    layouts = [(rows.count(), rows.rdd.getNumPartitions()) for (rows,) in fits.values()]
    assert layouts == [(320, 4), (160, 3), (160, 3)]


def test_training_rows_are_placed_by_their_keys_without_carrying_them(
    examples, monkeypatch
):
    monkeypatch.setattr(forest, "ROWS_PER_PARTITION", 64)
    (rows,) = forest.fit_forest(examples, seed=1)
    assert "census_block_group" not in executed_plan(rows)

    by_key = union_all([examples, oversample_minority(examples, 1)]).repartition(
        5, *GRAIN, "gap"
    )
    expected = collect_tuples(
        by_key.selectExpr("spark_partition_id()", "log_median_income")
    )
    found = rows.selectExpr("spark_partition_id()", "features").collect()
    assert sorted((partition, features[0]) for partition, features in found) == expected
