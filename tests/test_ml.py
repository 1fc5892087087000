"""Tests for the ML stage, using brute-force reference results and held-out data."""

import json

import numpy as np
import pytest

from blocklens.ml import jobs, splits
from blocklens.ml.clusters import outcome_clusters
from blocklens.ml.explanation import explain
from blocklens.ml.forest import Forest, ForestSettings, fit_forest, fit_forests, predict
from blocklens.ml.logistic import fit_logistic, labels_overlap, predict_logistic
from blocklens.ml.oversampling import oversample_minority
from tests.census_data import dirty_census
from tests.support import make_df, run_spec, collect_tuples

GRAIN = ["census_block_group", "acs_year"]
FEATURES = ["log_median_income", "pct_under_25k"]
SMALL_FOREST = ForestSettings(trees=5, depth=4)


def make_examples(spark, high_risk, low_risk):
    """Build a labelled feature DataFrame from high-risk and low-risk points."""
    labelled = [(*p, "High Risk") for p in high_risk] + [
        (*p, "Low Risk") for p in low_risk
    ]
    schema = """census_block_group string, acs_year int, log_median_income double,
        pct_under_25k double, risk_label string"""
    return make_df(
        spark, schema, [(f"k{n:04}", 2019, *row) for n, row in enumerate(labelled)]
    )


@pytest.fixture(scope="module")
def clouds(spark):
    rng = np.random.default_rng(1)
    high = rng.normal([10, 0.5], 0.3, (40, 2))
    low = rng.normal([10.6, 0.2], 0.3, (160, 2))
    return make_examples(spark, high.tolist(), low.tolist())


def with_features(df, source):
    features = run_spec("model_features", source).to_pandas()
    return df.toPandas().merge(
        features, on=[*GRAIN, "risk_label"], validate="one_to_one"
    )


def auc(pdf, score_col):
    """Compute ROC AUC by comparing every positive-negative pair."""
    is_high = (pdf.risk_label == "High Risk").to_numpy()
    scores = pdf[score_col].to_numpy()
    return (np.sign(scores[is_high, None] - scores[~is_high]).mean() + 1) / 2


def assert_consistent_predictions(predictions, within=()):
    assert predictions.high_risk_probability.between(0, 1).all()
    predicted_high = predictions.predicted_label == "High Risk"
    assert (predicted_high == (predictions.high_risk_probability > 0.5)).all()
    assert (
        predictions.groupby([*within, *FEATURES]).high_risk_probability.nunique().max()
        == 1
    )


def test_split_is_exactly_stratified_and_grouped_by_block_group(spark, awkward):
    pdf = with_features(jobs.stratified_split(spark, awkward), awkward)
    assert len(pdf) == run_spec("model_features", awkward).num_rows
    groups = pdf.groupby("census_block_group")
    assert groups.data_split.nunique().max() == 1
    assert (groups.risk_label.transform("min") == pdf.stratum).all()
    for _, stratum in groups.first().groupby("stratum"):
        assert (stratum.data_split == "test").sum() == round(0.2 * len(stratum))


def test_split_depends_on_seed_but_not_partitioning(clouds):
    def split(df, seed):
        return collect_tuples(
            splits.stratified_split(splits.with_strata(df), 0.2, seed)
        )

    assert split(clouds, 1) == split(clouds.repartition(7), 1) != split(clouds, 2)


def test_oversampling_balances_classes_and_interpolates_nearest_neighbors(
    spark, sample
):
    synthetic = jobs.oversample_minority(spark, sample).toPandas()
    original = run_spec("model_features", sample).to_pandas().set_index(GRAIN)
    minority = original[original.risk_label == "High Risk"][FEATURES]
    assert len(synthetic) == len(original) - 2 * len(minority)
    assert set(synthetic.risk_label) == {"High Risk"}
    copy_numbers = synthetic.groupby(GRAIN).copy_no.apply(sorted)
    assert all(actual == list(range(1, len(actual) + 1)) for actual in copy_numbers)
    assert len(copy_numbers) == len(minority) and np.ptp(copy_numbers.map(len)) <= 1

    base = minority.loc[list(zip(synthetic.census_block_group, synthetic.acs_year))]
    neighbor = minority.loc[
        list(zip(synthetic.neighbor_block_group, synthetic.neighbor_year))
    ]
    assert (base.index != neighbor.index).all()
    base, delta = base.to_numpy(), neighbor.to_numpy() - base.to_numpy()
    assert synthetic[FEATURES].to_numpy() == pytest.approx(
        base + synthetic[["gap"]].to_numpy() * delta
    )
    distances = np.linalg.norm(base[:, None] - minority.to_numpy(), axis=2)
    neighbor_ranks = (distances < np.linalg.norm(delta, axis=1)[:, None]).sum(
        axis=1
    ) - 1
    assert np.bincount(neighbor_ranks) / len(synthetic) == pytest.approx(
        [0.2] * 5, abs=0.03
    )
    assert np.quantile(synthetic.gap, [0, 0.25, 0.5, 1]) == pytest.approx(
        [0, 0.25, 0.5, 1], abs=0.03
    )


@pytest.mark.parametrize(
    ("high", "low", "labels"),
    [
        (1, 9, []),
        (4, 4, []),
        (0, 0, []),
        (2, 9, ["High Risk"] * 7),
        (9, 7, ["Low Risk"] * 2),
    ],
)
def test_oversampling_edge_cases(spark, high, low, labels):
    df = make_examples(
        spark, [(1.0, 1.0)] * high, [(float(n), 0.0) for n in range(low)]
    )
    assert [
        row[-1] for row in collect_tuples(oversample_minority(df, seed=1))
    ] == labels


def test_classifier_generalises_to_held_out_data(spark, large, tmp_path):
    pdf = with_features(
        jobs.train_risk_classifier(spark, large, target=str(tmp_path)), large
    )
    assert len(pdf) == run_spec("model_features", large).num_rows
    assert_consistent_predictions(pdf)
    test_pdf = pdf[pdf.data_split == "test"]
    assert (
        auc(test_pdf, "high_risk_probability") > auc(test_pdf, "pct_under_25k") - 0.02
    )
    correct_by_label = (test_pdf.predicted_label == test_pdf.risk_label).groupby(
        test_pdf.risk_label
    )
    assert correct_by_label.mean().min() > 0.7

    metrics = json.loads((tmp_path / "reports" / "risk_forest.json").read_text())
    assert metrics["test"]["auc"] == pytest.approx(
        auc(test_pdf, "high_risk_probability")
    )
    assert metrics["test"]["true_positives"] == correct_by_label.sum()["High Risk"]
    assert list(metrics["cross_validation"]["fold_auc"]) == list("12345")

    model_path = str(tmp_path / "models" / "risk_forest")
    explanations = jobs.explain_risk_predictions(
        spark, large, saved_forest=model_path
    ).toPandas()
    joined = pdf.merge(explanations, on=GRAIN)
    assert len(joined) == 2 * len(pdf)
    assert (joined.high_risk_probability_x == joined.high_risk_probability_y).all()


def test_cross_validation_assigns_balanced_folds_and_reports_auc(
    spark, sample, tmp_path
):
    predictions = jobs.cross_validate_classifier(spark, sample, target=str(tmp_path))
    pdf = with_features(predictions, sample)
    assert len(pdf) == run_spec("model_features", sample).num_rows
    assert_consistent_predictions(pdf, within=["fold"])
    groups = pdf.groupby("census_block_group")
    assert groups.fold.nunique().max() == 1
    for _, stratum in groups[["risk_label", "fold"]].min().groupby("risk_label"):
        assert np.ptp(np.bincount(stratum.fold, minlength=6)[1:]) <= 1

    fold_auc = {
        str(n): auc(fold, "high_risk_probability") for n, fold in pdf.groupby("fold")
    }
    metrics = json.loads((tmp_path / "reports" / "cross_validation.json").read_text())
    assert metrics["fold_auc"] == pytest.approx(fold_auc)
    assert metrics["mean_auc"] > auc(pdf, "pct_under_25k") - 0.05


def test_saved_forest_scores_next_vintage(spark, large, tmp_path):
    pdf = with_features(
        jobs.score_new_vintage(spark, large, target=str(tmp_path)), large
    )
    features = run_spec("model_features", large).to_pandas()
    assert set(pdf.acs_year) == {2020} and len(pdf) == (features.acs_year == 2020).sum()
    assert_consistent_predictions(pdf)
    assert auc(pdf, "high_risk_probability") > auc(pdf, "pct_under_25k") - 0.02
    assert Forest.load(str(tmp_path / "models" / "risk_forest_2019")).numFeatures == 2


def test_forest_is_independent_of_held_out_rows_and_partitioning(clouds):
    folds_df = clouds.selectExpr(
        "*", "1 + int(right(census_block_group, 1)) % 2 AS fold"
    )
    cv_forest = fit_forests(folds_df, [1, 2], SMALL_FOREST)[2]
    train_only_forest = fit_forest(
        folds_df.where("fold = 1").repartition(5), SMALL_FOREST
    )
    assert collect_tuples(predict(cv_forest, clouds)) == collect_tuples(
        predict(train_only_forest, clouds)
    )


def test_forest_separates_classes_with_narrow_margin(spark):
    high, low = (
        [(start + n / 1e5, 0.5) for n in range(30)] for start in (10.001, 10.002)
    )
    examples = make_examples(spark, high[:20], low)
    predictions = predict(fit_forest(examples), examples).toPandas()
    assert (predictions.predicted_label == predictions.risk_label).all()


def test_scored_year_does_not_leak_into_training(spark, tmp_path):
    census, trees = dirty_census(size=200), []
    for run in ("before", "after"):
        source = census.write(tmp_path / run)
        target = tmp_path / f"{run}-out"
        jobs.score_new_vintage(spark, source, target=str(target), settings=SMALL_FOREST)
        forest = Forest.load(str(target / "models" / "risk_forest_2019"))
        trees.append(forest.toDebugString.splitlines()[1:])
        for row in census.rows["cbg_b23_2020"]:
            row["b23025e5"] = row["b23025e2"]
    assert trees[0] == trees[1] and len(trees[0]) > 20


@pytest.mark.parametrize(
    ("high", "low", "expected"), [(0, 30, 0.0), (30, 0, 1.0), (0, 0, 0.5)]
)
def test_forest_handles_single_class_or_empty_training_data(
    spark, clouds, high, low, expected
):
    points = [(n / 3, 0.5) for n in range(30)]
    forest = fit_forest(make_examples(spark, points[:high], points[:low]), SMALL_FOREST)
    assert set(predict(forest, clouds).toPandas().high_risk_probability) == {expected}
    assert explain(forest, clouds).toPandas().contribution.abs().max() < 1e-12


def test_shapley_values_match_brute_force(spark, clouds):
    forest = fit_forest(clouds, SMALL_FOREST)
    points = clouds.toPandas().sort_values("census_block_group")[FEATURES].to_numpy()
    pairs = [
        (i, j, a[0], b[1]) for i, a in enumerate(points) for j, b in enumerate(points)
    ]
    grid = make_df(
        spark, "i int, j int, log_median_income double, pct_under_25k double", pairs
    )
    predictions = predict(forest, grid).toPandas()
    probs = predictions.pivot(
        index="i", columns="j", values="high_risk_probability"
    ).to_numpy()
    marginals = dict(zip(FEATURES, (probs.mean(axis=1), probs.mean(axis=0))))

    actual = explain(forest, clouds).toPandas().sort_values("census_block_group")
    assert actual.base_probability.to_numpy() == pytest.approx(probs.mean())
    for feature, other in (FEATURES, FEATURES[::-1]):
        expected = (
            marginals[feature] - probs.mean() + probs.diagonal() - marginals[other]
        ) / 2
        feature_pdf = actual[actual.feature == feature]
        assert feature_pdf.contribution.to_numpy() == pytest.approx(expected)
        assert feature_pdf.mean_abs_contribution.to_numpy() == pytest.approx(
            np.abs(expected).mean()
        )
    assert actual.sort_values(
        "feature_rank"
    ).mean_abs_contribution.is_monotonic_decreasing


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_logistic_fit_matches_maximum_likelihood_estimate(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    pdf = with_features(
        jobs.risk_logistic_fit(spark, source, target=str(tmp_path)), source
    )
    design = np.column_stack([np.ones(len(pdf)), pdf[FEATURES]])
    is_high = (pdf.risk_label == "High Risk").to_numpy()
    coefficients = np.zeros(3)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * fitted * (1 - fitted) @ design
        coefficients += np.linalg.solve(hessian, design.T @ (is_high - fitted))
    assert pdf.high_risk_probability.to_numpy() == pytest.approx(fitted, rel=1e-6)
    report = json.loads((tmp_path / "reports" / "risk_logistic.json").read_text())
    assert list(report["coefficients"].values()) == pytest.approx(
        coefficients, rel=1e-5
    )


SQUARE = [(0, 0), (0, 2), (2, 0), (2, 2)]
RING = [(np.cos(angle), np.sin(angle)) for angle in np.linspace(0, 6.28, 200)]


@pytest.mark.parametrize(
    ("high", "low", "overlap"),
    [
        pytest.param([(1, 1)], SQUARE, True, id="inside"),
        pytest.param([(3, 1)], SQUARE, False, id="outside"),
        pytest.param([(2, 1)], SQUARE, False, id="on an edge"),
        pytest.param([(2, 2), (3, 5)], SQUARE, False, id="shared corner"),
        pytest.param([(0, 0), (2, 2)], [(0, 2), (2, 0)], True, id="crossing"),
        pytest.param([(1, 1)], [(0, 0), (2, 2)], True, id="between on a line"),
        pytest.param(
            [(2, 2), (3, 3)], [(0, 0), (2, 2)], False, id="touching on a line"
        ),
        pytest.param([(1, 1)], [(1, 1)] * 3, True, id="one point"),
        pytest.param([], SQUARE, False, id="one label"),
        pytest.param([(0.92, 0.38)], RING, True, id="just inside a ring"),
        pytest.param([(0.93, 0.385)], RING, False, id="just outside a ring"),
    ],
)
def test_logistic_fit_requires_class_overlap(spark, high, low, overlap):
    df = make_examples(spark, high, low)
    assert labels_overlap(df) == overlap
    probabilities = [
        row[-1] for row in collect_tuples(predict_logistic(fit_logistic(df), df))
    ]
    if overlap:
        assert sum(probabilities) == pytest.approx(len(high), rel=1e-5)
    else:
        assert set(probabilities) == {None}


def assert_nearest_centroid(clustered, fact, clusters):
    pdf = clustered.toPandas().merge(
        fact.drop_duplicates(GRAIN), on=GRAIN, validate="one_to_one"
    )
    assert len(pdf) == len(fact.drop_duplicates(GRAIN))
    rates = pdf[["unemployment_rate_pct", "rent_burden_rate_pct", "uninsured_rate_pct"]]
    points = rates.fillna(0) / [30, 80, 50]
    centers = (
        pdf.filter(regex="^cluster_id|^center_")
        .drop_duplicates()
        .set_index("cluster_id")
    )
    assert sorted(centers.index) == list(range(clusters))
    centers = centers.sort_index().to_numpy()
    assert (
        np.linalg.norm(points.groupby(pdf.cluster_id).mean() - centers, axis=1).max()
        < 0.01
    )
    distances = np.linalg.norm(points.to_numpy()[:, None] - centers, axis=2)
    assert (
        distances[range(len(pdf)), pdf.cluster_id] <= distances.min(axis=1) + 1e-9
    ).all()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clusters_converge_to_kmeans_fixed_point(spark, request, tables):
    source = request.getfixturevalue(tables)
    fact = run_spec("scored_fact", source).to_pandas()
    assert_nearest_centroid(jobs.outcome_clusters(spark, source), fact, clusters=5)


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (7, 5)])
def test_no_empty_clusters_with_few_closely_spaced_points(spark, distinct, clusters):
    schema = """census_block_group string, acs_year int, unemployment_rate_pct double,
        rent_burden_rate_pct double, uninsured_rate_pct double"""
    rows = [(f"k{n}", 2019, 0.1 + n % distinct / 100, None, 0.7) for n in range(50)]
    fact = make_df(spark, schema, rows)
    assert_nearest_centroid(
        outcome_clusters(fact, k=5, seed=1), fact.toPandas(), clusters
    )


@pytest.mark.parametrize(
    "job",
    [jobs.train_risk_classifier, jobs.explain_risk_predictions, jobs.outcome_clusters],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
