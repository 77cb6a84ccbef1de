"""Test folds, fitted features and classifiers using brute-force references and held-out metrics."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from offblock.ml import inspection
from offblock.ml.classifiers import (
    DecisionTree,
    RandomForest,
    LinearSvm,
    LogisticRegression,
)
from offblock.ml.decisions import Decision, with_threshold
from offblock.ml.stages import FunctionStage
from offblock.ml.training import MAX_ROWS_PER_PARTITION, get_num_training_partitions
from offblock.ml.validation import CrossValidation
from offblock.operators.checks import InputValidationError
from offblock.plans.features import ALL_FEATURES, build_flight_trainer
from offblock.plans.models import score_flights
from offblock.plans.rules import DELAY_CAUSES
from offblock.plans.splits import build_modelling_split
from offblock.queries import features
from offblock.sources.model_store import load_model, save_model
from offblock.sources.tables import load_table
from offblock.sources.workspace import checkpoint
from tests.support import (
    assert_same_rows,
    excess_log_loss,
    pair_counting_auc,
    physical_plan,
    sample_dir,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def training(trainer, split):
    return trainer.training_set(split.train)


def select_feature_arrays(df):
    return df.select("flight_id", vector_to_array(col("features")).alias("values"))


def build_design_matrix(training):
    """Return the scaled features with an intercept column, the -1/+1 labels and the weights."""
    rows = training.learning.collect()
    matrix = np.array([[*row.features, 1.0] for row in rows])
    return (
        matrix,
        np.array([2 * row.label - 1 for row in rows]),
        np.array([r.weight for r in rows]),
    )


class TestAssignments:
    @pytest.fixture(params=["sample", "odd"])
    def data_dir(self, request, odd_dir):
        return odd_dir if request.param == "odd" else sample_dir("sf0.01")

    @pytest.fixture
    def train(self, data_dir):
        return run_reference_sql(data_dir, "training_flights").to_pandas()

    def test_folds_have_exact_sizes_and_ignore_id_order(self, spark, data_dir, train):
        folds_pdf = features.stratified_folds(spark, data_dir).toPandas()
        assert (
            len(folds_pdf.merge(train, on=["flight_id", "label"]))
            == len(folds_pdf)
            == len(train)
        )
        for _, class_pdf in folds_pdf.groupby("label"):
            assert Counter(class_pdf.fold) == {
                fold: (len(class_pdf) + 2 - fold) // 3 for fold in range(3)
            }
        assert abs(folds_pdf.flight_id.rank().corr(folds_pdf.fold)) < 3 / np.sqrt(
            len(folds_pdf)
        )

    def test_halving_samples_triple_in_size_and_preserve_class_balance(
        self, spark, data_dir, train
    ):
        assignments_pdf = features.halving_samples(spark, data_dir).toPandas()
        assert sorted(assignments_pdf.flight_id) == sorted(train.flight_id)
        for round_idx in range(4):
            sample_pdf = assignments_pdf[assignments_pdf.first_round <= round_idx]
            size = len(train) // 27 * 3**round_idx
            assert len(sample_pdf) == size
            assert sample_pdf.label.sum() == int(size * train.label.mean() + 0.5)

    def test_out_of_fold_means_use_only_other_folds(self, spark, data_dir, train):
        result_pdf = (
            features.out_of_fold_means(spark, data_dir)
            .toPandas()
            .merge(train, on="flight_id")
        )
        assert len(result_pdf) == len(train)
        delay_col_by_key = {
            "origin": "dep_delay",
            "dest": "arr_delay",
            "tail_num": "dep_delay",
        }
        for fold, fold_pdf in result_pdf.groupby("fold"):
            for key, delay in delay_col_by_key.items():
                expected = fold_pdf[key].map(
                    result_pdf[result_pdf.fold != fold].groupby(key)[delay].mean()
                )
                np.testing.assert_allclose(
                    fold_pdf[f"{key}_mean_{delay}"], expected.fillna(0)
                )


def test_jointly_fitted_fold_features_match_standalone_fit(spark, odd_dir):
    trainer = build_flight_trainer(load_table(spark, odd_dir, "airport_types"))
    train_df = build_modelling_split(load_table(spark, odd_dir, "flights")).train
    validation = CrossValidation.prepare(trainer, train_df)
    assert (
        sum(fold.held_out.count() for fold in validation.folds) == validation.whole.size
    )

    fold = validation.folds[1]
    standalone_model = trainer.features.fit(
        train_df.join(fold.learning, "flight_id", "left_semi")
    )
    expected = dict(
        select_feature_arrays(standalone_model.transform(train_df)).collect()
    )
    for actual in (
        fold.learning.union(fold.held_out),
        fold.features.transform(train_df),
    ):
        actual = dict(select_feature_arrays(actual).collect())
        assert actual == {
            key: pytest.approx(values) for key, values in expected.items()
        }

    weight_per_label = fold.learning.groupBy("label").agg(F.sum("weight")).collect()
    assert dict(weight_per_label) == pytest.approx({0: fold.size / 2, 1: fold.size / 2})


def test_logistic_regression_loss_matches_newton_optimum(spark, training):
    coefs_pdf = inspection.coefficients(
        spark, training.model(LogisticRegression())
    ).toPandas()
    assert coefs_pdf.feature.tolist() == [*ALL_FEATURES, "intercept"]
    assert (
        excess_log_loss(
            coefs_pdf.coefficient.to_numpy(), *build_design_matrix(training)
        )
        <= 1e-5
    )


def test_svm_converges_to_zero_gradient(spark, training, split):
    matrix, labels, weights = build_design_matrix(training)
    model = training.model(LinearSvm())
    coefs = inspection.coefficients(spark, model).toPandas().coefficient.to_numpy()
    slack = np.maximum(0, 1 - labels * (matrix @ coefs))
    gradient = np.append(coefs[:-1], 0) - 2 * matrix.T @ (weights * labels * slack)
    assert np.abs(gradient).max() < 1e-3 * len(matrix)

    for row in model.transform(split.test).collect():
        assert row.score == pytest.approx(np.dot([*row.features, 1], coefs))
        assert row.prediction == (row.score > 0)


@pytest.mark.parametrize("kind", [LogisticRegression, LinearSvm])
def test_l2_penalty_gradient_cancels_loss_gradient(spark, training, kind):
    matrix, labels, weights = build_design_matrix(training)
    coefs_pdf = inspection.coefficients(
        spark, training.model(kind(penalty=30.0))
    ).toPandas()
    coefs = coefs_pdf.coefficient.to_numpy()
    margins = labels * (matrix @ coefs)
    slopes = (
        2 * np.maximum(0, 1 - margins)
        if kind is LinearSvm
        else 1 / (1 + np.exp(margins))
    )
    neg_gradient = matrix.T @ (weights * labels * slopes)
    assert 30 * coefs[:-1] == pytest.approx(
        neg_gradient[:-1], abs=0.01 * np.abs(neg_gradient).max()
    )


def test_tree_does_not_split_nodes_below_min_split(training):
    assert training.fit(DecisionTree(min_split=training.size + 2)).depth == 0


def test_saved_forest_single_row_and_batch_scores_match(
    spark, training, split, tmp_path
):
    model = training.model(RandomForest(trees=20))
    scored_pdf = score_flights(model, split.test).toPandas()
    assert pair_counting_auc(scored_pdf.label, scored_pdf.score) > 0.88
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()

    importances_pdf = inspection.get_feature_importances(spark, model).toPandas()
    assert importances_pdf.importance.sum() == pytest.approx(1)
    assert importances_pdf.set_index("place").feature[1] in DELAY_CAUSES

    save_model(spark, model, str(tmp_path), "forest")
    loaded_model = PipelineModel.load(str(tmp_path / "models" / "forest"))
    assert_same_rows(
        score_flights(loaded_model, split.test), score_flights(model, split.test)
    )
    single_row = score_flights(loaded_model, split.test.limit(1)).first()
    assert (
        single_row.score
        == scored_pdf.set_index("flight_id").score[single_row.flight_id]
    )


def test_forest_is_independent_of_input_partitioning(trainer, training, split):
    forest = RandomForest(trees=3, max_depth=3)
    repartitioned_model = trainer.fit(forest, split.train.repartition(5, "dest"))
    expected_df = score_flights(training.model(forest), split.test)
    assert_same_rows(score_flights(repartitioned_model, split.test), expected_df)


def test_forest_is_independent_of_core_count(spark, trainer, monkeypatch):
    def train_and_score(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        train_df, test_df = build_modelling_split(
            load_table(spark, sample_dir("sf0.01"), "flights")
        )
        training = trainer.training_set(train_df)
        assert training.learning.rdd.getNumPartitions() == 4
        return score_flights(
            training.model(RandomForest(trees=5, max_depth=6)), test_df
        ).toArrow()

    assert train_and_score(2).sort_by("flight_id") == train_and_score(5).sort_by(
        "flight_id"
    )


def test_partition_count_scales_with_training_set_size():
    assert [
        get_num_training_partitions(num_rows) for num_rows in (1, 2000, 111_000)
    ] == [1, 2, 8]
    assert get_num_training_partitions(10**11) == 10**11 / MAX_ROWS_PER_PARTITION


def test_max_depth_and_max_bins_are_passed_to_tree_models(training):
    tree = training.fit(DecisionTree(max_depth=2, max_bins=4))
    assert (tree.depth, tree.getMaxBins()) == (2, 4)
    forest = training.fit(RandomForest(trees=2, max_depth=20, max_bins=64))
    assert forest.getMaxBins() == 64
    assert max(t.depth for t in forest.trees) > 12


def test_cross_validation_fits_share_one_checkpoint(trainer, split, monkeypatch):
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr("offblock.ml.training.checkpoint", checkpoint_spy)
    validation = CrossValidation.prepare(trainer, split.train)
    assert len(checkpointed_dfs) == 1
    for training in (validation.whole, *validation.folds):
        plan = physical_plan(training.learning)
        assert "Generate" not in plan and "Exchange" not in plan


def test_saved_model_preserves_threshold_and_hyperparameters(
    spark, training, split, tmp_path
):
    tree = DecisionTree(max_depth=3, max_bins=8)
    save_model(spark, with_threshold(training.model(tree), 0.1), str(tmp_path), "tree")
    loaded_model = load_model(spark, str(tmp_path), "tree")
    decision = Decision.of(loaded_model)
    assert (decision.classifier, decision.fit_rows, decision.threshold) == (
        tree,
        training.size,
        0.1,
    )
    scored_pdf = score_flights(loaded_model, split.test).toPandas()
    assert scored_pdf.score.between(0.1, 0.5).any()
    assert (scored_pdf.prediction == (scored_pdf.score > 0.1)).all()


def test_single_class_training_set_produces_usable_models(trainer, split):
    training = trainer.training_set(split.train.where("label = 0"))
    for classifier in (
        LogisticRegression(),
        LinearSvm(),
        DecisionTree(),
        RandomForest(trees=2),
    ):
        scored_df = training.scorer(classifier).transform(training.learning)
        assert scored_df.agg(count("score"), F.max("prediction")).first() == (
            training.size,
            0,
        )


def test_rejects_empty_training_set(trainer, split):
    with pytest.raises(InputValidationError, match="no rows"):
        trainer.training_set(split.train.limit(0))


def test_function_stage_rejects_non_importable_function():
    with pytest.raises(ValueError, match="cannot be saved"):
        FunctionStage(table_function=lambda df: df)
