"""Test logistic regression for large jobs, which must not use MLlib's cache."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from offblock.ml import inspection
from offblock.ml.classifiers import LogisticRegression
from offblock.sources.model_store import load_model, save_model
from tests.support import excess_log_loss, stop
from tests.test_training import build_design_matrix

LOG_REG_ONLY = {"log_reg": LogisticRegression()}


@pytest.fixture(autouse=True)
def every_job_is_large(monkeypatch):
    monkeypatch.setattr("offblock.ml.training.MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr(LogisticRegression, "estimator", stop)


def test_reloaded_model_minimises_log_loss_and_scores_correctly(
    spark, trainer, split, tmp_path
):
    training_set = trainer.training_set(split.train)
    save_model(spark, training_set.model(LogisticRegression()), str(tmp_path), "linear")
    model = load_model(spark, str(tmp_path), "linear")
    coefficients = (
        inspection.coefficients(spark, model).toPandas().coefficient.to_numpy()
    )
    assert excess_log_loss(coefficients, *build_design_matrix(training_set)) <= 1e-7
    for row in model.transform(split.test).collect():
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-np.dot([*row.features, 1], coefficients)))
        )
        assert row.prediction == (row.score > 0.5)


@pytest.mark.parametrize("label", [0, 1])
def test_scores_equal_label_for_single_class_training_data(trainer, split, label):
    model = trainer.fit(LogisticRegression(), split.train.where(col("label") == label))
    score_range = (
        model.transform(split.test).agg(F.min("score"), F.max("score")).first()
    )
    assert tuple(score_range) == pytest.approx((label, label), abs=1e-6)
