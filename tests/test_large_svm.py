"""Test linear SVM training for large jobs."""

from dataclasses import replace

import pytest

from offblock.ml.classifiers import LinearSvm
from offblock.ml.squared_hinge import SquaredHingeSvm
from tests.support import physical_plan, stop


def test_large_fit_skips_vector_conversion_and_yields_same_coefficients(
    trainer, split, monkeypatch
):
    training_set = trainer.training_set(split.train)
    svm = LinearSvm(max_iterations=3)
    plans, original_fit = [], SquaredHingeSvm.fit

    def spy_fit(estimator, df):
        plans.append(physical_plan(df))
        return original_fit(estimator, df)

    monkeypatch.setattr(SquaredHingeSvm, "fit", spy_fit)
    expected = training_set.fit(svm)
    actual = replace(training_set, is_large=True).fit(svm)
    assert ["UDF" in plan for plan in plans] == [True, False]
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray()
    )
    assert actual.intercept == pytest.approx(expected.intercept)


def test_fit_on_packed_rows_yields_same_coefficients(trainer, split, monkeypatch):
    expected = trainer.training_set(split.train).fit(LinearSvm())
    monkeypatch.setattr("offblock.ml.training.MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr(SquaredHingeSvm, "fit", stop)
    actual = trainer.training_set(split.train).fit(LinearSvm())
    assert actual.getOrDefault("terms") == pytest.approx(expected.getOrDefault("terms"))
