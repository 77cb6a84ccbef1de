"""Test that binned kernel density estimates (KDE) stay within their error bound of the exact KDE."""

import numpy as np
import pyarrow as pa
import pytest
from offblock.queries import evaluation
from tests.support import read_pandas_table, sample_dir


def max_density_error(curve, values):
    """Return the maximum absolute error against the exact KDE, in units of 1 / bandwidth."""
    curve = curve.sort_values("point")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    np.testing.assert_allclose(curve.bandwidth, bandwidth, rtol=1e-6)
    np.testing.assert_allclose(curve.score, grid, rtol=1e-9, atol=1e-11)
    kernels = np.exp(
        -0.5 * ((curve.score.to_numpy()[:, None] - values) / bandwidth) ** 2
    )
    assert (curve.density >= 0).all()
    return np.abs(
        curve.density * bandwidth - kernels.mean(axis=1) / np.sqrt(2 * np.pi)
    ).max()


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_score_density_is_within_error_bound_for_each_model(spark, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else sample_dir("sf0.01")
    scores = (
        read_pandas_table(data_dir, "flight_scores")
        .dropna(subset="score")
        .groupby("model")
        .score
    )
    curves = evaluation.approx_score_density(spark, data_dir).toPandas()
    assert set(curves.model) == {
        model for model, model_scores in scores if model_scores.nunique() > 1
    }
    for model, curve in curves.groupby("model"):
        values = scores.get_group(model).to_numpy()
        assert set(curve.scored_rows) == {len(values)}
        assert max_density_error(curve, values) <= 1e-4


def test_score_density_is_empty_for_empty_input(spark, empty_dir):
    assert evaluation.approx_score_density(spark, empty_dir).isEmpty()
