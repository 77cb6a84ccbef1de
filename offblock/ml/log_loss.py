"""Logistic regression for large datasets.

MLlib caches an uncompressed copy of the rows for each fit and scans it up to hundreds of times.
Newton's method minimises the same objective in about ten passes over data shared between fits.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp

from offblock.ml.newton import LinearModel, NewtonClassifier


def _log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    odds = np.exp(-np.abs(margins))
    error_prob = np.where(margins > 0, odds, 1.0) / (1 + odds)
    return (
        np.log1p(odds) + np.maximum(0.0, -margins),
        -error_prob,
        odds / (1 + odds) ** 2,
    )


class LogLossModel(LinearModel):
    """Adds the ``probability`` of each label, and its log-odds as ``rawPrediction``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = col("margin")
        positive_prob = 1 / (1 + exp(-margin))
        output_cols = {
            "rawPrediction": array_to_vector(array(-margin, margin)),
            "probability": array_to_vector(array(1 - positive_prob, positive_prob)),
        }
        return super()._transform(dataset).withColumns(output_cols).drop("margin")


class LogLossRegression(NewtonClassifier):
    """Minimises the weighted sum of log losses with L2 regularisation."""

    loss = staticmethod(_log_loss)
    model = LogLossModel
