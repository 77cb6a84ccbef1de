"""A linear support vector classifier with the squared hinge loss.

MLlib only supports the standard hinge loss, which is non-smooth and takes its optimiser hundreds
of passes over the data. The squared hinge is piecewise quadratic, so Newton's method converges in
about ten (Keerthi and DeCoste, 2005). In each pass, tasks accumulate a small Hessian.
"""

import numpy as np

from offblock.ml.newton import LinearModel, NewtonClassifier


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(0.0, 1 - margins)
    return slack * slack, -2 * slack, 2.0 * (slack > 0)


class SquaredHingeModel(LinearModel):
    """Adds a signed ``margin`` column computed from ``features``."""


class SquaredHingeSvm(NewtonClassifier):
    """Minimises the weighted sum of squared hinge losses with L2 regularisation."""

    loss = staticmethod(_squared_hinge)
    model = SquaredHingeModel
