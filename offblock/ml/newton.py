"""L2-regularised linear classifiers, fitted by Newton's method in about ten passes over the data.

In each pass, tasks accumulate the loss, its gradient and a small Hessian. Nothing is cached.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasMaxIter, HasTol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from offblock.ml.packed_rows import Examples, Matrices
from offblock.ml.persistence import StagePersistenceMixin
from offblock.shipping import register_pickle_by_value

# Maps margins (positive when correctly classified) to losses and their first two derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class LinearModel(Model, StagePersistenceMixin):
    """Adds a signed ``margin`` column computed from ``features``."""

    terms = Param(
        Params._dummy(), "terms", "the coefficients, followed by the intercept"
    )

    def __init__(self, terms: Sequence[float] = ()) -> None:
        super().__init__()
        self._set(terms=list(terms))

    @property
    def coefficients(self) -> DenseVector:
        """The model coefficients, one per feature."""
        return DenseVector(self.getOrDefault(self.terms)[:-1])

    @property
    def intercept(self) -> float:
        """The model intercept, which is the margin when all features are 0."""
        return self.getOrDefault(self.terms)[-1]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *coefficients, intercept = self.getOrDefault(self.terms)
        product_exprs = (
            f"_values[{i}] * {coef!r}D" for i, coef in enumerate(coefficients)
        )
        return (
            dataset.withColumn("_values", vector_to_array(col("features")))
            .withColumn("margin", expr(" + ".join(product_exprs)) + intercept)
            .drop("_values")
        )


class NewtonClassifier(Estimator, HasMaxIter, HasTol):
    """Minimises the weighted sum of a convex ``loss`` with L2 regularisation.

    The L2 term is ``penalty`` times half the sum of squared coefficients, excluding the intercept.
    Reads a vector or array ``features`` column, a 0/1 ``label`` and ``weight``.
    """

    loss: ClassVar[LossFunction]
    model: ClassVar[type[LinearModel]]

    def __init__(
        self,
        features: int,
        max_iterations: int,
        penalty: float = 1.0,
        tolerance: float = 1e-7,
    ) -> None:
        super().__init__()
        self._features, self._penalty = features, penalty
        self._set(maxIter=max_iterations, tol=tolerance)

    def _fit(self, dataset: DataFrame) -> LinearModel:
        is_array = isinstance(dataset.schema["features"].dataType, ArrayType)
        feature_array = (
            col("features") if is_array else vector_to_array(col("features"))
        )
        train_df = dataset.select(feature_array.alias("features"), "label", "weight")
        return self.fit_examples(Examples.of_arrays(train_df, self._features))

    def fit_examples(self, examples: Examples) -> LinearModel:
        """Fit the model on weighted ``Examples``, backed by a DataFrame or packed rows."""
        penalty_matrix = np.diag([self._penalty] * self._features + [0.0])
        best_terms = np.zeros(len(penalty_matrix))
        best_objective = np.inf
        terms = best_terms
        for _ in range(self.getMaxIter()):
            loss, loss_gradient, hessian = _compute_loss_and_derivatives(
                examples, self.loss, terms
            )
            objective = loss + terms @ penalty_matrix @ terms / 2
            if objective > best_objective:
                # The step overshot because the Hessian varies along it, so backtrack by half.
                terms = (terms + best_terms) / 2
                continue
            best_terms, best_objective = terms, objective
            gradient = loss_gradient + penalty_matrix @ terms
            step = np.linalg.lstsq(hessian + penalty_matrix, gradient, rcond=None)[0]
            if gradient @ step <= self.getTol() * max(objective, 1.0):
                break
            terms = terms - step
        return self.model(best_terms.tolist())


def _compute_loss_and_derivatives(
    examples: Examples, loss_fn: LossFunction, terms: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total weighted loss, its gradient and its Hessian, evaluated at ``terms``."""
    num_terms = len(terms)

    def aggregate_partition(batches: Iterator[Matrices]) -> Iterator[pa.RecordBatch]:
        total_loss = 0.0
        gradient = np.zeros(num_terms)
        hessian = np.zeros((num_terms, num_terms))
        for features, labels, weights in batches:
            signs = 2.0 * labels - 1.0
            margins = signs * (features @ terms[:-1] + terms[-1])
            if not (np.isfinite(features).all() and (np.abs(signs) == 1).all()):
                raise ValueError(
                    "Linear models need finite features and labels of 0 or 1"
                )
            losses, first_derivs, second_derivs = loss_fn(margins)
            row_grads = weights * signs * first_derivs
            sqrt_hess = np.sqrt(weights * second_derivs)
            scaled_features = features.T * sqrt_hess
            cross_terms = (scaled_features @ sqrt_hess)[:, None]
            total_loss += weights @ losses
            gradient += np.append(row_grads @ features, row_grads.sum())
            hessian += np.block(
                [
                    [scaled_features @ scaled_features.T, cross_terms],
                    [cross_terms.T, sqrt_hess @ sqrt_hess],
                ]
            )
        partial_sums = np.concatenate([[total_loss], gradient, hessian.ravel()])
        yield pa.record_batch(
            {"cell": np.arange(len(partial_sums)), "part": partial_sums}
        )

    partial_sums_df = examples.map(aggregate_partition, "cell long, part double")
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    [total_loss], gradient, hessian = np.split(
        totals["total"].to_numpy(), [1, 1 + num_terms]
    )
    return total_loss, gradient, hessian.reshape(num_terms, num_terms)
