"""Hyperparameter configs for the four class-weighted classifiers and their estimators."""

import math
from dataclasses import dataclass
from typing import ClassVar, Protocol, runtime_checkable

from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Model, classification

from offblock.ml.binned_trees import BinnedRows, TreeParams
from offblock.ml.log_loss import LogLossRegression
from offblock.ml.packed_rows import Examples
from offblock.ml.squared_hinge import SquaredHingeSvm

DEFAULT_SEED = 123

# Used in place of unlimited depth. A fully grown tree scales with its training data; capping the
# depth bounds both the model size and the number of passes.
DEFAULT_MAX_DEPTH = 12
# Maximum tree depth supported by MLlib.
MAX_SUPPORTED_DEPTH = 30
# Number of bins per feature. Trees only split at bin boundaries.
DEFAULT_MAX_BINS = 32

_FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "log2": math.log2}


class Classifier(Protocol):
    """Binary classifier config, implemented as a frozen dataclass of primitive values."""

    gives_probability: ClassVar[bool]

    def estimator(self, num_rows: int, num_features: int) -> Estimator:
        """Build the estimator for the given number of rows and features.

        The estimator reads the ``features``, ``label`` and ``weight`` columns. Tree estimators
        read ``class`` and ``tree_weight`` instead of the last two.
        """


@runtime_checkable
class TreeClassifier(Classifier, Protocol):
    """Config for a classifier that can also train on binned rows, as large datasets require."""

    max_bins: int
    seed: int

    def grow(self, binned_rows: BinnedRows) -> Model:
        """Train a model equivalent to the estimator's, apart from random sampling."""


@dataclass(frozen=True)
class LogisticRegression:
    """Minimises weighted log loss plus ``penalty`` times half the coefficients' squared L2 norm."""

    gives_probability: ClassVar[bool] = True
    max_iterations: int = 300
    penalty: float = 1.0

    def estimator(self, num_rows: int, num_features: int) -> Estimator:
        # Rescale the penalty: MLlib averages the loss, and the weights sum to the row count.
        return classification.LogisticRegression(
            regParam=self.penalty / num_rows,
            standardization=False,
            maxIter=self.max_iterations,
            weightCol="weight",
        )

    def solve(self, examples: Examples, num_features: int) -> Model:
        """Minimise the same objective as the estimator without caching the rows."""
        return LogLossRegression(
            num_features, self.max_iterations, self.penalty
        ).fit_examples(examples)


@dataclass(frozen=True)
class LinearSvm:
    """Like ``LogisticRegression``, but with squared hinge loss instead of log loss."""

    gives_probability: ClassVar[bool] = False
    max_iterations: int = 50
    penalty: float = 1.0

    def estimator(self, num_rows: int, num_features: int) -> Estimator:
        return SquaredHingeSvm(num_features, self.max_iterations, self.penalty)


@dataclass(frozen=True)
class DecisionTree:
    """A single decision tree using Gini impurity. See ``RandomForest`` for ``min_split``."""

    gives_probability: ClassVar[bool] = True
    max_depth: int = DEFAULT_MAX_DEPTH
    min_split: int = 2
    max_bins: int = DEFAULT_MAX_BINS
    seed: int = DEFAULT_SEED

    def estimator(self, num_rows: int, num_features: int) -> Estimator:
        return classification.DecisionTreeClassifier(
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=math.ceil(self.min_split / 2),
            impurity="gini",
            seed=self.seed,
            labelCol="class",
            weightCol="tree_weight",
        )

    def grow(self, binned_rows: BinnedRows) -> Model:
        num_features = len(binned_rows.cuts)
        min_leaf = math.ceil(self.min_split / 2)
        return binned_rows.grow(
            TreeParams(
                1, num_features, self.max_depth, min_leaf, self.seed, bootstrap=False
            )
        )


@dataclass(frozen=True)
class RandomForest:
    """Bootstrapped Gini trees that sample ``sqrt`` or ``log2`` of the features at each split.

    ``min_split`` is the minimum number of rows required to split a node. MLlib only supports a
    minimum per child, so the estimator requires half that number in each child. ``max_depth``
    falls back to ``DEFAULT_MAX_DEPTH``. For fully grown trees, see ``DeepForest``.
    """

    gives_probability: ClassVar[bool] = True
    trees: int = 100
    max_features: str = "sqrt"
    max_depth: int | None = None
    min_split: int = 2
    max_bins: int = DEFAULT_MAX_BINS
    seed: int = DEFAULT_SEED

    def estimator(self, num_rows: int, num_features: int) -> Estimator:
        tree_params = self.growth(num_features)
        return _ForestEstimator(
            numTrees=self.trees,
            featureSubsetStrategy=str(tree_params.candidates),
            maxDepth=tree_params.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=tree_params.min_leaf,
            impurity="gini",
            cacheNodeIds=True,
            seed=self.seed,
            labelCol="class",
            weightCol="tree_weight",
        )

    def grow(self, binned_rows: BinnedRows) -> Model:
        return binned_rows.grow(self.growth(len(binned_rows.cuts)))

    def growth(self, num_features: int) -> TreeParams:
        """Resolve this config to ``TreeParams`` for the given number of features."""
        # MLlib's built-in "sqrt" and "log2" round up, so both would give 6 for 36 features.
        subset_size = max(
            1, int(_FEATURE_SUBSET_STRATEGIES[self.max_features](num_features))
        )
        depth = DEFAULT_MAX_DEPTH if self.max_depth is None else self.max_depth
        min_leaf = math.ceil(self.min_split / 2)
        return TreeParams(
            self.trees, subset_size, depth, min_leaf, self.seed, bootstrap=True
        )


class _ForestModel(classification.RandomForestClassificationModel):
    """MLlib random forest model that creates the Python wrappers for its trees lazily.

    In PySpark 4.1, listing a forest's params also builds those wrappers, at about 75 JVM calls
    per tree. That takes longer than fitting a small forest.
    """

    @property
    def trees(self) -> list[classification.DecisionTreeClassificationModel]:
        return super().trees


class _ForestEstimator(classification.RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> _ForestModel:
        return _ForestModel(java_model)
