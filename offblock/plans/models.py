"""Delay classifiers, hyperparameter grids and experiments that do not publish any output."""

from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from offblock.concurrency import map_concurrently, run_concurrently
from offblock.functions.metrics import CONFUSION_CELLS, ErrorCosts
from offblock.ml.classifiers import (
    MAX_SUPPORTED_DEPTH,
    Classifier,
    DecisionTree,
    RandomForest,
    LinearSvm,
    LogisticRegression,
)
from offblock.ml.decisions import with_threshold
from offblock.ml.deep_forest import DeepForest
from offblock.ml.grids import grid_around
from offblock.ml.training import Trainer
from offblock.ml.validation import (
    CrossValidation,
    compute_confusion_counts,
    build_confusion_table,
)
from offblock.operators.checks import InputValidationError
from offblock.operators.classification import confusion_totals
from offblock.operators.curves import ThresholdSweep
from offblock.operators.grouping import union_with_source
from offblock.plans.features import FEATURE_SETS, build_flight_trainer
from offblock.plans.forecasts import build_metric_columns
from offblock.plans.rules import FORECAST_COSTS, month_start
from offblock.plans.splits import TrainTestSplit, prepare_model_flights
from offblock.sources.workspace import checkpoint

DEFAULT_FOREST = RandomForest()

CLASSIFIERS = {
    "log_reg": LogisticRegression(),
    "svm": LinearSvm(),
    "dtc": DecisionTree(),
    "rfc": DEFAULT_FOREST,
}

FULL_DEPTH_MODELS = {
    "tree": DecisionTree(max_depth=MAX_SUPPORTED_DEPTH),
    "forest": DeepForest(),
}

# Hyperparameter grid: number of trees, features per split, max depth, min rows to split.
FOREST_GRID = tuple(
    RandomForest(*params)
    for params in product((50, 100, 200), ("sqrt", "log2"), (3, 5, 8), (2, 5, 10))
)

# Combined hyperparameter grid for searching the three simpler classifiers together.
MIXED_GRID = (
    *grid_around(CLASSIFIERS["log_reg"], penalty=(0.1, 1.0)),
    *grid_around(CLASSIFIERS["svm"], penalty=(0.01, 0.1, 1.0, 10.0)),
    *grid_around(CLASSIFIERS["dtc"], max_depth=(4, 8, 12), min_split=(2, 50)),
)


def score_flights(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Score labelled flights, returning ``flight_id``, ``label``, ``score`` and ``prediction``."""
    return model.transform(flights).select("flight_id", "label", "score", "prediction")


def with_tree_limits(
    max_depth: int | None = None, max_bins: int | None = None
) -> dict[str, Classifier]:
    """Return the four classifiers with optional depth and bin overrides for the tree and forest."""
    limits = {"max_depth": max_depth, "max_bins": max_bins}
    overrides = {name: limit for name, limit in limits.items() if limit is not None}
    return CLASSIFIERS | {
        name: replace(CLASSIFIERS[name], **overrides) for name in ("dtc", "rfc")
    }


def select_lowest_cost_model(
    totals: DataFrame, incumbent: str, costs: ErrorCosts = FORECAST_COSTS
) -> str:
    """Return the ``model`` with the lowest error cost on the same rows; ties keep the incumbent."""
    return totals.orderBy(costs.total(), col("model") != incumbent).first().model


def compare_target_leakage(
    split: TrainTestSplit,
    airport_types: DataFrame,
    forest: RandomForest = DEFAULT_FOREST,
) -> DataFrame:
    """Compare the forest's test metrics with all features and with pre-departure features only."""

    def fit_and_score(feature_set: str) -> DataFrame:
        features = FEATURE_SETS[feature_set]
        model = build_flight_trainer(airport_types, features).fit(forest, split.train)
        scored_df = score_flights(model, split.test)
        return checkpoint(scored_df.withColumn("features", lit(len(features))))

    scores_by_feature_set = map_concurrently(
        airport_types.sparkSession, FEATURE_SETS, fit_and_score
    )
    scored_df = union_with_source(scores_by_feature_set, "feature_set")
    group_keys = ["feature_set", "features"]
    metrics_df = confusion_totals(scored_df, group_keys).withColumns(
        build_metric_columns()
    )
    return metrics_df.join(
        ThresholdSweep(scored_df, group_keys).roc_area(), group_keys
    ).select(
        *group_keys,
        col("scored_rows").alias("test_rows"),
        "delayed_rows",
        *CONFUSION_CELLS,
        "f1",
        "roc_auc",
        "expected_cost",
    )


def fit_cost_tuned_model(
    trainer: Trainer,
    train: DataFrame,
    classifier: Classifier = DEFAULT_FOREST,
    costs: ErrorCosts = FORECAST_COSTS,
) -> PipelineModel:
    """Fit a model and set its decision threshold to the one with the lowest out-of-fold cost.

    When false negatives cost far more than false positives, the threshold is well below 0.5.
    """
    cross_validation = CrossValidation.prepare(trainer, train)
    out_of_fold_df, model = run_concurrently(
        train.sparkSession,
        lambda: cross_validation.held_out_scores(classifier),
        lambda: cross_validation.whole.model(classifier),
    )
    return with_threshold(
        model, ThresholdSweep(out_of_fold_df).cheapest(costs).first().threshold
    )


def backtest(
    trainer: Trainer, flights: DataFrame, classifier: Classifier, months: int = 3
) -> DataFrame:
    """Evaluate each of the last ``months`` months with a model trained only on earlier months.

    This avoids the temporal leakage of a random split, which trains and tests on the same days.
    """
    spark = flights.sparkSession
    prepared_df = prepare_model_flights(flights).withColumn(
        "month_start", month_start()
    )
    month = col("month_start")
    latest_months = (
        prepared_df.select(month).distinct().orderBy(month.desc()).take(months + 1)
    )
    test_months = [row.month_start for row in latest_months[:-1]]
    if not test_months:
        raise InputValidationError("A backtest needs flights of at least two months")

    train_masks = [
        when(month <= test_month, month < test_month) for test_month in test_months
    ]
    training_sets = dict(
        zip(test_months, trainer.training_sets(prepared_df, train_masks), strict=True)
    )

    def evaluate_month(test_month: date) -> tuple:
        fold = training_sets[test_month]
        return (
            test_month,
            fold.size,
            *compute_confusion_counts(fold.scorer(classifier), fold.held_out),
        )

    results = map_concurrently(spark, test_months, evaluate_month)
    confusion_df = build_confusion_table(
        spark, results.values(), "month_start date, fit_rows long"
    )
    metric_names = ["f1", "balanced_accuracy", "expected_cost"]
    return confusion_df.withColumns(build_metric_columns()).select(
        *confusion_df.columns, *metric_names
    )
