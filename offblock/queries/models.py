"""Queries that train, compare, tune and apply the delay classifiers."""

from contextlib import suppress

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offblock.concurrency import map_concurrently, run_concurrently
from offblock.jobs import appraisal, modelling, preparation, refinement, serving
from offblock.ml import inspection
from offblock.ml.decisions import Decision
from offblock.ml.halving import SearchStopped
from offblock.ml.training import Trainer
from offblock.ml.validation import CrossValidation, cross_validate_f1
from offblock.plans import models
from offblock.plans.features import PRE_DEPARTURE_FEATURES, build_flight_trainer
from offblock.plans.feeds import get_new_flight_reports
from offblock.plans.forecasts import build_metric_columns
from offblock.plans.intake import accepted_flights
from offblock.plans.rules import FORECAST_COSTS, MODEL_INPUTS
from offblock.plans.splits import (
    MODELLING_COLUMNS,
    TrainTestSplit,
    build_modelling_split,
)
from offblock.sources.model_store import ModelRegistry, load_model, save_model
from offblock.sources.tables import load_table
from offblock.sources.workspace import materialize, new_scratch_path


def _build_trainer(spark: SparkSession, data_dir: str) -> Trainer:
    return build_flight_trainer(load_table(spark, data_dir, "airport_types"))


def _load_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return build_modelling_split(load_table(spark, data_dir, "flights"))


def _fit_classifier(
    spark: SparkSession, data_dir: str, classifier: str
) -> tuple[PipelineModel, DataFrame]:
    """Fit the named classifier on the training set and return the model and the test set."""
    train, test = _load_split(spark, data_dir)
    return (
        _build_trainer(spark, data_dir).fit(models.CLASSIFIERS[classifier], train),
        test,
    )


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay probabilities for the test set with logistic regression."""
    return models.score_flights(*_fit_classifier(spark, data_dir, "log_reg"))


def linear_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed margins for the test set with a linear SVM."""
    return models.score_flights(*_fit_classifier(spark, data_dir, "svm"))


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay probabilities for the test set with a single decision tree."""
    return models.score_flights(*_fit_classifier(spark, data_dir, "dtc"))


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay probabilities for the test set with the default random forest."""
    return models.score_flights(*_fit_classifier(spark, data_dir, "rfc"))


def logistic_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scaled feature's logistic regression coefficient, in log-odds of a delay."""
    model, _ = _fit_classifier(spark, data_dir, "log_reg")
    return inspection.coefficients(spark, model)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their gain-based importance in the default random forest."""
    model, _ = _fit_classifier(spark, data_dir, "rfc")
    return inspection.get_feature_importances(spark, model)


def cross_validated_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold F1 for the four classifiers with 3-fold CV on the training set."""
    cv = CrossValidation.prepare(
        _build_trainer(spark, data_dir), _load_split(spark, data_dir).train
    )
    fold_results = cross_validate_f1(cv.folds, models.CLASSIFIERS)
    fold_rows = col("scored_rows").alias("fold_rows")
    return fold_results.withColumns(build_metric_columns()).select(
        "model", "fold", fold_rows, "delayed_rows", "tp", "fn", "fp", "f1", "mean_f1"
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four classifiers on cross-validation, test metrics and cost, and save them."""
    return modelling.compare_classifiers(
        _build_trainer(spark, data_dir),
        _load_split(spark, data_dir),
        new_scratch_path(spark, "comparison"),
    )


def evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default forest's curves and feature importances, and return a one-row summary."""
    model, test = _fit_classifier(spark, data_dir, "rfc")
    return modelling.evaluate_forest(model, test, new_scratch_path(spark, "evaluation"))


def outcome_leak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the forest's performance comes from target leakage in its inputs."""
    airport_types = load_table(spark, data_dir, "airport_types")
    return models.compare_target_leakage(_load_split(spark, data_dir), airport_types)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest logistic regression with pre-departure features on the last three months."""
    trainer = build_flight_trainer(
        load_table(spark, data_dir, "airport_types"), PRE_DEPARTURE_FEATURES
    )
    flights = load_table(spark, data_dir, "flights")
    return models.backtest(trainer, flights, models.CLASSIFIERS["log_reg"])


def cost_tuned_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set at the threshold that minimizes cost on held-out training rows."""
    train, test = _load_split(spark, data_dir)
    model = models.fit_cost_tuned_model(_build_trainer(spark, data_dir), train)
    threshold = lit(Decision.of(model).threshold).alias("threshold")
    return model.transform(test).select(
        "flight_id", "label", "score", threshold, "prediction"
    )


def choose_model_by_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers at their minimum-cost thresholds and select one per cost scenario."""
    return appraisal.choose_by_prices(
        _build_trainer(spark, data_dir),
        _load_split(spark, data_dir),
        load_table(spark, data_dir, "error_costs"),
        new_scratch_path(spark, "prices"),
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a successive-halving search over 54 forest configurations and return its history."""
    _, history = modelling.tune_forest(
        _build_trainer(spark, data_dir),
        _load_split(spark, data_dir).train,
        new_scratch_path(spark, "tuning"),
    )
    return history


def resume_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a forest hyperparameter search after 150 trials, resume it and return all trials."""
    trainer = _build_trainer(spark, data_dir)
    train = _load_split(spark, data_dir).train
    output_dir = new_scratch_path(spark, "tuning")
    with suppress(SearchStopped):
        modelling.tune_forest(trainer, train, output_dir, max_trials=150)
    modelling.tune_forest(trainer, train, output_dir)
    return spark.read.parquet(f"{output_dir}/{modelling.TRIALS_TABLE}")


def search_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hyperparameter search over the linear models and decision tree, minimizing cost."""
    trainer = _build_trainer(spark, data_dir)
    train = _load_split(spark, data_dir).train
    output_dir = new_scratch_path(spark, "search")
    return modelling.search_classifiers(
        trainer, train, output_dir, models.MIXED_GRID, FORECAST_COSTS
    )


def calibrate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calibrated delay probabilities for the test set with each of the four classifiers."""
    return refinement.calibrate_classifiers(
        _build_trainer(spark, data_dir),
        _load_split(spark, data_dir),
        new_scratch_path(spark, "calibration"),
    )


def full_depth_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test sets with a saved full-depth decision tree and random forest."""
    return refinement.grow_to_full_depth(
        _build_trainer(spark, data_dir),
        _load_split(spark, data_dir),
        new_scratch_path(spark, "depth"),
    )


def turnaround_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with pre-departure features only, then with turnaround features added."""
    return refinement.forecast_turnarounds(
        load_table(spark, data_dir, "flights"),
        load_table(spark, data_dir, "airport_types"),
        new_scratch_path(spark, "turnarounds"),
    )


def choose_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default and tuned forests on the test set and select the lower-cost model."""
    return modelling.tune_and_choose(
        _build_trainer(spark, data_dir),
        _load_split(spark, data_dir),
        new_scratch_path(spark, "choice"),
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the default random forest, then score the reported flights with it."""
    output_dir = new_scratch_path(spark, "scoring")
    model, _ = _fit_classifier(spark, data_dir, "rfc")
    save_model(spark, model, output_dir, "rfc")
    reports = load_table(spark, data_dir, "flight_reports")
    return serving.score_reports(
        load_model(spark, output_dir, "rfc"), reports, output_dir
    )


def score_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the flights in the raw files with a saved forest and its minimum-cost threshold."""
    output_dir = new_scratch_path(spark, "scoring")

    def train_and_save() -> None:
        preparation.write_split(load_table(spark, data_dir, "flights"), output_dir)
        train = preparation.read_split(spark, output_dir).train
        save_model(
            spark,
            models.fit_cost_tuned_model(_build_trainer(spark, data_dir), train),
            output_dir,
            "rfc",
        )

    lines = load_table(spark, data_dir, "flight_lines")
    _, flights = run_concurrently(
        spark, train_and_save, lambda: accepted_flights(lines, MODEL_INPUTS)
    )
    return serving.score_flight_table(
        load_model(spark, output_dir, "rfc"), flights, output_dir
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, reload and evaluate the four classifiers on the test set and newly reported flights."""
    output_dir = new_scratch_path(spark, "appraisal")
    train, test = _load_split(spark, data_dir)
    training_set = _build_trainer(spark, data_dir).training_set(train)

    def fit_save_and_reload(name: str) -> PipelineModel:
        save_model(
            spark, training_set.model(models.CLASSIFIERS[name]), output_dir, name
        )
        return load_model(spark, output_dir, name)

    flights, reports = (
        load_table(spark, data_dir, name) for name in ("flights", "flight_reports")
    )
    new_flights = materialize(
        get_new_flight_reports(flights, reports).select(*MODELLING_COLUMNS), "reported"
    )
    return appraisal.evaluate_models(
        map_concurrently(spark, models.CLASSIFIERS, fit_save_and_reload),
        {"test": test, "reported": new_flights},
        output_dir,
    )


def retrain_on_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether retraining the forest with reported flights lowers cost on the latest month."""
    return serving.retrain(
        _build_trainer(spark, data_dir),
        load_table(spark, data_dir, "flights"),
        load_table(spark, data_dir, "flight_reports"),
        ModelRegistry(spark, new_scratch_path(spark, "registry")),
    )
