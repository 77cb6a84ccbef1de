"""Model serving jobs: batch scoring of flights, and retraining as reports accumulate."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from offblock.concurrency import map_concurrently, run_concurrently
from offblock.functions.metrics import CONFUSION_CELLS, ErrorCosts
from offblock.ml.calibration import is_calibrated
from offblock.ml.classifiers import Classifier
from offblock.ml.decisions import Decision, with_threshold
from offblock.ml.training import Trainer
from offblock.ml.validation import compute_confusion_counts, build_confusion_table
from offblock.operators.checks import InputValidationError, require_columns
from offblock.operators.grouping import union_tables
from offblock.operators.joins import Lookup
from offblock.plans.features import match_trainer_to_model
from offblock.plans.feeds import upsert_reports, get_latest_reports
from offblock.plans.forecasts import build_metric_columns
from offblock.plans.models import DEFAULT_FOREST, select_lowest_cost_model
from offblock.plans.rules import FORECAST_COSTS, is_usable, month_start
from offblock.plans.splits import (
    MODELLING_COLUMNS,
    prepare_model_flights,
    training_flights,
)
from offblock.plans.turnaround import select_model_inputs
from offblock.sources.model_store import ModelRegistry
from offblock.sources.schemas import FLIGHT_REPORTS
from offblock.sources.tables import save_table
from offblock.sources.workspace import materialize, repartition_if_small


def score_reports(
    model: PipelineModel, reports: DataFrame, output_folder: str
) -> DataFrame:
    """Score the latest report for each usable flight and overwrite the ``predictions`` table."""
    require_columns(reports, FLIGHT_REPORTS)
    scored = model.transform(prepare_model_flights(get_latest_reports(reports)))
    predictions = scored.select(
        "flight_id", "report_id", "label", "score", "prediction"
    )
    return save_table(predictions, output_folder, "predictions")


def score_flight_table(
    model: PipelineModel, flights: DataFrame, output_folder: str
) -> DataFrame:
    """Score a table of flight ids and model inputs and overwrite the ``predictions`` table.

    The output has one row per flight, including the model's saved ``threshold``. ``status`` is
    ``scored``, or ``skipped`` (with a null score) if the flight fails a cleaning rule.
    Calibrated models also output ``probability``. For a turnaround model, the input must also
    include the preceding flights and their delays.
    """
    inputs = select_model_inputs([model], flights)
    results = union_tables(
        [model.transform(inputs.filter(is_usable())), inputs.filter(~is_usable())]
    )
    predictions = results.select(
        "flight_id",
        when(is_usable(), "scored").otherwise("skipped").alias("status"),
        "score",
        lit(Decision.of(model).threshold).alias("threshold"),
        "prediction",
        *(["probability"] if is_calibrated(model) else []),
    )
    return save_table(predictions, output_folder, "predictions")


def retrain(
    trainer: Trainer,
    flights: DataFrame,
    reports: DataFrame,
    registry: ModelRegistry,
    classifier: Classifier = DEFAULT_FOREST,
    costs: ErrorCosts = FORECAST_COSTS,
) -> DataFrame:
    """Retrain with the reports, compare against the ``current`` model, and keep the lower-cost one.

    Both models are evaluated on the latest month as a holdout. ``retrained`` is fitted on all
    earlier usable flights after upserting the reports, and is promoted only if its cost is lower.

    ``current`` is the registry's active model. Its features, calendar, classifier and threshold
    override the supplied ones, so the retrained model is a drop-in replacement. If the registry is
    empty, ``current`` is first fitted on the historical training rows, excluding the holdout.
    The job fails if the active model was trained on the holdout month, since that leakage would
    bias the comparison in its favour.
    """
    flights = repartition_if_small(flights.select(*MODELLING_COLUMNS))
    updated_flights = materialize(
        prepare_model_flights(upsert_reports(flights, reports)), "reported"
    )
    latest_month = updated_flights.agg(F.max(month_start())).first()[0]
    is_latest_month = month_start() == latest_month
    holdout = updated_flights.filter(is_latest_month)
    active_model = registry.load() if registry.in_use() else None
    if active_model and Decision.of(active_model).has_learned_up_to(latest_month):
        raise InputValidationError(
            f"The model in use has seen {latest_month:%Y-%m}; wait for a newer month"
        )

    def get_or_fit_current() -> PipelineModel:
        if active_model:
            return active_model
        holdout_ids = Lookup.of(holdout.select("flight_id"), "flight_id")
        history = holdout_ids.attach(training_flights(flights), "left_anti")
        model = trainer.fit(classifier, materialize(history, "history"))
        registry.promote("current", registry.add("current", model))
        return model

    def fit_retrained() -> PipelineModel:
        train = updated_flights.filter(~is_latest_month)
        if not active_model:
            return trainer.fit(classifier, train)
        decision = Decision.of(active_model)
        retrained_model = match_trainer_to_model(active_model, trainer).fit(
            decision.classifier, train
        )
        return with_threshold(retrained_model, decision.threshold)

    models = dict(
        zip(
            ("current", "retrained"),
            run_concurrently(registry.spark, get_or_fit_current, fit_retrained),
        )
    )
    version = registry.add("retrained", models["retrained"])

    def evaluate_on_holdout(name: str) -> tuple:
        return (
            name,
            Decision.of(models[name]).fit_rows,
            *compute_confusion_counts(models[name], holdout),
        )

    rows = map_concurrently(registry.spark, models, evaluate_on_holdout).values()
    confusion_table = build_confusion_table(
        registry.spark, rows, "model string, fit_rows long"
    )
    best_name = select_lowest_cost_model(confusion_table, "current", costs)
    if best_name == "retrained":
        registry.promote(best_name, version)
    return confusion_table.withColumns(build_metric_columns(costs)).select(
        "model",
        "fit_rows",
        col("scored_rows").alias("holdout_rows"),
        "delayed_rows",
        *CONFUSION_CELLS,
        "expected_cost",
        (col("model") == best_name).alias("is_chosen"),
    )
