"""Queries that run a streaming job over all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from offblock.plans.features import PRE_DEPARTURE_FEATURES, build_flight_trainer
from offblock.plans.models import DEFAULT_FOREST
from offblock.plans.splits import build_modelling_split
from offblock.sources.model_store import load_model, save_model
from offblock.sources.tables import load_table
from offblock.sources.workspace import new_scratch_path
from offblock.streaming.forecasts import ForecastOutcomes, ModelMonitor, RequestScorer
from offblock.streaming.reports import (
    CurrentFlights,
    CurrentMeanDelays,
    DailyDelayRates,
)


def stream_upsert_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all new and corrected flight reports and return the flight table."""
    return CurrentFlights(spark, new_scratch_path(spark, "flights")).catch_up(data_dir)


def stream_destination_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily departure delay rates per destination after all reports and corrections."""
    return DailyDelayRates(spark, new_scratch_path(spark, "rates")).catch_up(data_dir)


def stream_mean_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three mean-delay lookups after applying all reports and corrections."""
    return CurrentMeanDelays(spark, new_scratch_path(spark, "means")).catch_up(data_dir)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecast requests with a saved random forest that uses only schedule features."""
    output_dir = new_scratch_path(spark, "answers")
    trainer = build_flight_trainer(
        load_table(spark, data_dir, "airport_types"), PRE_DEPARTURE_FEATURES
    )
    train_df = build_modelling_split(load_table(spark, data_dir, "flights")).train
    save_model(
        spark, trainer.fit(DEFAULT_FOREST, train_df), output_dir, "pre_departure"
    )
    scorer = RequestScorer(
        spark, output_dir, load_model(spark, output_dir, "pre_departure")
    )
    return scorer.catch_up(data_dir)


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every live forecast, with the actual outcome if its flight has been reported."""
    return ForecastOutcomes(spark, new_scratch_path(spark, "outcomes")).catch_up(
        data_dir
    )


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, failures, F1 and cost per model and day from the forecast log."""
    return ModelMonitor(spark, new_scratch_path(spark, "monitor")).catch_up(data_dir)
