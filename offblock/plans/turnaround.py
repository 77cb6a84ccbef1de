"""Features available once a flight's aircraft has arrived: inbound delay and airport congestion."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offblock.ml.inspection import get_feature_names
from offblock.ml.stages import FunctionStage
from offblock.ml.training import Trainer
from offblock.operators.checks import require_columns
from offblock.plans.congestion import congestion_features
from offblock.plans.delay_patterns import join_previous_legs
from offblock.plans.features import (
    PRE_DEPARTURE_FEATURES,
    build_flight_trainer,
    get_model_input_columns,
)
from offblock.plans.rules import DATE_PARTS
from offblock.sources.schemas import FLIGHTS
from offblock.sources.workspace import materialize

TURNAROUND_INPUTS = (
    "inbound_delay",
    "scheduled_nearby",
    "recent_departures",
    "recent_mean_delay",
    "overdue_flights",
)
TURNAROUND_FEATURES = (*PRE_DEPARTURE_FEATURES, *TURNAROUND_INPUTS)

_SOURCE_COLUMNS = (
    *DATE_PARTS,
    "crs_dep_time",
    "tail_num",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
)


def with_turnaround_inputs(flights: DataFrame) -> DataFrame:
    """Add ``inbound_delay`` and the four congestion features, computed over all given flights.

    ``inbound_delay`` is the arrival delay of the aircraft's inbound leg if it was flown on the
    same day, and null otherwise. None of the five features uses the flight's own outcome.
    """
    require_columns(flights, (FLIGHTS[name] for name in _SOURCE_COLUMNS))
    # Materialize each step's narrow result so that their shuffle files are never on disk at once.
    same_day_legs = join_previous_legs(flights, own_measures=()).filter(
        col("days_between") == 0
    )
    inbound_delay = col("previous_arr_delay").alias("inbound_delay")
    inbound = materialize(same_day_legs.select("flight_id", inbound_delay), "inbound")
    congestion = materialize(congestion_features(flights), "indicators")
    return flights.join(inbound, "flight_id", "left").join(
        congestion, "flight_id", "left"
    )


def fill_turnaround_inputs(flights: DataFrame) -> DataFrame:
    """Fill null turnaround inputs with 0: no inbound leg or recent departure implies no delay."""
    return flights.fillna(0, list(TURNAROUND_INPUTS))


def build_turnaround_trainer(
    airport_types: DataFrame, calendar: str = "legacy"
) -> Trainer:
    """Build a trainer that uses the pre-departure features and the five ``TURNAROUND_INPUTS``."""
    trainer = build_flight_trainer(airport_types, TURNAROUND_FEATURES, calendar)
    fill_stage = FunctionStage(table_function=fill_turnaround_inputs)
    return replace(trainer, row_stages=[*trainer.row_stages, fill_stage])


def select_model_inputs(
    models: Collection[PipelineModel],
    flights: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the ID, ``extra_columns`` and all model inputs, adding turnaround inputs if needed."""
    input_columns = {
        name for model in models for name in get_model_input_columns(model)
    }
    required_columns = ["flight_id", *extra_columns, *sorted(input_columns)]
    require_columns(flights, (FLIGHTS[name] for name in required_columns))
    if all(
        set(TURNAROUND_INPUTS).isdisjoint(get_feature_names(model)) for model in models
    ):
        return flights.select(*required_columns)
    enriched = with_turnaround_inputs(flights).select(
        *required_columns, *TURNAROUND_INPUTS
    )
    return materialize(enriched, "turnarounds")
