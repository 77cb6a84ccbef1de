"""Feature engineering: derive the model's 36 features from a flight's 18 raw inputs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, isnotnull, lit, log, min_by

from offblock.functions.categories import one_hot_encode, map_to_tier
from offblock.ml.encoders import KeyMean, MeanEncoder
from offblock.ml.inspection import get_feature_names, find_stage
from offblock.ml.persistence import StagePersistenceMixin
from offblock.ml.scaling import RangeScaler
from offblock.ml.stages import LookupStage, LookupSpec
from offblock.ml.training import Trainer
from offblock.plans import rules
from offblock.plans.calendars import CALENDARS
from offblock.sources.workspace import checkpoint

AIRPORT_ROLES = ("origin", "dest")

MEAN_DELAY_ENCODINGS = (
    KeyMean("origin", "dep_delay"),
    KeyMean("dest", "arr_delay"),
    KeyMean("tail_num", "dep_delay"),
)

_CYCLICAL_FEATURES = (
    "month day_of_month day_of_week dep_hour dep_minute arr_hour arr_minute".split()
)

ALL_FEATURES = (
    "flight_num",
    "crs_elapsed_time",
    *rules.OUTCOME_INPUTS,
    *(
        f"{feature}_{component}"
        for feature in _CYCLICAL_FEATURES
        for component in ("sin", "cos")
    ),
    "is_weekend",
    "log_distance",
    *(f"carrier_{tier}" for tier in sorted(rules.MODEL_TIERS)),
    *(f"{role}_{size}" for role in AIRPORT_ROLES for size in rules.AIRPORT_SIZES),
    *(encoding.output for encoding in MEAN_DELAY_ENCODINGS),
)

# Arrival delay causes leak the target and are not available at prediction time.
PRE_DEPARTURE_FEATURES = tuple(
    name for name in ALL_FEATURES if name not in rules.OUTCOME_INPUTS
)

FEATURE_SETS = {"full": ALL_FEATURES, "pre_departure": PRE_DEPARTURE_FEATURES}


def airport_type_stage(airport_types: DataFrame) -> LookupStage:
    """Build a stage that adds ``origin_airport_type`` and ``dest_airport_type``, null if unknown.

    The lookup table is deduplicated to one size per IATA code, so the join cannot fan out.
    """
    airport_type = col("airport_type")
    precedence = array_position(lit(list(rules.AIRPORT_SIZES)), airport_type)
    sizes_df = (
        airport_types.filter(
            isnotnull("iata_code") & airport_type.isin(*rules.AIRPORT_SIZES)
        )
        .groupBy(
            lit("airport_size").alias("lookup"), col("iata_code").alias("lookup_key")
        )
        .agg(min_by(airport_type, precedence).alias("value"))
    )
    lookup_specs = [
        LookupSpec(f"{role}_airport_type", role, "airport_size")
        for role in AIRPORT_ROLES
    ]
    return LookupStage(checkpoint(sizes_df), lookup_specs)


def category_indicators() -> dict[str, Column]:
    """Return nine one-hot columns for the carrier tier and the sizes of both airports."""
    tier = map_to_tier(col("unique_carrier"), rules.MODEL_TIERS)
    columns = one_hot_encode("carrier", tier, sorted(rules.MODEL_TIERS))
    for role in AIRPORT_ROLES:
        columns |= one_hot_encode(
            role, col(f"{role}_airport_type"), rules.AIRPORT_SIZES
        )
    return columns


def carrier_popularity(carrier: Column) -> Column:
    """Map a carrier to its tier in ``EXPLORATION_TIERS``."""
    return map_to_tier(carrier, rules.EXPLORATION_TIERS)


def with_numeric_features(flights: DataFrame) -> DataFrame:
    """Add ``log_distance`` and fill nulls with 0 in any outcome columns that are present.

    Delay causes are only recorded for late arrivals, so a null means zero minutes.
    """
    outcome_columns = [name for name in rules.OUTCOME_INPUTS if name in flights.columns]
    return flights.withColumn("log_distance", log("distance")).fillna(
        0.0, outcome_columns
    )


def popularity_and_measures(flights: DataFrame) -> DataFrame:
    """Select the flight ID, the existing ``carrier_popularity`` column and the numeric features."""
    features_df = with_numeric_features(flights)
    return features_df.select(
        "flight_id", "carrier_popularity", "log_distance", *rules.OUTCOME_INPUTS
    )


class RowFeatures(Transformer, StagePersistenceMixin):
    """Adds row-level features derived from a flight's columns and its two airport types."""

    calendar = Param(Params._dummy(), "calendar", "legacy or true")

    def __init__(self, calendar: str = "legacy") -> None:
        super().__init__()
        self._set(calendar=calendar)
        self._columns: dict[str, dict[str, Column]] = {}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        calendar = self.getOrDefault(self.calendar)
        # Cache the column expressions: a hyperparameter search applies this stage dozens of times.
        if calendar not in self._columns:
            self._columns[calendar] = (
                CALENDARS[calendar].features() | category_indicators()
            )
        return with_numeric_features(dataset).withColumns(self._columns[calendar])


def build_flight_trainer(
    airport_types: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    calendar: str = "legacy",
) -> Trainer:
    """Build a trainer for delay models that derive and scale the given features from raw flights."""
    row_stages = [airport_type_stage(airport_types), RowFeatures(calendar)]
    encoder = MeanEncoder(MEAN_DELAY_ENCODINGS)
    scaler = RangeScaler(features)
    return Trainer(row_stages, encoder, scaler, "flight_id", rules.MONTH_START_SQL)


def match_trainer_to_model(model: PipelineModel, trainer: Trainer) -> Trainer:
    """Return a copy of the flight trainer that uses a fitted model's features and calendar."""
    airport_stage, _ = trainer.row_stages
    row_stages = [airport_stage, find_stage(model, RowFeatures)]
    return replace(
        trainer, row_stages=row_stages, scaler=RangeScaler(get_feature_names(model))
    )


def get_model_input_columns(model: PipelineModel) -> list[str]:
    """Return the flight columns that a fitted model requires."""
    outcome_columns = [
        name for name in rules.OUTCOME_INPUTS if name in get_feature_names(model)
    ]
    has_fixed_year = find_stage(model, RowFeatures).getOrDefault("calendar") == "legacy"
    return [
        *rules.SCHEDULE_INPUTS,
        *outcome_columns,
        *([] if has_fixed_year else ["flight_year"]),
    ]


def build_feature_pipeline(
    airport_types: DataFrame, calendar: str = "legacy"
) -> Pipeline:
    """Build the unscaled feature pipeline. Fitting it learns the three mean delay encodings."""
    trainer = build_flight_trainer(airport_types, calendar=calendar)
    return Pipeline(stages=[*trainer.row_stages, trainer.encoder])


def cast_to_doubles(features: Sequence[str]) -> list[Column]:
    """Cast the named features to double, the type that models expect."""
    return [col(name).cast("double") for name in features]
