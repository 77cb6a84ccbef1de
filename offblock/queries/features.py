"""Queries for train/test splitting and feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs import preparation
from offblock.jobs.pinned_split import PinnedSplit
from offblock.ml import encoders
from offblock.ml.halving import with_first_sample
from offblock.ml.stages import ColumnRule, FunctionStage
from offblock.ml.validation import NUM_FOLDS, with_folds
from offblock.ml.value_stage import ValueStage
from offblock.plans import congestion, features, rules, splits
from offblock.plans.calendars import LEGACY_CALENDAR, TRUE_CALENDAR
from offblock.plans.feeds import upsert_reports
from offblock.plans.models import FOREST_GRID
from offblock.plans.request_values import REGISTRATION_RULE, REQUEST_RULES
from offblock.sources.tables import load_table
from offblock.sources.workspace import new_scratch_path


def _load_flights_with_airport_types(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = features.airport_type_stage(load_table(spark, data_dir, "airport_types"))
    return stage.transform(load_table(spark, data_dir, "flights"))


def _load_pinned_split(spark: SparkSession, data_dir: str) -> PinnedSplit:
    flights, reports = (
        load_table(spark, data_dir, name) for name in ("flights", "flight_reports")
    )
    pinned_split = PinnedSplit(spark, new_scratch_path(spark, "split"))
    pinned_split.pin(flights)
    pinned_split.update(upsert_reports(flights, reports))
    return pinned_split


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified 70/30 split of the cleaned, labelled flights for downstream jobs."""
    flights = load_table(spark, data_dir, "flights")
    return preparation.write_split(flights, new_scratch_path(spark, "split"))


def training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training set with all columns, for exploration without test leakage."""
    return splits.training_flights(load_table(spark, data_dir, "flights"))


def saved_split_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved split's flights after upserting all reports, preserving split assignments."""
    return _load_pinned_split(spark, data_dir).rows()


def extended_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly reported flights to a saved split, keeping it 70/30 without reassigning rows."""
    pinned_split = _load_pinned_split(spark, data_dir)
    pinned_split.admit()
    return pinned_split.rows().select("flight_id", "split", "saved_label", "label")


def split_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value in a saved train/test split that the reports have changed."""
    flights, reports = (
        load_table(spark, data_dir, name) for name in ("flights", "flight_reports")
    )
    pinned_split = PinnedSplit(spark, new_scratch_path(spark, "split"))
    pinned_split.pin(flights)
    for snapshot in (flights, upsert_reports(flights, reports)):
        pinned_split.update(snapshot)
    return pinned_split.corrections()


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to a stratified cross-validation fold."""
    train_with_folds = with_folds(training_flights(spark, data_dir), "flight_id")
    return train_with_folds.select("flight_id", "label", "fold")


def halving_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first of the four successive-halving rounds that samples each training row."""
    train = training_flights(spark, data_dir)
    train_with_rounds = with_first_sample(train, "flight_id", len(FOREST_GRID))
    return train_with_rounds.select("flight_id", "label", "first_round")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the full training set and with each fold held out."""
    return splits.class_weights(load_table(spark, data_dir, "flights"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclically encode each flight's date and times with the legacy calendar the models use."""
    derived_columns = LEGACY_CALENDAR.features()
    return (
        load_table(spark, data_dir, "flights")
        .withColumns(derived_columns)
        .select("flight_id", *derived_columns)
    )


def corrected_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclically encode each report's date and times with the true calendar for its year."""
    schedule_columns = [
        "report_id",
        *rules.DATE_PARTS,
        "day_of_week",
        "crs_dep_time",
        "crs_arr_time",
    ]
    reports = (
        load_table(spark, data_dir, "flight_reports")
        .select(*schedule_columns)
        .distinct()
    )
    derived_columns = {"flight_date": rules.flight_date(), **TRUE_CALENDAR.features()}
    return reports.withColumns(derived_columns).select("report_id", *derived_columns)


def congestion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and backlog at each flight's origin an hour before scheduled departure."""
    return congestion.congestion_features(load_table(spark, data_dir, "flights"))


def airport_type_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to its origin and destination airport types."""
    enriched = _load_flights_with_airport_types(spark, data_dir)
    return enriched.select(
        "flight_id", "origin", "dest", "origin_airport_type", "dest_airport_type"
    )


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each flight's carrier tier and airport sizes into nine fixed columns."""
    indicator_columns = features.category_indicators()
    enriched = _load_flights_with_airport_types(spark, data_dir)
    return enriched.withColumns(indicator_columns).select(
        "flight_id", *indicator_columns
    )


def frequency_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin carriers and airports into popularity tiers by their frequency in the training set."""
    train = training_flights(spark, data_dir)
    tiers = encoders.compute_frequency_tiers(
        train, ["unique_carrier", *features.AIRPORT_ROLES]
    )
    return tiers.withColumnsRenamed({"value": "category", "frequency": "flights"})


def mean_delay_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mean training delays per origin, destination and aircraft to CSV and read them back."""
    train = training_flights(spark, data_dir)
    return preparation.write_mean_lookups(train, new_scratch_path(spark, "lookups"))


def out_of_fold_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three out-of-fold mean delay encodings for each training row."""
    train_with_folds = with_folds(training_flights(spark, data_dir), "flight_id")
    encoded = encoders.MeanEncoder(features.MEAN_DELAY_ENCODINGS).out_of_fold(
        train_with_folds, NUM_FOLDS
    )
    return encoded.select(
        "flight_id",
        "fold",
        *(encoding.output for encoding in features.MEAN_DELAY_ENCODINGS)
    )


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 36 features for each cleaned flight, fitting on the training set only."""
    return preparation.build_features(
        load_table(spark, data_dir, "flights"),
        load_table(spark, data_dir, "airport_types"),
        new_scratch_path(spark, "features"),
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 36 features as passed to the classifiers, scaled by their training set range."""
    return preparation.build_scaled_features(
        load_table(spark, data_dir, "flights"),
        load_table(spark, data_dir, "airport_types"),
        new_scratch_path(spark, "features"),
    )


def pre_departure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 30 pre-departure features for each valid forecast request."""
    pipeline = features.build_feature_pipeline(
        load_table(spark, data_dir, "airport_types")
    )
    return preparation.build_request_features(
        pipeline.fit(training_flights(spark, data_dir)),
        load_table(spark, data_dir, "flight_requests"),
        new_scratch_path(spark, "requests"),
    )


def custom_feature_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a pipeline stage built from two functions, then apply it to the flights."""
    stage = FunctionStage(
        [
            ColumnRule(
                "carrier_popularity", "unique_carrier", features.carrier_popularity
            )
        ],
        table_function=features.popularity_and_measures,
    )
    path = new_scratch_path(spark, "stage")
    stage.write().session(spark).save(path)
    loaded_stage = FunctionStage.read().session(spark).load(path)
    return loaded_stage.transform(load_table(spark, data_dir, "flights"))


def custom_value_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a pipeline stage of scalar functions, then apply it to the requests."""
    path = new_scratch_path(spark, "stage")
    ValueStage(REQUEST_RULES).write().session(spark).save(path)
    source_columns = sorted({rule.source for rule in REQUEST_RULES})
    requests = load_table(spark, data_dir, "flight_requests").select(
        "request_id", *source_columns
    )
    transformed = (
        ValueStage.read().session(spark).load(path).transform(requests.distinct())
    )
    return transformed.select("request_id", *(rule.output for rule in REQUEST_RULES))


def aircraft_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each flight's aircraft registration, parsing each distinct tail number once."""
    flights = load_table(spark, data_dir, "flights").select("flight_id", "tail_num")
    return ValueStage([REGISTRATION_RULE]).transform(flights)
