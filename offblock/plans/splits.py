"""Clean and label the flights, and split them into training and test sets."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from offblock.ml.training import compute_balanced_weights, count_classes_per_fit
from offblock.ml.validation import NUM_FOLDS
from offblock.operators.sampling import (
    StratifiedShuffle,
    fold_sizes,
    is_holdout,
    round_half_up,
)
from offblock.plans import rules
from offblock.sources.tables import create_local_dataframe
from offblock.sources.workspace import repartition_if_small

# Besides the model inputs, the true calendar needs the year and mean encoding needs both delays.
MODELLING_COLUMNS = (
    "flight_id",
    *rules.MODEL_INPUTS,
    "flight_year",
    "dep_delay",
    "arr_delay",
)


class TrainTestSplit(NamedTuple):
    """A pair of training and test DataFrames."""

    train: DataFrame
    test: DataFrame


def prepare_model_flights(flights: DataFrame) -> DataFrame:
    """Apply the cleaning rules and add the ``label`` column."""
    return flights.filter(rules.is_usable()).withColumn("label", rules.is_delayed())


def is_test_row(flights: DataFrame) -> Column:
    """Check whether a cleaned, labelled flight is in the 30% test set, stratified by ``label``.

    The assignment is deterministic in the flight IDs, so every job selects the same rows.
    """
    return is_holdout(_build_stratified_shuffle(flights), rules.TEST_FRACTION)


def _build_stratified_shuffle(flights: DataFrame) -> StratifiedShuffle:
    return StratifiedShuffle(
        prepare_model_flights(flights), "label", "flight_id", str(rules.SPLIT_SEED)
    )


def with_split(flights: DataFrame) -> DataFrame:
    """Return the cleaned, labelled flights with a ``split`` column of ``train`` or ``test``."""
    return _with_split_column(flights, is_test_row(flights))


def with_incremental_split(
    flights: DataFrame, prior_counts: Mapping[int, int]
) -> DataFrame:
    """Like ``with_split``, but extend an existing split with ``prior_counts`` rows per label."""
    return _with_split_column(
        flights,
        is_holdout(
            _build_stratified_shuffle(flights), rules.TEST_FRACTION, prior_counts
        ),
    )


def _with_split_column(flights: DataFrame, is_test: Column) -> DataFrame:
    return prepare_model_flights(flights).withColumn(
        "split", when(is_test, "test").otherwise("train")
    )


def parts(split_df: DataFrame) -> TrainTestSplit:
    """Separate rows into training and test sets by their ``split`` column."""
    return TrainTestSplit(
        *(split_df.filter(col("split") == name) for name in TrainTestSplit._fields)
    )


def training_flights(flights: DataFrame) -> DataFrame:
    """Return the training set with all flight columns and the label."""
    return parts(with_split(flights)).train.drop("split")


def build_modelling_split(flights: DataFrame) -> TrainTestSplit:
    """Build the train/test split with only the columns needed for fitting and scoring."""
    return parts(with_split(repartition_if_small(flights.select(*MODELLING_COLUMNS))))


def _count_classes_per_split(
    flights: DataFrame,
) -> tuple[dict[int, int], dict[int, int]]:
    """Return train and test counts per label. The split is exact, so label totals suffice."""
    [usable_counts] = count_classes_per_fit(prepare_model_flights(flights), [lit(True)])
    test_counts = {
        label: round_half_up(rules.TEST_FRACTION * count)
        for label, count in usable_counts.items()
    }
    return {
        label: usable_counts[label] - test_counts[label] for label in usable_counts
    }, test_counts


def dataset_shapes(flights: DataFrame) -> DataFrame:
    """Return row, delayed-row and column counts for the flight table, training set and test set."""
    [total_counts] = count_classes_per_fit(
        flights.withColumn("label", rules.is_delayed()), [lit(True)]
    )
    train_counts, test_counts = _count_classes_per_split(flights)
    tables = {
        "flights": (total_counts, flights.drop("flight_id").columns),
        "train": (train_counts, rules.MODEL_INPUTS),
        "test": (test_counts, rules.MODEL_INPUTS),
    }
    rows = (
        (name, sum(class_counts.values()), class_counts.get(1, 0), len(columns))
        for name, (class_counts, columns) in tables.items()
    )
    schema = "table_name string, row_count long, delayed_rows long, column_count int"
    return create_local_dataframe(flights.sparkSession, rows, schema)


def class_weights(flights: DataFrame) -> DataFrame:
    """Compute balanced class weights for the full training set and with each fold held out."""
    train_counts, _ = _count_classes_per_split(flights)
    counts_by_fit = {"all": train_counts}
    for fold in range(NUM_FOLDS):
        remaining_counts = {
            label: count - fold_sizes(count, NUM_FOLDS)[fold]
            for label, count in train_counts.items()
        }
        counts_by_fit[f"without_{fold}"] = {
            label: count for label, count in remaining_counts.items() if count
        }
    rows = (
        (fit, label, class_counts[label], sum(class_counts.values()), weight)
        for fit, class_counts in counts_by_fit.items()
        for label, weight in compute_balanced_weights(class_counts).items()
    )
    schema = "fit string, label int, class_rows long, fit_rows long, weight double"
    return create_local_dataframe(flights.sparkSession, rows, schema)
