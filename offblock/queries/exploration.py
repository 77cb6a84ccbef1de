"""Exploratory data analysis queries for the flight table."""

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs.report import write_exploration_report
from offblock.operators.histograms import kernel_density
from offblock.operators.ordered import first_rows_by_id
from offblock.operators.sketches import approx_profile
from offblock.plans import exploration, rules, splits
from offblock.sources.tables import load_table
from offblock.sources.workspace import new_scratch_path


def flights_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five flights in the source file."""
    return first_rows_by_id(load_table(spark, data_dir, "flights"), "flight_id", 5)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and class balance of the flight table, training set and test set."""
    return splits.dataset_shapes(load_table(spark, data_dir, "flights"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every flight column: type, size, nulls, moments and exact quartiles."""
    return exploration.column_profile(load_table(spark, data_dir, "flights"))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles for every flight column in a single pass."""
    return approx_profile(load_table(spark, data_dir, "flights").drop("flight_id"))


def missingness_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in each 1% slice of the source file, to show where they cluster."""
    return exploration.missingness(load_table(spark, data_dir, "flights"))


def delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's date and its three lateness flags."""
    derived_columns = {"flight_date": rules.flight_date(), **rules.lateness_flags()}
    return (
        load_table(spark, data_dir, "flights")
        .withColumns(derived_columns)
        .select("flight_id", *derived_columns)
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of each candidate label and the number of disrupted flights."""
    return exploration.label_balance(load_table(spark, data_dir, "flights"))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of both delays and both departure labels, with ten equal-width bins."""
    return exploration.delay_histogram(load_table(spark, data_dir, "flights"))


def delay_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of both delays, choosing the bin count from their spread."""
    return exploration.delay_density_histogram(load_table(spark, data_dir, "flights"))


def delay_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of both delays, at 200 points each."""
    curves = kernel_density(
        load_table(spark, data_dir, "flights"), exploration.DELAY_COLUMNS
    )
    return curves.withColumnRenamed("position", "minutes")


def delay_cause_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the five delay causes."""
    return exploration.delay_cause_correlation(load_table(spark, data_dir, "flights"))


def aircraft_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delay statistics per aircraft, ranked by descending flight count."""
    return exploration.aircraft_delay_stats(load_table(spark, data_dir, "flights"))


def aircraft_extreme_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how delay is distributed across the ten most and nine least flown aircraft."""
    return exploration.aircraft_extreme_shares(load_table(spark, data_dir, "flights"))


def destination_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations by traffic and report their late departure rates."""
    return exploration.destination_delay_rates(load_table(spark, data_dir, "flights"))


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 origins and the 20 destinations with the most flights."""
    return exploration.busiest_airports(load_table(spark, data_dir, "flights"))


def quietest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 origins and the 20 destinations with the fewest flights."""
    return exploration.quietest_airports(load_table(spark, data_dir, "flights"))


def origin_traffic_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of flights per origin, as candidate bin edges for airports."""
    return exploration.origin_traffic_quartiles(load_table(spark, data_dir, "flights"))


def carrier_traffic_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of training flights per carrier, the basis for the model's tiers."""
    return exploration.carrier_traffic_quartiles(load_table(spark, data_dir, "flights"))


def carrier_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and carriers per popularity tier, for both the exploration and model tiers."""
    return exploration.carrier_tier_counts(load_table(spark, data_dir, "flights"))


def seasonal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per month and per weekday."""
    return exploration.seasonal_counts(load_table(spark, data_dir, "flights"))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per carrier, airport and aircraft, ranked within each column."""
    return exploration.category_frequencies(load_table(spark, data_dir, "flights"))


def training_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category frequencies in the training set: the sample size of each mean encoding."""
    train = splits.training_flights(load_table(spark, data_dir, "flights"))
    return exploration.category_frequencies(train)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve exploration report tables and return their control totals."""
    flights = load_table(spark, data_dir, "flights")
    return write_exploration_report(flights, new_scratch_path(spark, "exploration"))
