"""Queries that analyze the causes of flight delays."""

from pyspark.sql import DataFrame, SparkSession

from offblock.plans import delay_patterns
from offblock.plans.delay_burden import delay_burden
from offblock.plans.delay_recovery import delay_recovery
from offblock.sources.tables import load_table


def route_custom_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, carrier, aircraft and delay statistics per route."""
    return delay_patterns.route_stats(load_table(spark, data_dir, "flights"))


def custom_group_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delays and their top-decile share per origin, using plain Python code."""
    return delay_burden(load_table(spark, data_dir, "flights"))


def carrier_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much departure delay remains on arrival per carrier, using plain Python code."""
    return delay_recovery(load_table(spark, data_dir, "flights"))


def carrier_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate per carrier, pivoted by weekday."""
    return delay_patterns.carrier_weekday_delay_rates(
        load_table(spark, data_dir, "flights")
    )


def departure_hour_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay rates and the share caused by late aircraft per departure hour."""
    return delay_patterns.hourly_delay_rates(load_table(spark, data_dir, "flights"))


def holiday_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and delay rates for the week around each major holiday."""
    return delay_patterns.holiday_rates(load_table(spark, data_dir, "flights"))


def airport_type_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay rates by origin and destination airport size."""
    flights = load_table(spark, data_dir, "flights")
    return delay_patterns.airport_type_rates(
        flights, load_table(spark, data_dir, "airport_types")
    )


def congestion_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delay rates by daily congestion at the destination."""
    return delay_patterns.congestion_rates(load_table(spark, data_dir, "flights"))


def late_aircraft_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each departure delay with the arrival delay of the same aircraft's previous leg."""
    return delay_patterns.join_previous_legs(load_table(spark, data_dir, "flights"))


def approx_origin_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of typical and extreme departure delays per origin."""
    return delay_patterns.origin_delay_quantiles(load_table(spark, data_dir, "flights"))
