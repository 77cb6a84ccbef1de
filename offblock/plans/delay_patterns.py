"""Delay breakdowns by route, carrier, time, airport and previous leg."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    get,
    lit,
    sequence,
    zeroifnull,
)

from offblock.functions.calendar import clock_hour, us_holiday
from offblock.functions.numeric import power_of_two_floor
from offblock.operators.grouping import ExactQuantile, aggregate_groups
from offblock.operators.ordered import scan_in_order
from offblock.operators.sketches import sketch_groups
from offblock.plans import rules
from offblock.plans.features import AIRPORT_ROLES, airport_type_stage

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
TAIL_QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def route_stats(flights: DataFrame) -> DataFrame:
    """Aggregate traffic and delays by origin and destination."""
    aggregations = {
        "flights": count("*"),
        "carriers": count_distinct("unique_carrier"),
        "aircraft": count_distinct("tail_num"),
        "delayed_rate": avg(rules.is_delayed()),
        "median_dep_delay": ExactQuantile("dep_delay", 0.5),
        "mean_arr_delay": avg("arr_delay"),
    }
    return aggregate_groups(flights, AIRPORT_ROLES, aggregations)


def carrier_weekday_delay_rates(flights: DataFrame) -> DataFrame:
    """Compute each carrier's delay rate, pivoted to one column per weekday."""
    pivoted_df = (
        flights.withColumn("weekday", get(lit(list(WEEKDAYS)), col("day_of_week") - 1))
        .groupBy("unique_carrier")
        .pivot("weekday", list(WEEKDAYS))
        .agg(count("weekday").alias("flights"), avg(rules.is_delayed()).alias("rate"))
    )
    return pivoted_df.select(
        "unique_carrier",
        sum(zeroifnull(f"{day}_flights") for day in WEEKDAYS).alias("flights"),
        *(col(f"{day}_rate").alias(day) for day in WEEKDAYS),
    )


def hourly_delay_rates(flights: DataFrame) -> DataFrame:
    """Aggregate delays by scheduled departure hour; 2400 counts as hour 0."""
    hour = clock_hour(col("crs_dep_time")) % 24
    return flights.groupBy(hour.alias("dep_hour")).agg(
        count("*").alias("flights"),
        avg(rules.is_delayed()).alias("delayed_rate"),
        avg("dep_delay").alias("mean_dep_delay"),
        avg(zeroifnull("late_aircraft_delay")).alias("mean_late_aircraft_delay"),
    )


def holiday_rates(flights: DataFrame, window_days: int = 3) -> DataFrame:
    """Aggregate traffic and delays for each day within ``window_days`` of a major holiday."""
    daily_df = flights.groupBy(*rules.DATE_PARTS).agg(
        count("*").alias("flights"), F.sum(rules.is_delayed()).alias("delayed")
    )
    return (
        daily_df.withColumn(
            "days_after", explode(sequence(lit(-window_days), lit(window_days)))
        )
        .withColumn("holiday", us_holiday(date_sub(rules.flight_date(), "days_after")))
        .dropna(subset="holiday")
        .groupBy("holiday", "days_after")
        .agg(
            F.sum("flights").alias("flights"),
            (F.sum("delayed") / F.sum("flights")).alias("delayed_rate"),
        )
    )


def airport_type_rates(flights: DataFrame, airport_types: DataFrame) -> DataFrame:
    """Aggregate delays by origin and destination airport size, using ``none`` for unknown sizes."""
    enriched_df = airport_type_stage(airport_types).transform(flights)
    type_columns = (
        coalesce(f"{role}_airport_type", lit("none")).alias(f"{role}_type")
        for role in AIRPORT_ROLES
    )
    return enriched_df.groupBy(*type_columns).agg(
        count("*").alias("flights"),
        avg(rules.is_delayed()).alias("delayed_rate"),
        avg("dep_delay").alias("mean_dep_delay"),
        avg("arr_delay").alias("mean_arr_delay"),
    )


def congestion_rates(flights: DataFrame) -> DataFrame:
    """Compute the late departure rate by power-of-two bucket of daily destination traffic."""
    daily_df = flights.groupBy("dest", *rules.DATE_PARTS).agg(
        count("*").alias("load"), F.sum(rules.is_late_departure()).alias("late")
    )
    return daily_df.groupBy(power_of_two_floor(col("load")).alias("min_load")).agg(
        count("*").alias("destination_days"),
        count_distinct("dest").alias("destinations"),
        F.sum("load").alias("flights"),
        F.sum("late").alias("late_flights"),
        (F.sum("late") / F.sum("load")).alias("late_rate"),
    )


def join_previous_legs(
    flights: DataFrame,
    own_measures: Sequence[str] = ("dep_delay", "late_aircraft_delay"),
) -> DataFrame:
    """Pair each flight with its aircraft's previous leg, if that leg ended at this flight's origin."""
    legs_df = flights.filter(rules.has_known_aircraft()).select(
        "flight_id",
        "tail_num",
        rules.flight_date().alias("date"),
        "crs_dep_time",
        *AIRPORT_ROLES,
        "arr_delay",
        *own_measures,
    )
    lagged_df = scan_in_order(
        legs_df,
        ["tail_num"],
        ["date", "crs_dep_time", "flight_id"],
        previous=["flight_id", "date", "dest", "arr_delay"],
        wide=True,
    )
    return lagged_df.filter(col("previous_dest") == col("origin")).select(
        "flight_id",
        "tail_num",
        "previous_flight_id",
        datediff("date", "previous_date").alias("days_between"),
        "previous_arr_delay",
        *own_measures,
    )


def origin_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate departure delay quantiles and the distinct aircraft count per origin."""
    probabilities = TAIL_QUANTILES.values()
    sketches_df = sketch_groups(
        flights, ["origin"], "dep_delay", probabilities, distinct=["tail_num"]
    )
    return sketches_df.select(
        "origin",
        col("value_count").alias("delay_count"),
        *(col("quantiles")[i].alias(name) for i, name in enumerate(TAIL_QUANTILES)),
        col("distinct_tail_num").alias("aircraft"),
    )
