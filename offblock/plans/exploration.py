"""Exploratory analysis of a flight table: column profiles, delay distributions and traffic."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, try_divide

from offblock.functions.categories import map_to_tier
from offblock.operators import distribution, histograms, profiling
from offblock.operators.grouping import (
    group_stats,
    explode_records,
    union_with_source,
    value_counts,
)
from offblock.operators.ordered import SortKeys, first_rows, last_rows, with_row_number
from offblock.plans import rules
from offblock.plans.features import AIRPORT_ROLES
from offblock.plans.splits import training_flights

DELAY_COLUMNS = ("dep_delay", "arr_delay")
CATEGORICAL_COLUMNS = ("unique_carrier", "origin", "dest", "tail_num")
QUARTILE_PERCENTS = (25, 50, 75)


def column_profile(flights: DataFrame) -> DataFrame:
    """Profile the type, nulls and numeric summary of every column except ``flight_id``."""
    return profiling.profile(flights.drop("flight_id"))


def missingness(flights: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Count nulls per column in equal-sized row ranges of the source file."""
    return profiling.null_map(flights, "flight_id", num_buckets).withColumnRenamed(
        "row_count", "flights"
    )


def label_balance(flights: DataFrame) -> DataFrame:
    """Compute the class distribution of each candidate label and disruption flag."""
    flags = rules.lateness_flags()
    counts_df = value_counts(
        flights.withColumns(flags), [*flags, "cancelled", "diverted"]
    )
    # Only five rows, one per flag, so it is safe to broadcast.
    totals_df = counts_df.groupBy("column_name").agg(F.sum("frequency").alias("total"))
    return counts_df.join(broadcast(totals_df), "column_name").select(
        col("column_name").alias("flag"),
        col("value").alias("flag_value"),
        col("frequency").alias("flights"),
        (col("frequency") / col("total")).alias("share"),
    )


def delay_histogram(flights: DataFrame) -> DataFrame:
    """Compute histograms with ten equal-width bins for both delays and both departure labels."""
    flagged_df = flights.withColumns(rules.lateness_flags())
    histogram_df = histograms.histogram(
        flagged_df, [*DELAY_COLUMNS, "dep_del15", "dep_del30"]
    )
    return histogram_df.withColumnRenamed("frequency", "flights")


def delay_density_histogram(flights: DataFrame) -> DataFrame:
    """Compute unit-area histograms of departure and arrival delays."""
    return histograms.density_histogram(flights, DELAY_COLUMNS).withColumnRenamed(
        "frequency", "flights"
    )


def _aircraft_stats(flights: DataFrame) -> tuple[DataFrame, SortKeys]:
    stats_df = group_stats(flights, "tail_num", col("dep_delay"), "delay")
    return stats_df, [-col("delay_count"), "tail_num"]


def aircraft_delay_stats(flights: DataFrame) -> DataFrame:
    """Compute departure delay statistics per aircraft, ranked by flight count."""
    stats_df, sort_keys = _aircraft_stats(flights)
    return with_row_number(stats_df, [], sort_keys).drop("places")


def aircraft_extreme_shares(
    flights: DataFrame, top_n: int = 10, bottom_n: int = 9
) -> DataFrame:
    """Return mean delays of the most and least flown aircraft, each as a share of its group's sum."""
    stats_df, sort_keys = _aircraft_stats(flights)
    means_df = stats_df.select("tail_num", "delay_count", "delay_mean")
    extremes = {
        "most": first_rows(means_df, sort_keys, top_n),
        "least": last_rows(means_df, sort_keys, bottom_n),
    }
    group_total = F.sum("delay_mean").over(Window.partitionBy("extreme"))
    return union_with_source(extremes, "extreme").withColumn(
        "share", try_divide("delay_mean", group_total)
    )


def destination_delay_rates(flights: DataFrame) -> DataFrame:
    """Compute the late departure rate per destination, ranked by flight count."""
    stats_df = group_stats(flights, "dest", rules.is_late_departure(), "late").select(
        "dest",
        col("late_count").alias("flights"),
        "late_min",
        "late_max",
        col("late_sum").alias("late_flights"),
        col("late_mean").alias("late_rate"),
        "late_std",
    )
    return with_row_number(
        stats_df, [], [-col("flights"), -col("late_flights"), "dest"]
    ).drop("places")


def _count_flights_by(flights: DataFrame, column: str) -> DataFrame:
    return flights.groupBy(column).agg(F.count("*").alias("flights"))


def _rank_airports(
    flights: DataFrame,
    select_rows: Callable[[DataFrame, SortKeys, int], DataFrame],
    count: int,
) -> DataFrame:
    sort_keys = [-col("flights"), "airport"]
    ranked_by_role = {
        role: select_rows(
            _count_flights_by(flights, role).withColumnRenamed(role, "airport"),
            sort_keys,
            count,
        )
        for role in AIRPORT_ROLES
    }
    return union_with_source(ranked_by_role, "role")


def busiest_airports(flights: DataFrame, count: int = 20) -> DataFrame:
    """Return the origins and destinations with the most flights."""
    return _rank_airports(flights, first_rows, count)


def quietest_airports(flights: DataFrame, count: int = 20) -> DataFrame:
    """Return the origins and destinations with the fewest flights, ranked by descending count."""
    return _rank_airports(flights, last_rows, count)


def _traffic_quartiles(
    flights: DataFrame,
    column: str,
    quantile_fn: Callable[[float], Column],
    count_alias: str,
) -> DataFrame:
    summary_df = distribution.tabulate(
        _count_flights_by(flights, column), [], "flights"
    ).agg(
        distribution.value_count().alias(count_alias),
        *(
            quantile_fn(percent / 100).alias(f"q{percent}")
            for percent in QUARTILE_PERCENTS
        ),
    )
    quartiles = (
        {"percent": percent, "flights": col(f"q{percent}")}
        for percent in QUARTILE_PERCENTS
    )
    return summary_df.select(explode_records(*quartiles), count_alias)


def origin_traffic_quartiles(flights: DataFrame) -> DataFrame:
    """Compute interpolated quartiles of the flight count per origin."""
    return _traffic_quartiles(flights, "origin", distribution.quantile, "airports")


def carrier_traffic_quartiles(flights: DataFrame) -> DataFrame:
    """Compute quartiles of the training flight count per carrier, using the nearest observed value."""
    train_df = training_flights(flights)
    return _traffic_quartiles(
        train_df, "unique_carrier", distribution.nearest_quantile, "carriers"
    )


def seasonal_counts(flights: DataFrame) -> DataFrame:
    """Count flights per month and per weekday."""
    periods_df = flights.withColumnsRenamed(
        {"flight_month": "month", "day_of_week": "weekday"}
    )
    return value_counts(periods_df, ["month", "weekday"]).toDF(
        "period", "period_value", "flights"
    )


def category_frequencies(flights: DataFrame) -> DataFrame:
    """Count flights per carrier, airport and aircraft, ranking the values within each column."""
    counts_df = value_counts(flights, CATEGORICAL_COLUMNS).toDF(
        "column_name", "category", "flights"
    )
    ranked_df = with_row_number(
        counts_df, ["column_name"], [-col("flights"), "category"]
    )
    return ranked_df.withColumnRenamed("places", "distinct_values")


def carrier_tier_counts(flights: DataFrame) -> DataFrame:
    """Count flights and carriers per tier: all rows for exploration, training rows for the model."""

    def count_by_tier(df: DataFrame, tiers: Mapping[str, Sequence[str]]) -> DataFrame:
        return (
            _count_flights_by(df, "unique_carrier")
            .groupBy(map_to_tier(col("unique_carrier"), tiers).alias("tier"))
            .agg(F.sum("flights").alias("flights"), F.count("*").alias("carriers"))
            .dropna(subset="tier")
        )

    counts_by_scheme = {
        "explore": count_by_tier(flights, rules.EXPLORATION_TIERS),
        "model": count_by_tier(training_flights(flights), rules.MODEL_TIERS),
    }
    return union_with_source(counts_by_scheme, "scheme")


def delay_cause_correlation(flights: DataFrame) -> DataFrame:
    """Compute pairwise correlations between delay causes."""
    correlations_df = profiling.correlations(flights, rules.DELAY_CAUSES)
    return correlations_df.toDF("cause_a", "cause_b", "flights", "correlation")
