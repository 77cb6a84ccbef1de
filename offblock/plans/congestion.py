"""Point-in-time airport traffic and backlog features, as of one hour before departure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from offblock.functions.calendar import clock_hour, clock_minute
from offblock.operators.grouping import explode_records
from offblock.operators.joins import Lookup
from offblock.plans import rules
from offblock.sources.workspace import materialize

# The lookback window ends at the cutoff, CUTOFF_MINUTES before the scheduled departure.
CUTOFF_MINUTES = 60
LOOKBACK_MINUTES = 180
NEARBY_MINUTES = 60

_COUNTER_COLUMNS = ("due_now", "nearby", "departed", "minutes_late", "overdue")
# A longer delay puts the departure outside the valid date range, so no lookback window contains it.
_MAX_DELAY_MINUTES = 1e10
_MINUTES_PER_DAY = 24 * 60


def congestion_features(flights: DataFrame) -> DataFrame:
    """Compute four congestion features per flight from the other flights at its origin.

    ``scheduled_nearby`` counts flights scheduled within an hour of it. ``recent_departures`` counts
    flights that departed in the lookback window, and ``recent_mean_delay`` is their mean delay.
    ``overdue_flights`` counts flights scheduled in the window that had not departed by the cutoff;
    a null delay means the flight never departed.

    A sweep line avoids a self-join. Each flight contributes to each feature over one time interval,
    so it emits an increment at the start and a decrement at the end, and running totals per origin
    give the values. Intervals are shorter than a day, so each day is aggregated independently from
    the flights that overlap it.
    """
    dep_time = col("crs_dep_time")
    epoch_day = unix_date(rules.flight_date()).cast("long")
    delay = col("dep_delay")
    clamped_delay = least(
        greatest(delay, lit(-_MAX_DELAY_MINUTES)), lit(_MAX_DELAY_MINUTES)
    )
    clamped_delay = when(delay.isNull(), _MAX_DELAY_MINUTES).otherwise(clamped_delay)
    schedule_df = flights.select(
        "flight_id",
        "origin",
        ((epoch_day * 24 + clock_hour(dep_time)) * 60 + clock_minute(dep_time)).alias(
            "minute"
        ),
        floor(clamped_delay).alias("whole_delay"),
        # Decimals cancel exactly, so the running total accumulates no floating-point error.
        clamped_delay.cast("decimal(28, 15)").alias("delay"),
    )

    # A flight that departed hours early falls in its own lookback window and must be excluded.
    in_own_lookback = (col("whole_delay") + CUTOFF_MINUTES).between(
        -LOOKBACK_MINUTES, -1
    )
    departures = col("departed") - in_own_lookback.cast("int")
    minutes_late = col("minutes_late") - when(in_own_lookback, col("delay")).otherwise(
        0
    )
    return (
        Lookup.of(
            materialize(_running_totals_at_departure(schedule_df), "congestion"),
            "origin",
            "minute",
        )
        .attach(schedule_df)
        .select(
            "flight_id",
            (col("nearby") - 1).alias("scheduled_nearby"),
            departures.alias("recent_departures"),
            try_divide(minutes_late.cast("double"), departures).alias(
                "recent_mean_delay"
            ),
            col("overdue").alias("overdue_flights"),
        )
    )


def _running_totals_at_departure(schedule_df: DataFrame) -> DataFrame:
    """Return the running totals for each ``origin`` and ``minute`` with a scheduled departure.

    To reduce shuffle size, flights with the same origin, minute and whole-minute delay are
    pre-aggregated into one row, which is exploded into seven delta events only after the shuffle.
    """
    grouped_df = schedule_df.groupBy("origin", "minute", "whole_delay").agg(
        count("*").alias("flights"), F.sum("delay").alias("delays")
    )
    event_days = array(
        *(floor(event["minute"] / _MINUTES_PER_DAY) for event in _build_delta_events())
    )
    per_day_df = grouped_df.withColumn("day", explode(array_distinct(event_days)))
    events_df = per_day_df.repartition("origin", "day").select(
        "origin", "day", explode_records(*_build_delta_events())
    )

    # Collapse earlier events into the minute before the day starts to bound the window partition size.
    day_start = col("day") * _MINUTES_PER_DAY
    per_minute_df = (
        events_df.filter(col("minute") < day_start + _MINUTES_PER_DAY)
        .groupBy("origin", "day", greatest("minute", day_start - 1).alias("minute"))
        .agg(*(F.sum(name).alias(name) for name in _COUNTER_COLUMNS))
    )
    day_window = Window.partitionBy("origin", "day").orderBy("minute")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: zeroifnull(F.sum(name).over(cumulative_window))
        for name in _COUNTER_COLUMNS[1:]
    }
    is_scheduled = (col("due_now") > 0) & (col("minute") >= day_start)
    return (
        per_minute_df.withColumns(running_totals)
        .filter(is_scheduled)
        .select("origin", "minute", *_COUNTER_COLUMNS[1:])
    )


def _build_delta_events() -> list[dict]:
    """Build the counter deltas for one pre-aggregated row of flights.

    Each delta applies to flights scheduled at or after the event's ``minute``.
    """
    scheduled_minute = col("minute")
    flight_count = col("flights")
    delay_sum = col("delays")
    overdue_start = scheduled_minute + CUTOFF_MINUTES + 1
    departed_start = overdue_start + col("whole_delay")
    overdue_duration = least(greatest("whole_delay", lit(0)), lit(LOOKBACK_MINUTES))

    def make_event(minute: Column, **deltas: Column) -> dict:
        # Default minutes_late to null: sum() skips a null much faster than it adds a decimal zero.
        return {
            "minute": minute,
            **dict.fromkeys(_COUNTER_COLUMNS, 0),
            "minutes_late": None,
            **deltas,
        }

    return [
        make_event(scheduled_minute, due_now=flight_count),
        make_event(scheduled_minute - NEARBY_MINUTES, nearby=flight_count),
        make_event(scheduled_minute + NEARBY_MINUTES + 1, nearby=-flight_count),
        make_event(departed_start, departed=flight_count, minutes_late=delay_sum),
        make_event(
            departed_start + LOOKBACK_MINUTES,
            departed=-flight_count,
            minutes_late=-delay_sum,
        ),
        make_event(overdue_start, overdue=flight_count),
        make_event(overdue_start + overdue_duration, overdue=-flight_count),
    ]
