"""Business rules for the delay study: label thresholds, cleaning rules and error costs."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, make_date

from offblock.functions.calendar import is_valid_hhmm, is_valid_date
from offblock.functions.conditions import any_of
from offblock.functions.metrics import ErrorCosts
from offblock.functions.numeric import binarize

# "Late" uses the industry-standard 15-minute threshold; the "delayed" label uses 30 minutes.
LATE_THRESHOLD_MINUTES = 15
DELAYED_THRESHOLD_MINUTES = 30

TEST_FRACTION = Fraction(3, 10)
SPLIT_SEED = 123

# Cost per prediction for each confusion matrix cell, with "delayed" as the positive class.
FORECAST_COSTS = ErrorCosts(
    tp=Decimal("16.6"), fn=Decimal("81.3"), fp=Decimal("0.5"), tn=Decimal("0")
)

# Sentinel for an unknown aircraft, spelled as it appears in the source data.
PLACEHOLDER_TAIL_NUM = "Unknow"

DATE_PARTS = ("flight_year", "flight_month", "day_of_month")
MONTH_START_SQL = "make_date(flight_year, flight_month, 1)"
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Model input columns. Schedule inputs are known in advance, outcome inputs only after landing.
SCHEDULE_INPUTS = (
    "flight_month",
    "day_of_month",
    "day_of_week",
    "crs_dep_time",
    "crs_arr_time",
    "unique_carrier",
    "flight_num",
    "tail_num",
    "crs_elapsed_time",
    "origin",
    "dest",
    "distance",
)
OUTCOME_INPUTS = ("taxi_in", *DELAY_CAUSES)
MODEL_INPUTS = (*SCHEDULE_INPUTS, *OUTCOME_INPUTS)

# Carrier codes by popularity tier. Exploratory analysis and the model use different groupings.
EXPLORATION_TIERS = {
    "highly_popular": ("WN",),
    "popular": ("AA", "MQ", "UA", "OO", "DL", "XE", "CO"),
    "unpopular": (
        "US",
        "EV",
        "NW",
        "FL",
        "YV",
        "B6",
        "OH",
        "9E",
        "AS",
        "F9",
        "HA",
        "AQ",
    ),
}
MODEL_TIERS = {
    "popular": ("WN", "AA", "MQ", "UA", "OO"),
    "average": ("DL", "XE", "CO", "US", "EV", "NW", "FL", "YV", "B6"),
    "unpopular": ("OH", "9E", "AS", "F9", "HA", "AQ"),
}

# Airport types that denote a size, in order of precedence for airports listed with several.
AIRPORT_SIZES = ("large_airport", "medium_airport", "small_airport")


def flight_date() -> Column:
    """Return the scheduled departure date."""
    return make_date(*DATE_PARTS)


def month_start() -> Column:
    """Return the first day of the scheduled departure month."""
    return expr(MONTH_START_SQL)


def is_late_departure() -> Column:
    """Return 1 if the departure delay exceeds 15 minutes, else 0 (including null delays)."""
    return binarize(col("dep_delay"), LATE_THRESHOLD_MINUTES)


def is_late_arrival() -> Column:
    """Return 1 if the arrival delay exceeds 15 minutes, else 0 (including null delays)."""
    return binarize(col("arr_delay"), LATE_THRESHOLD_MINUTES)


def is_delayed() -> Column:
    """Return the label: 1 if the departure delay exceeds 30 minutes, else 0."""
    return binarize(col("dep_delay"), DELAYED_THRESHOLD_MINUTES)


def lateness_flags() -> dict[str, Column]:
    """Return the three candidate label expressions, keyed by column name."""
    return {
        "dep_del15": is_late_departure(),
        "arr_del15": is_late_arrival(),
        "dep_del30": is_delayed(),
    }


def has_known_aircraft() -> Column:
    """Check that ``tail_num`` is not the placeholder. Nulls yield null, so filters drop them."""
    return col("tail_num") != PLACEHOLDER_TAIL_NUM


def cleaning_rules() -> dict[str, Column]:
    """Return the named conditions that exclude a flight from modelling, in evaluation order."""
    return {
        "no_tail_num": isnull("tail_num"),
        "no_elapsed_time": isnull("crs_elapsed_time"),
        "placeholder_tail_num": col("tail_num") == PLACEHOLDER_TAIL_NUM,
    }


def is_usable() -> Column:
    """Check that no cleaning rule excludes the flight."""
    return ~any_of(cleaning_rules().values())


def has_valid_schedule() -> Column:
    """Check that the date, weekday and scheduled times are valid and the distance is positive."""
    return (
        is_valid_date(*map(col, DATE_PARTS))
        & col("day_of_week").between(1, 7)
        & is_valid_hhmm(col("crs_dep_time"))
        & is_valid_hhmm(col("crs_arr_time"))
        & (col("distance") > 0)
    )
