"""Column expressions for dates, ``hhmm`` integer times and cyclical encoding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    sin,
    try_make_timestamp_ntz,
    weekday,
)

from offblock.functions.conditions import first_matching_name
from offblock.functions.numeric import zero_if_tiny


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour from an unpadded ``hhmm`` time: 45 gives 0 and 2400 gives 24."""
    return floor(hhmm / 100).cast("int")


def clock_minute(hhmm: Column) -> Column:
    """Extract the minute from an unpadded ``hhmm`` time."""
    return hhmm % 100


def is_valid_hhmm(hhmm: Column) -> Column:
    """Check whether the value is a valid time of day; midnight may be 0 or 2400."""
    return hhmm.between(0, 2400) & (clock_minute(hhmm) < 60)


def is_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Check whether year, month and day form a valid date in years 1 to 9999. Never raises."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return year.between(1, 9999) & midnight.isNotNull()


def month_length(year: Column, month: Column) -> Column:
    """Return the number of days in the given month and year."""
    return dayofmonth(last_day(make_date(year, month, lit(1))))


def us_holiday(date: Column) -> Column:
    """Return the name of the major US travel holiday on the given date, or null."""
    month, day = F.month(date), dayofmonth(date)
    is_monday = weekday(date) == 0
    is_thursday = weekday(date) == 3
    holidays = {
        "new_year": (month == 1) & (day == 1),
        "memorial_day": (month == 5) & is_monday & (day >= 25),
        "independence_day": (month == 7) & (day == 4),
        "labor_day": (month == 9) & is_monday & (day <= 7),
        "thanksgiving": (month == 11) & is_thursday & day.between(22, 28),
        "christmas": (month == 12) & (day == 25),
    }
    return first_matching_name(holidays)


def cyclical_encode(
    name: str, value: Column, period: int | Column
) -> dict[str, Column]:
    """Encode a periodic value as ``<name>_sin`` and ``<name>_cos`` so the cycle wraps around."""
    angle = value * math.tau / period
    return {
        f"{name}_sin": zero_if_tiny(sin(angle)),
        f"{name}_cos": zero_if_tiny(cos(angle)),
    }
