"""Date and time features under two calendar conventions.

The legacy calendar has three quirks: times before 1 a.m. use their minutes as the hour, May has
30 days and February always 29, and the "weekend" is Sunday and Monday. It is the default because
existing models and their published metrics depend on it. The true calendar fixes all three.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, when

from offblock.functions.calendar import (
    clock_hour,
    clock_minute,
    month_length,
    cyclical_encode,
)

# Days per month, January to December, in the legacy calendar. The same for every year.
LEGACY_MONTH_LENGTHS = (31, 29, 31, 30, 30, 30, 31, 31, 30, 31, 30, 31)


@dataclass(frozen=True)
class Calendar:
    """Rules for deriving hours, month lengths and weekends from a flight's schedule."""

    hour: Callable[[Column], Column]
    days_in_month: Callable[[], Column]
    weekend_days: tuple[int, ...]

    def features(self) -> dict[str, Column]:
        """Return date and time components, then sine/cosine encodings of seven cyclical features."""
        feature_cols = {}
        for prefix in ("dep", "arr"):
            scheduled_time = col(f"crs_{prefix}_time")
            feature_cols[f"{prefix}_hour"] = self.hour(scheduled_time)
            feature_cols[f"{prefix}_minute"] = clock_minute(scheduled_time)
        feature_cols["days_in_month"] = self.days_in_month()
        feature_cols["is_weekend"] = (
            col("day_of_week").isin(*self.weekend_days).cast("int")
        )

        cyclical_features = {
            "month": (col("flight_month"), 12),
            "day_of_month": (col("day_of_month"), feature_cols["days_in_month"]),
            "day_of_week": (col("day_of_week"), 7),
            "dep_hour": (feature_cols["dep_hour"], 24),
            "dep_minute": (feature_cols["dep_minute"], 60),
            "arr_hour": (feature_cols["arr_hour"], 24),
            "arr_minute": (feature_cols["arr_minute"], 60),
        }
        for name, (value, period) in cyclical_features.items():
            feature_cols |= cyclical_encode(name, value, period)
        return feature_cols


LEGACY_CALENDAR = Calendar(
    hour=lambda hhmm: when(hhmm < 100, hhmm).otherwise(clock_hour(hhmm)),
    days_in_month=lambda: get(lit(list(LEGACY_MONTH_LENGTHS)), col("flight_month") - 1),
    weekend_days=(1, 7),
)

TRUE_CALENDAR = Calendar(
    hour=clock_hour,
    days_in_month=lambda: month_length(col("flight_year"), col("flight_month")),
    weekend_days=(6, 7),
)

CALENDARS = {"legacy": LEGACY_CALENDAR, "true": TRUE_CALENDAR}
