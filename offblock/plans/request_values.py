"""Forecast request features as plain Python functions that tolerate invalid input."""

import re

from offblock.ml.value_stage import ValueRule
from offblock.plans.rules import MODEL_TIERS, PLACEHOLDER_TAIL_NUM


def legacy_hour(time: int | None) -> float | None:
    """Return the hour of an hhmm time using the legacy calendar, which parses 0:45 as hour 45."""
    if time is None or time < 0:
        return None
    return float(time // 100 or time)


def minute(time: int | None) -> float | None:
    """Return the last two digits of an hhmm time."""
    return None if time is None or time < 0 else float(time % 100)


def carrier_tier(carrier: str | None) -> str | None:
    """Return the carrier's popularity tier in ``MODEL_TIERS``, or None if it is not listed."""
    return next(
        (tier for tier, carriers in MODEL_TIERS.items() if carrier in carriers), None
    )


def is_known_aircraft(tail_num: str | None) -> bool:
    """Return whether the tail number is neither null nor the placeholder."""
    return tail_num not in (None, PLACEHOLDER_TAIL_NUM)


def registration(tail_num: str | None) -> str | None:
    """Normalize a tail number to uppercase, stripping padding and trailing remarks.

    Return None for placeholders and malformed values.
    """
    match = re.match(r" *([A-Za-z0-9]+)[ ,]", f"{tail_num or ''} ")
    if not match or match[1].upper().startswith(PLACEHOLDER_TAIL_NUM.upper()):
        return None
    return match[1].upper()


REGISTRATION_RULE = ValueRule(
    "registration", "tail_num", registration, "string", costly=True
)

REQUEST_RULES = (
    ValueRule("dep_hour", "crs_dep_time", legacy_hour, "double"),
    ValueRule("dep_minute", "crs_dep_time", minute, "double"),
    ValueRule("arr_hour", "crs_arr_time", legacy_hour, "double"),
    ValueRule("arr_minute", "crs_arr_time", minute, "double"),
    ValueRule("carrier_tier", "unique_carrier", carrier_tier, "string"),
    ValueRule("tail_known", "tail_num", is_known_aircraft, "boolean"),
)
