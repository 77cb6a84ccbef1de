"""Numeric column expressions and array literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    from_json,
    length,
    lit,
    try_divide,
    when,
)

ZERO_TOLERANCE = 1e-12


def literal_array(values: Iterable[float | str], element_type: str) -> Column:
    """Build an array literal with a few JVM calls in total instead of several per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def binarize(value: Column, threshold: float | Column) -> Column:
    """Return 1 if the value is strictly above the threshold, otherwise 0 (including for null)."""
    return when(value > threshold, 1).otherwise(0)


def zero_if_tiny(value: Column) -> Column:
    """Replace near-zero floating-point error, such as the result of sin(pi), with exact zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 where it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def power_of_two_floor(count: Column) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(count)) - 1)
