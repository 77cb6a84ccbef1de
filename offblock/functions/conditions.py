"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the null values across the given columns in each row."""
    return sum((isnull(name).cast("int") for name in columns), lit(0))


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    branches = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*branches, lit(otherwise))
