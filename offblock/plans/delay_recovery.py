"""Delay recovery: per-group linear regression of arrival delay on departure delay."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from offblock.operators.group_functions import (
    GroupAggregator,
    ValueChunk,
    apply_per_group,
)

DELAY_COLUMNS = ["dep_delay", "arr_delay"]


class BivariateMoments(NamedTuple):
    """Mergeable statistics of delay pairs: count, departure delay range, means and co-moments."""

    size: int
    lowest: float
    highest: float
    means: np.ndarray
    products: np.ndarray


def measure_scatter(piece: ValueChunk) -> BivariateMoments | None:
    """Compute the bivariate moments of one chunk, or return None if its group has no delay pairs."""
    if not len(piece.values):
        return None
    pairs = np.column_stack([piece.values[name] for name in DELAY_COLUMNS])
    size = int(piece.counts.sum())
    means = piece.counts @ pairs / size
    comoments = (pairs - means).T * piece.counts @ (pairs - means)
    return BivariateMoments(size, pairs[0, 0], pairs[-1, 0], means, comoments)


def merge_scatters(
    lower: BivariateMoments, upper: BivariateMoments
) -> BivariateMoments:
    """Merge two partial aggregates, correcting the co-moments for the difference in means."""
    size = lower.size + upper.size
    mean_diff = upper.means - lower.means
    correction = np.outer(mean_diff, mean_diff) * (lower.size * upper.size / size)
    means = lower.means + mean_diff * (upper.size / size)
    comoments = lower.products + upper.products
    return BivariateMoments(
        size, lower.lowest, upper.highest, means, comoments + correction
    )


def fit_line(scatter: BivariateMoments | None) -> tuple:
    """Return the flight count, slope and intercept for ``LINEAR_FIT_AGGREGATOR``."""
    if scatter is None:
        return 0, None, None
    if scatter.lowest == scatter.highest:
        return scatter.size, None, None
    slope = scatter.products[0, 1] / scatter.products[0, 0]
    return scatter.size, slope, scatter.means[1] - slope * scatter.means[0]


def measure_misses(piece: ValueChunk) -> np.ndarray:
    """Return a chunk's total absolute error under the group's linear fit, and its flight count."""
    if piece.known["slope"] is None:
        return np.zeros(2)
    predicted = (
        piece.known["intercept"] + piece.known["slope"] * piece.values["dep_delay"]
    )
    abs_errors = np.abs(piece.values["arr_delay"] - predicted)
    return np.array([math.fsum(piece.counts * abs_errors), piece.counts.sum()])


def mean_miss(totals: np.ndarray) -> tuple:
    """Return the mean absolute error, or null if no line was fitted."""
    total_error, flight_count = totals
    return (total_error / flight_count if flight_count else None,)


LINEAR_FIT_AGGREGATOR = GroupAggregator(
    measure_scatter,
    merge_scatters,
    fit_line,
    "flights long, slope double, intercept double",
)
MEAN_ERROR_AGGREGATOR = GroupAggregator(
    measure_misses, np.add, mean_miss, "mean_miss double"
)


def delay_recovery(flights: DataFrame, key: str = "unique_carrier") -> DataFrame:
    """Fit arrival delay to departure delay by least squares per key, using flights that have both.

    A ``slope`` below 1 means that late flights make up time, and a negative ``intercept`` that the
    schedule has slack. ``mean_miss`` is the fit's mean absolute error in minutes. All three are
    null for groups with fewer than two distinct departure delays.
    """
    return apply_per_group(
        flights, [key], DELAY_COLUMNS, [LINEAR_FIT_AGGREGATOR, MEAN_ERROR_AGGREGATOR]
    )
