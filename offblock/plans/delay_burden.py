"""Delay concentration: whether an airport's delays come from many flights or a few very late ones."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from offblock.operators.group_functions import (
    GroupAggregator,
    ValueChunk,
    apply_per_group,
)

# Smaller magnitudes are floating-point error from delays that cancel out, and are reported as zero.
_EPSILON = 1e-9


class Moments(NamedTuple):
    """Mergeable delay statistics; ``squares`` is the sum of squared deviations from the mean."""

    size: int = 0
    lowest: float = math.inf
    highest: float = -math.inf
    total: float = 0.0
    squares: float = 0.0
    late: int = 0


def measure_moments(piece: ValueChunk) -> Moments:
    """Compute the moments of one chunk."""
    delays, counts = piece.values, piece.counts
    if not len(delays):
        return Moments()
    size = int(counts.sum())
    total = math.fsum(counts * delays)
    sum_squares = math.fsum(counts * (delays - total / size) ** 2)
    return Moments(
        size, delays[0], delays[-1], total, sum_squares, int(counts[delays > 0].sum())
    )


def merge_moments(lower: Moments, upper: Moments) -> Moments:
    """Merge two partial aggregates, correcting the sum of squares for the difference in means."""
    size = lower.size + upper.size
    mean_diff = upper.total / upper.size - lower.total / lower.size
    sum_squares = (
        lower.squares
        + upper.squares
        + mean_diff * mean_diff * (lower.size * upper.size / size)
    )
    total = lower.total + upper.total
    late_count = lower.late + upper.late
    return Moments(size, lower.lowest, upper.highest, total, sum_squares, late_count)


def describe_moments(moments: Moments) -> tuple:
    """Convert the moments to the output columns of ``DELAY_STATS_AGGREGATOR``."""
    size, min_delay, max_delay, total, sum_squares, late_count = moments
    if not size:
        return 0, None, None, None, None, 0.0, 0
    std = math.sqrt(sum_squares / (size - 1)) if size > 1 else None
    stats = (min_delay, max_delay, total / size, std, total)
    return (
        size,
        *(stat and (0.0 if abs(stat) < _EPSILON else stat) for stat in stats),
        late_count,
    )


def weigh_worst_tenth(piece: ValueChunk) -> np.ndarray:
    """Sum a chunk's delay minutes for the worst decile of late flights and for all late flights."""
    counts_above = piece.above + piece.counts.sum() - piece.counts.cumsum()
    worst_decile_counts = np.clip(
        (piece.known["late_flights"] + 9) // 10 - counts_above, 0, piece.counts
    )
    minutes = np.maximum(piece.values, 0)
    return np.array(
        [math.fsum(worst_decile_counts * minutes), math.fsum(piece.counts * minutes)]
    )


def share_of_minutes(minutes: np.ndarray) -> tuple:
    """Return the worst decile's share of delay minutes, or null if no flight was late."""
    worst_decile_minutes, total_minutes = minutes
    return (worst_decile_minutes / total_minutes if total_minutes else None,)


DELAY_STATS_AGGREGATOR = GroupAggregator(
    measure_moments,
    merge_moments,
    describe_moments,
    "delay_count long, delay_min double, delay_max double, delay_mean double, delay_std double, "
    "delay_sum double, late_flights long",
)
WORST_DECILE_AGGREGATOR = GroupAggregator(
    weigh_worst_tenth, np.add, share_of_minutes, "worst_tenth_share double"
)


def delay_burden(flights: DataFrame, key: str = "origin") -> DataFrame:
    """Compute departure delay statistics and delay concentration per key.

    ``worst_tenth_share`` is the fraction of all positive delay minutes that comes from the most
    delayed 10% of late flights, with the flight count rounded up.
    """
    summary_df = apply_per_group(
        flights, [key], "dep_delay", [DELAY_STATS_AGGREGATOR, WORST_DECILE_AGGREGATOR]
    )
    return summary_df.drop("late_flights")
