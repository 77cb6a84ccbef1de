"""Stratified splits, folds and samples of exact size, without a sort or shuffle of the input.

Rows are ordered by a salted MD5 digest of their ID. Instead of ranking them, a few counting
passes find the digest at each split boundary, so assignment becomes a comparison that any later
scan can reproduce. The result is independent of input order and partitioning.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit, md5, when

from offblock.operators.selection import HexKeyIndex


class StratifiedShuffle:
    """A reproducible random ordering of the rows within each stratum, such as a class label.

    Strata must be non-null, low-cardinality integers. IDs must be non-null and unique.
    """

    def __init__(
        self, rows: DataFrame, stratum_col: str, id_col: str, salt: str
    ) -> None:
        self._stratum = col(stratum_col)
        self._digest = md5(concat(lit(f"{salt}:"), col(id_col).cast("string")))
        self._order = HexKeyIndex(rows, self._stratum, self._digest)
        self.sizes = self._order.sizes

    def parts(self, *split_specs: Mapping[int, Sequence[int]]) -> list[Column]:
        """Return one column per split spec, holding each row's 0-based split index.

        A split spec maps each stratum to the cumulative row counts at which its splits end.
        """
        positions = list(
            {(key, end) for spec in split_specs for key in spec for end in spec[key]}
        )
        bounds = dict(zip(positions, self._order.bounds(positions), strict=True))

        def build_split_index(spec: Mapping[int, Sequence[int]]) -> Column:
            split_index = lit(0)
            for split_ends in zip(*spec.values(), strict=True):
                stratum_bounds = (
                    when(self._stratum == key, bounds[key, end])
                    for key, end in zip(spec, split_ends, strict=True)
                )
                split_index += (self._digest >= coalesce(*stratum_bounds)).cast("int")
            return split_index

        return [build_split_index(spec) for spec in split_specs]


def round_half_up(value: Fraction) -> int:
    """Round to the nearest integer, with ties rounded up."""
    return floor(value + Fraction(1, 2))


def fold_sizes(rows: int, num_folds: int) -> list[int]:
    """Return fold sizes that differ by at most one, largest first."""
    return [(rows + num_folds - 1 - fold) // num_folds for fold in range(num_folds)]


def is_holdout(
    shuffle: StratifiedShuffle,
    fraction: Fraction,
    prior_counts: Mapping[int, int] | None = None,
) -> Column:
    """Flag exactly ``fraction`` of each stratum as holdout, rounding the row count half up.

    ``prior_counts`` gives the number of rows per stratum already split this way. The fraction then
    applies to the cumulative total, so rounding errors do not accumulate.
    """

    def get_holdout_size(stratum: int) -> int:
        prior_count = (prior_counts or {}).get(stratum, 0)
        total_count = prior_count + shuffle.sizes[stratum]
        return round_half_up(fraction * total_count) - round_half_up(
            fraction * prior_count
        )

    return (
        shuffle.parts(
            {stratum: [get_holdout_size(stratum)] for stratum in shuffle.sizes}
        )[0]
        == 0
    )


def assign_fold(shuffle: StratifiedShuffle, num_folds: int) -> Column:
    """Assign each row a 0-based fold, preserving the stratum proportions in every fold."""
    return assign_sample_folds(shuffle, [sum(shuffle.sizes.values())], num_folds)[0]


def allocate_proportionally(
    sample_size: int, stratum_sizes: Mapping[int, int]
) -> dict[int, int]:
    """Allocate exactly ``sample_size`` rows across the strata in proportion to their sizes.

    Rounding ties favor the higher stratum.
    """
    total = sum(stratum_sizes.values())
    strata = sorted(stratum_sizes, reverse=True)
    cumulative_sizes = accumulate(
        (stratum_sizes[stratum] for stratum in strata), initial=0
    )
    edges = (
        round_half_up(Fraction(sample_size * size, total)) for size in cumulative_sizes
    )
    return {
        stratum: end - start for stratum, (start, end) in zip(strata, pairwise(edges))
    }


def assign_sample_folds(
    shuffle: StratifiedShuffle, sample_sizes: Sequence[int], num_folds: int
) -> list[Column]:
    """Return one fold column per stratified sample size, null for rows outside that sample.

    Each sample is a prefix of every stratum's ordering, so larger samples contain smaller ones.
    """
    split_specs = (
        {
            stratum: list(accumulate(fold_sizes(num_sampled, num_folds)))
            for stratum, num_sampled in allocate_proportionally(
                sample_size, shuffle.sizes
            ).items()
        }
        for sample_size in sample_sizes
    )
    return [
        get(lit(list(range(num_folds))), index) for index in shuffle.parts(*split_specs)
    ]
