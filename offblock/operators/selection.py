"""Radix selection: find exact positions in a sort order by counting instead of sorting.

Keys are fixed-length hex strings. Each pass counts rows by their next three digits, but only in
buckets that contain a target position, so it returns a bounded number of counts and shuffles no
input rows. Four passes can distinguish a trillion uniformly distributed keys.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, lower, lpad, substring, when

from offblock.functions.numeric import literal_array
from offblock.operators.checks import InputValidationError

MAX_GROUPS = 64

_DIGITS_PER_PASS = 3
_HEX_UPPER_BOUND = "g"
_LONG_HEX_DIGITS = 16
_MIN_LONG = -(2**63)


class _Cut(NamedTuple):
    """A cut point within a group, ``offset`` rows into the keys that start with ``prefix``."""

    group: Hashable
    prefix: str
    offset: int

    def narrowed(self, buckets: Mapping[str, int]) -> "_Cut":
        offset = self.offset
        for prefix in sorted(
            bucket for bucket in buckets if bucket.startswith(self.prefix)
        ):
            if offset < buckets[prefix]:
                return _Cut(self.group, prefix, offset)
            offset -= buckets[prefix]
        return _Cut(self.group, self.prefix + _HEX_UPPER_BOUND, 0)


class HexKeyIndex:
    """A rank index over unique hex keys in a few groups, with per-group row counts in ``sizes``.

    If all keys share a known ``common_prefix``, pass it to avoid spending passes on those digits.
    """

    def __init__(
        self, rows: DataFrame, group: Column, key: Column, common_prefix: str = ""
    ) -> None:
        self._keys = rows.select(group.alias("group"), key.alias("key"))
        self._digits = len(common_prefix) + _DIGITS_PER_PASS
        self._buckets = _count_prefix_buckets(self._keys, self._digits, MAX_GROUPS)
        self.sizes = {
            name: sum(buckets.values()) for name, buckets in self._buckets.items()
        }

    def bounds(self, positions: Sequence[tuple[Hashable, int]]) -> list[str]:
        """For each ``(group, n)``, return a bound with exactly ``n`` of the group's keys below it."""
        cuts = [
            _Cut(group, "", rank).narrowed(self._buckets[group])
            for group, rank in positions
        ]
        prefix_len = self._digits
        while prefixes := {cut.prefix for cut in cuts if cut.offset}:
            if min(map(len, prefixes)) < prefix_len:
                raise InputValidationError("Rows that share an id cannot be parted")
            candidates = self._keys.filter(
                substring("key", 1, prefix_len).isin(*prefixes)
            )
            prefix_len += _DIGITS_PER_PASS
            buckets = _count_prefix_buckets(
                candidates, prefix_len, len(prefixes) * len(self.sizes)
            )
            cuts = [
                cut.narrowed(buckets[cut.group]) if cut.offset else cut for cut in cuts
            ]
        return [cut.prefix for cut in cuts]


def _count_prefix_buckets(
    keys_df: DataFrame, prefix_len: int, max_parents: int
) -> dict[Hashable, dict[str, int]]:
    """Count rows per group and key prefix, within at most ``max_parents`` parent buckets."""
    max_buckets = max_parents * 16**_DIGITS_PER_PASS
    counts = (
        keys_df.groupBy("group", substring("key", 1, prefix_len))
        .count()
        .limit(max_buckets + 1)
        .toArrow()
    )
    if len(counts) > max_buckets:
        raise InputValidationError(
            f"Positions can be found in at most {MAX_GROUPS} groups at once"
        )
    bucket_sizes = defaultdict(dict)
    for group, prefix, count in zip(*counts.to_pydict().values(), strict=True):
        if prefix is None:
            raise InputValidationError("Rows without an id cannot be placed")
        bucket_sizes[group][prefix] = count
    return dict(bucket_sizes)


def with_equal_frequency_bins(rows: DataFrame, id_col: str, num_bins: int) -> DataFrame:
    """Add ``band``, equal to ``num_bins * p // n`` for row p of n ordered by a unique integer ID."""
    row_id = col(id_col).cast("long")
    num_rows, min_id, max_id = rows.agg(
        F.count("*"), F.min(row_id), F.max(row_id)
    ).first()
    starts = [
        start
        for i in range(1, num_bins)
        if (start := -(-i * num_rows // num_bins)) < num_rows
    ]
    if not starts:
        return rows.withColumn("band", lit(0))

    # Flip the sign bit so that the hex strings sort in the same order as the signed IDs.
    key = lower(lpad(F.hex(row_id.bitwiseXOR(_MIN_LONG)), _LONG_HEX_DIGITS, "0"))
    prefix = commonprefix(
        [f"{end - _MIN_LONG:0{_LONG_HEX_DIGITS}x}" for end in (min_id, max_id)]
    )
    bounds = HexKeyIndex(rows, lit(True), key, prefix).bounds(
        [(True, start) for start in starts]
    )
    last_ids = [
        int(bound.ljust(_LONG_HEX_DIGITS, "0"), 16) + _MIN_LONG - 1 for bound in bounds
    ]
    return with_bucket(
        rows, "band", row_id, literal_array(last_ids, "long"), len(last_ids)
    )


def with_bucket(
    rows: DataFrame, output_col: str, value: Column, bounds: Column, max_bounds: int
) -> DataFrame:
    """Add the count of ascending ``bounds`` (up to ``max_bounds``) below ``value``, by binary search."""
    rows = rows.withColumn(output_col, lit(0))
    for bit in reversed(range(max_bounds.bit_length())):
        probe = col(output_col) + (1 << bit)
        next_index = when(get(bounds, probe - 1) < value, probe)
        rows = rows.withColumn(output_col, next_index.otherwise(col(output_col)))
    return rows
