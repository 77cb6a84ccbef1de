"""Running totals, ranks and lags that scale to groups of any size.

A standard window sorts each group in a single task, which fails when a group holds all of a
model's scores or a third of all flights. This module range-partitions the rows by sort key first.
Windows run within each range, and a small table carries totals and last rows across boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from offblock.sources.workspace import checkpoint, materialize

SortKeys = Sequence[str | Column]

_RANGE_ID_COL = "_range"
_GLOBAL_GROUP_COL = "_whole_table"


def scan_in_order(
    rows: DataFrame,
    group_by: Sequence[str],
    order: SortKeys,
    *,
    running: Sequence[str] = (),
    previous: Sequence[str] = (),
    wide: bool = False,
) -> DataFrame:
    """Add running totals and lags in ascending ``order``, which must be unique within each group.

    Each column ``c`` in ``running`` must be non-null and adds ``running_c``, the inclusive
    cumulative sum, and ``total_c``, the group total. Each column in ``previous`` adds
    ``previous_c``, which is null in a group's first row. Negate a number to sort it descending.
    The rows are checkpointed, or written as Parquet if ``wide`` is set, which uses less space.
    """
    if not group_by:
        single_group = rows.withColumn(_GLOBAL_GROUP_COL, lit(True))
        scanned = scan_in_order(
            single_group,
            [_GLOBAL_GROUP_COL],
            order,
            running=running,
            previous=previous,
            wide=wide,
        )
        return scanned.drop(_GLOBAL_GROUP_COL)

    # Range bounds are sampled, so materialize to keep them stable across consumers and retries.
    partitioned = rows.repartitionByRange(*group_by, *order).withColumn(
        _RANGE_ID_COL, spark_partition_id()
    )
    if wide:
        ranged_df = materialize(partitioned, "ranges")
        num_ranges = 1 + (ranged_df.agg(F.max(_RANGE_ID_COL)).first()[0] or 0)
    else:
        ranged_df = checkpoint(partitioned)
        num_ranges = ranged_df.rdd.getNumPartitions()
    range_window = Window.partitionBy(*group_by, _RANGE_ID_COL).orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {}
    for name in running:
        new_cols[f"running_{name}"] = F.sum(name).over(running_window)
        new_cols[f"total_{name}"] = F.sum(name).over(total_window)
    for name in previous:
        new_cols[f"previous_{name}"] = lag(name).over(range_window)

    # Adaptive execution coalesces small ranges; if only one remains, no group spans a boundary.
    if num_ranges > 1:
        carries = broadcast(
            _compute_boundary_carries(ranged_df, group_by, order, running, previous)
        )
        repartitioned = ranged_df.repartitionById(num_ranges, _RANGE_ID_COL)
        ranged_df = repartitioned.join(
            carries, struct(*group_by, _RANGE_ID_COL) == col("_piece"), "left"
        )
        for name in running:
            new_cols[f"running_{name}"] += zeroifnull(f"_before_{name}")
            new_cols[f"total_{name}"] = coalesce(
                f"_total_{name}", new_cols[f"total_{name}"]
            )
        for name in previous:
            boundary_lag = when(
                row_number().over(range_window) == 1, col("_last_before")[name]
            )
            new_cols[f"previous_{name}"] = boundary_lag.otherwise(
                new_cols[f"previous_{name}"]
            )
    return ranged_df.withColumns(new_cols).select(*rows.columns, *new_cols)


def _compute_boundary_carries(
    ranged_df: DataFrame,
    group_by: Sequence[str],
    order: SortKeys,
    running: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute per-range offsets, totals and lag values for groups that span multiple ranges.

    Only a range's first and last groups can cross a boundary, so each range yields at most two rows.
    """
    segments = ranged_df.groupBy(*group_by, _RANGE_ID_COL).agg(
        max_by(struct(*previous), struct(*order)).alias("_last"),
        *(F.sum(name).alias(name) for name in running),
    )
    group_window = Window.partitionBy(*group_by).orderBy(_RANGE_ID_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carries = segments.select(
        struct(*group_by, _RANGE_ID_COL).alias("_piece"),
        F.count("*").over(total_window).alias("_pieces"),
        lag("_last").over(group_window).alias("_last_before"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in running
        ),
        *(F.sum(name).over(total_window).alias(f"_total_{name}") for name in running),
    )
    return carries.filter(col("_pieces") > 1)


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order: SortKeys
) -> DataFrame:
    """Add the 1-based row number ``place`` in ascending ``order`` and the group size ``places``."""
    scanned = scan_in_order(
        rows.withColumn("_row", lit(1)), group_by, order, running=["_row"]
    )
    renames = {"running__row": "place", "total__row": "places"}
    return scanned.withColumnsRenamed(renames).drop("_row")


def first_rows(rows: DataFrame, order: SortKeys, count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending ``order``, ``place`` first, without a full sort."""
    return _number_rows(rows.orderBy(*order).limit(count), order)


def first_rows_by_id(rows: DataFrame, id_col: str, count: int) -> DataFrame:
    """Like ``first_rows``, but ordered by a unique ID and optimized for wide tables.

    Only the ID column is scanned in full. The other columns are fetched using predicate pushdown.
    """
    ids = [row[0] for row in rows.select(id_col).orderBy(id_col).take(count)]
    return first_rows(rows.filter(col(id_col).isin(ids)), [id_col], count)


def last_rows(rows: DataFrame, order: SortKeys, count: int) -> DataFrame:
    """Return the last ``count`` rows in ascending ``order``, numbered from 1 in that order."""
    return _number_rows(rows.orderBy(*order, ascending=False).limit(count), order)


def _number_rows(small_df: DataFrame, order: SortKeys) -> DataFrame:
    entry = struct(struct(*order).alias("key"), struct(*small_df.columns).alias("row"))
    collected = small_df.agg(sort_array(collect_list(entry)).alias("entries"))
    return collected.select(posexplode("entries")).select(
        (col("pos") + 1).alias("place"), "col.row.*"
    )
