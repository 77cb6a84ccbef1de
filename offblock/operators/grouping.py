"""Grouped statistics and reshaping. All aggregations combine map-side before shuffling."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    max_by,
    stddev_samp,
    struct,
)

from offblock.operators import distribution


@dataclass(frozen=True)
class ExactQuantile:
    """An exact quantile for ``aggregate_groups``, computed in parallel for any group size."""

    column: str
    share: float


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column | ExactQuantile]
) -> DataFrame:
    """Return one row per group with the named aggregates as columns, in the given order."""
    native_aggs = [
        agg.alias(name) for name, agg in aggregates.items() if isinstance(agg, Column)
    ]
    quantiles_by_column: dict[str, list[Column]] = {}
    for name, agg in aggregates.items():
        if isinstance(agg, ExactQuantile):
            exprs = distribution.quantile(agg.share).alias(name)
            quantiles_by_column.setdefault(agg.column, []).append(exprs)

    results = [df.groupBy(*keys).agg(*native_aggs)] if native_aggs else []
    for column, exprs in quantiles_by_column.items():
        results.append(
            distribution.tabulate(df, keys, column).groupBy(*keys).agg(*exprs)
        )
    if len(results) == 1:
        return results[0]
    # Union and regroup instead of joining, so that groups with null keys are matched too.
    merge_exprs = (first(name, ignorenulls=True).alias(name) for name in aggregates)
    return union_tables(results).groupBy(*keys).agg(*merge_exprs)


def group_stats(df: DataFrame, key: str, value: Column, prefix: str) -> DataFrame:
    """Compute the count, min, max, mean, sample std and sum of ``value`` per non-null key."""
    statistics = {
        f"{prefix}_count": count(value),
        f"{prefix}_min": F.min(value),
        f"{prefix}_max": F.max(value),
        f"{prefix}_mean": avg(value),
        f"{prefix}_std": stddev_samp(value),
        f"{prefix}_sum": coalesce(F.sum(value), lit(0)),
    }
    return aggregate_groups(df.filter(col(key).isNotNull()), [key], statistics)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null values in same-typed columns as ``column_name``, ``value``, ``frequency``."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value").dropna()
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("frequency"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(
    tables: Mapping[str | int, DataFrame], source_col: str
) -> DataFrame:
    """Like ``union_tables``, with a leading ``source_col`` identifying each row's source table."""
    return union_tables(
        df.select(lit(key).alias(source_col), "*") for key, df in tables.items()
    )


def explode_records(*records: Mapping[str, object]) -> Column:
    """Build a ``select`` expression expanding each row to one per record of columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))
