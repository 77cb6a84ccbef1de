"""Exact distances between distributions of any size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    isnull,
    struct,
    try_divide,
    when,
)

from offblock.functions.numeric import zero_if_tiny
from offblock.operators.ordered import scan_in_order


def ks_distance_from_baseline(
    df: DataFrame, group_col: str, sample_col: str, value_col: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between each sample and its group's baseline.

    The baseline is the rows where ``sample_col`` is null. Each group should have a modest number of
    other samples, such as months. Null values are excluded. The result also includes the row count
    and mean of both sides. If a group has no baseline, the baseline mean and distance are null.

    The largest difference between two empirical CDFs occurs at or just below a sample value,
    so the baseline is ranked once rather than replicated for each sample.
    """
    counts_df = (
        df.dropna(subset=value_col)
        .groupBy(group_col, sample_col, value_col)
        .agg(F.count("*").alias("rows"))
    )
    is_baseline = isnull(sample_col)
    values_df = counts_df.groupBy(group_col, value_col).agg(
        F.sum(when(is_baseline, col("rows")).otherwise(0)).alias("baseline"),
        collect_list(when(~is_baseline, struct(sample_col, "rows"))).alias("samples"),
    )
    values_df = values_df.withColumn("baseline_sum", col("baseline") * col(value_col))
    ranked_df = scan_in_order(
        values_df, [group_col], [value_col], running=["baseline", "baseline_sum"]
    )
    samples_df = ranked_df.select("*", inline("samples")).drop("samples")
    cumulative_df = scan_in_order(
        samples_df, [group_col, sample_col], [value_col], running=["rows"]
    )

    def ecdf_diff(ecdf: Callable[[str], Column]) -> Column:
        return F.abs(ecdf("rows") - ecdf("baseline"))

    ks_statistic = F.max(
        greatest(ecdf_diff(_ecdf_inclusive), ecdf_diff(_ecdf_exclusive))
    )
    baseline_mean = F.max(try_divide("total_baseline_sum", "total_baseline"))
    return cumulative_df.groupBy(group_col, sample_col).agg(
        F.max("total_baseline").alias("baseline_rows"),
        F.sum("rows").alias("sample_rows"),
        zero_if_tiny(baseline_mean).alias("baseline_mean"),
        zero_if_tiny(F.sum(col("rows") * col(value_col)) / F.sum("rows")).alias(
            "sample_mean"
        ),
        zero_if_tiny(ks_statistic).alias("distance"),
    )


def _ecdf_inclusive(count: str) -> Column:
    return try_divide(f"running_{count}", f"total_{count}")


def _ecdf_exclusive(count: str) -> Column:
    return try_divide(col(f"running_{count}") - col(count), f"total_{count}")
