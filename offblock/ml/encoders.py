"""Encoders for high-cardinality categorical features, fitted on training data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, get, lit, when, zeroifnull

from offblock.functions.conditions import first_matching_name
from offblock.ml.persistence import StagePersistenceMixin
from offblock.ml.stages import LookupStage, LookupSpec
from offblock.operators import distribution
from offblock.operators.grouping import explode_records, value_counts
from offblock.sources.workspace import checkpoint


class KeyMean(NamedTuple):
    """Specifies a mean encoding: the mean of ``measure`` grouped by the string column ``key``."""

    key: str
    measure: str

    @property
    def output(self) -> str:
        """The output column name."""
        return f"{self.key}_mean_{self.measure}"


def unpivot_measures(
    df: DataFrame, means: Sequence[KeyMean], *id_cols: str
) -> DataFrame:
    """Unpivot to ``lookup``, ``lookup_key`` and ``value`` so all means aggregate in one pass."""
    records = (
        {"lookup": key, "lookup_key": col(key), "value": col(measure).cast("double")}
        for key, measure in means
    )
    return df.select(*id_cols, explode_records(*records)).filter(
        col("lookup_key").isNotNull()
    )


def compute_key_means(df: DataFrame, means: Sequence[KeyMean]) -> DataFrame:
    """Average ``value`` by ``lookup`` and ``lookup_key``. Keys with only null values get null."""
    grouped = unpivot_measures(df, means).groupBy("lookup", "lookup_key")
    return grouped.agg(avg("value").alias("value"))


def _build_lookup_specs(means: Sequence[KeyMean]) -> list[LookupSpec]:
    return [LookupSpec(mean.output, mean.key, mean.key) for mean in means]


@dataclass(frozen=True)
class PrecomputedMeans:
    """Means precomputed for multiple fits. Each ``value`` is an array with one entry per fit."""

    table: DataFrame
    means: Sequence[KeyMean]

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each mean onto ``df`` as an array column with one entry per fit."""
        return LookupStage(self.table, _build_lookup_specs(self.means)).transform(df)

    def pick(self, joined_df: DataFrame, fit_index: Column) -> DataFrame:
        """Replace each array from ``attach`` with its mean at ``fit_index``, or 0 if missing."""
        return joined_df.withColumns(self.picked(fit_index))

    def picked(self, fit_index: Column) -> dict[str, Column]:
        """Return the column expressions that ``pick`` applies, keyed by output name."""
        return {
            mean.output: zeroifnull(get(mean.output, fit_index)) for mean in self.means
        }

    def stage(self, fit_index: int) -> LookupStage:
        """Return the fitted lookup stage for a single fit."""
        lookup_df = self.table.withColumn("value", col("value")[fit_index]).dropna()
        return LookupStage(lookup_df, _build_lookup_specs(self.means), default=0.0)


class MeanEncoder(Estimator, StagePersistenceMixin):
    """Computes a mean per key. The fitted stage encodes keys that have no mean as 0.

    Unlike Spark's ``TargetEncoder``, which holds all keys in an in-memory map, this keeps the
    means in a DataFrame.
    """

    means = Param(Params._dummy(), "means", "key and measure of each mean")

    def __init__(self, means: Sequence[KeyMean] = ()) -> None:
        super().__init__()
        if len({mean.key for mean in means}) < len(means):
            raise ValueError("Each key can be encoded by one measure only")
        self._set(means=[list(mean) for mean in means])

    def fit_each(self, df: DataFrame, conditions: Sequence[Column]) -> PrecomputedMeans:
        """Compute the means over the rows matching each condition, in a single pass."""
        means = [KeyMean(*mean) for mean in self.getOrDefault(self.means)]
        unpivoted_df = unpivot_measures(
            df.withColumn("fits", array(*conditions)), means, "fits"
        )
        avg_exprs = (
            avg(when(col("fits")[i], col("value"))) for i in range(len(conditions))
        )
        means_df = unpivoted_df.groupBy("lookup", "lookup_key").agg(
            array(*avg_exprs).alias("value")
        )
        return PrecomputedMeans(checkpoint(means_df), means)

    def out_of_fold(self, df: DataFrame, num_folds: int) -> DataFrame:
        """Add out-of-fold means, computed for each row from the rows outside its ``fold``."""
        fold_col = col("fold")
        fold_means = self.fit_each(df, [fold_col != fold for fold in range(num_folds)])
        return fold_means.pick(fold_means.attach(df), fold_col)

    def _fit(self, dataset: DataFrame) -> LookupStage:
        return self.fit_each(dataset, [lit(True)]).stage(0)


def compute_frequency_tiers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bucket each column's values into tiers by the quartiles of its value counts.

    A value is ``popular`` above the upper quartile, ``unpopular`` at or below the lower one and
    ``average`` in between. Both quartiles are observed counts, not interpolated.
    """
    counts_df = checkpoint(value_counts(df, columns))
    # One row per input column, so it is small enough to broadcast.
    quartiles_df = (
        distribution.tabulate(counts_df, ["column_name"], "frequency")
        .groupBy("column_name")
        .agg(
            distribution.nearest_quantile(0.25).alias("lower_quartile"),
            distribution.nearest_quantile(0.75).alias("upper_quartile"),
        )
    )
    tier_conditions = {
        "popular": col("frequency") > col("upper_quartile"),
        "unpopular": col("frequency") <= col("lower_quartile"),
    }
    joined_df = counts_df.join(broadcast(quartiles_df), "column_name")
    return joined_df.withColumn(
        "tier", first_matching_name(tier_conditions, otherwise="average")
    )
