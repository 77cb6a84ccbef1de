"""Approximate profiles and curves built from mergeable sketches.

Input rows are not shuffled: each task emits one fixed-size sketch per group.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offblock.functions.metrics import CONFUSION_CELLS
from offblock.functions.numeric import literal_array
from offblock.operators.curves import area_under_roc
from offblock.operators.joins import Lookup
from offblock.operators.profiling import QUARTILES, numeric_columns
from offblock.operators.selection import with_bucket
from offblock.sources.tables import create_local_dataframe
from offblock.sources.workspace import checkpoint

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size gives ranks a standard error of about 0.015%.
_KLL_SKETCH_SIZE = 8192
# Number of tasks whose sketches are pre-merged before the final per-column merge.
TASKS_PER_MERGE = 256
# Number of quantiles used to approximate each label's score distribution.
_ROC_POINTS = 1000


def _distinct_sketch(value: Column) -> Column:
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)


def sketch_groups(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    probabilities: Iterable[float],
    distinct: Sequence[str] = (),
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Compute a column's exact ``value_count``, ``minimum`` and ``maximum`` per group.

    ``quantiles`` holds one observed value per probability, with a rank error within about 0.05%.
    Each column ``c`` in ``distinct`` adds ``distinct_c``, its approximate distinct count.
    Sketches are merged in two stages so that no single task receives all of them.
    """
    value = col(column).cast("double")
    partials = (
        df.select("*", _merge_group_id(tasks_per_merge))
        .groupBy(*group_by, "_bundle")
        .agg(
            count(value).alias("value_count"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            kll_sketch_agg_double(value, _KLL_SKETCH_SIZE).alias("ranks"),
            *(
                _distinct_sketch(col(name)).alias(f"distinct_{name}")
                for name in distinct
            ),
        )
    )
    distinct_cols = [f"distinct_{name}" for name in distinct]
    return partials.groupBy(*group_by).agg(
        F.sum("value_count").alias("value_count"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        _merge_quantile_sketches(probabilities, _KLL_SKETCH_SIZE).alias("quantiles"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    )


def _merge_group_id(tasks_per_merge: int) -> Column:
    return floor(spark_partition_id() / tasks_per_merge).alias("_bundle")


def _merge_quantile_sketches(
    probabilities: Iterable[float], sketch_size: int
) -> Column:
    """Merge the ``ranks`` sketches and return quantiles, or null if every ``value_count`` is 0."""
    non_empty_sketch = when(col("value_count") > 0, col("ranks"))
    merged = kll_merge_agg_double(non_empty_sketch, sketch_size)
    quantiles = kll_sketch_get_quantile_double(
        merged, literal_array(probabilities, "double")
    )
    return when(count(non_empty_sketch) > 0, quantiles)


def approx_profile(
    df: DataFrame,
    sketch_size: int = _KLL_SKETCH_SIZE,
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Return each column's exact non-null count, approximate distinct count and quartiles as a row.

    Sketches are merged in two stages so that no single task receives all of them. If a quartile
    rank error of 0.5% is acceptable, a ``sketch_size`` of 1024 shuffles far less data.
    """
    numeric_cols = numeric_columns(df)

    def build_sketches(name: str) -> Column:
        value = col(name)
        kll_sketch = kll_sketch_agg_double(value.cast("double"), sketch_size)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            _distinct_sketch(value).alias("registers"),
            (kll_sketch if name in numeric_cols else lit(None).cast("binary")).alias(
                "ranks"
            ),
        )

    sketches = array(*map(build_sketches, df.columns)).alias("sketches")
    partials = (
        df.select("*", _merge_group_id(tasks_per_merge))
        .groupBy("_bundle")
        .agg(sketches)
    )
    column_stats = (
        partials.select(inline("sketches"))
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("registers")).alias("distinct_values"),
            _merge_quantile_sketches(QUARTILES.values(), sketch_size).alias(
                "quartiles"
            ),
        )
    )
    names_df = create_local_dataframe(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return names_df.join(broadcast(column_stats), "column_name", "left").select(
        "column_name",
        *(zeroifnull(name).alias(name) for name in ("value_count", "distinct_values")),
        *(col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)),
    )


def _filter_labeled_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(col("label").isNotNull() & col("score").isNotNull())


def approx_roc_auc_by_group(scored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute exact ``positives`` and ``negatives`` per group, and ``roc_auc`` to within 0.002.

    Each label's scores are approximated by 1,000 equally weighted quantiles. This shifts the
    label's CDF by at most about 0.001, regardless of score range or ties.
    """
    probabilities = ((i + 0.5) / _ROC_POINTS for i in range(_ROC_POINTS))
    sketches = sketch_groups(
        _filter_labeled_scores(scored_df), [*group_by, "label"], "score", probabilities
    )
    is_positive = col("label") == 1
    row_count = col("value_count")
    quantile_counts = (
        sketches.withColumn("score", explode("quantiles"))
        .groupBy(*group_by, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.max(when(is_positive, row_count).otherwise(0)).alias("positive_rows"),
            F.max(when(is_positive, 0).otherwise(row_count)).alias("negative_rows"),
        )
    )
    score_window = Window.partitionBy(*group_by).orderBy("score")
    return (
        quantile_counts.withColumn(
            "running_negatives", F.sum("negatives").over(score_window)
        )
        .groupBy(*group_by)
        .agg(
            F.max("positive_rows").alias("positives"),
            F.max("negative_rows").alias("negatives"),
            area_under_roc().alias("roc_auc"),
        )
    )


def confusion_at_quantiles(
    scored_df: DataFrame, group_col: str, steps: int = 100
) -> DataFrame:
    """Compute exact confusion matrices at ``steps + 1`` score-quantile thresholds per group.

    Scores strictly above a threshold are predicted positive. Step 0 uses the minimum score minus 1,
    so every row is predicted positive; the last step uses the maximum score, so none is.
    """
    labeled = _filter_labeled_scores(scored_df).select(group_col, "label", "score")
    sketches = sketch_groups(
        labeled, [group_col], "score", (step / steps for step in range(1, steps))
    )
    thresholds = concat(array(col("minimum") - 1), "quantiles", array("maximum"))
    grids = checkpoint(sketches.select(group_col, thresholds.alias("thresholds")))

    # Skip step 0, which every score exceeds: the number of remaining thresholds below a score is
    # the last step at which it is predicted positive.
    lookup = Lookup.of(
        grids.withColumn("thresholds", F.slice("thresholds", 2, steps)), group_col
    )
    bucketed = with_bucket(
        lookup.attach(labeled), "step", col("score"), col("thresholds"), steps
    )
    all_steps = grids.select(
        group_col, posexplode("thresholds").alias("step", "threshold")
    )
    step_counts = (
        bucketed.select(group_col, "step", "label")
        .unionByName(all_steps, allowMissingColumns=True)
        .groupBy(group_col, "step")
        .agg(
            F.max("threshold").alias("threshold"),
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )
    step_window = Window.partitionBy(group_col).orderBy("step")
    predicted_positive = step_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    predicted_negative = step_window.rowsBetween(Window.unboundedPreceding, -1)
    return step_counts.select(
        group_col,
        "step",
        "threshold",
        F.sum("positives").over(predicted_positive).alias("tp"),
        F.sum("positives").over(predicted_negative).alias("fn"),
        F.sum("negatives").over(predicted_positive).alias("fp"),
        F.sum("negatives").over(predicted_negative).alias("tn"),
    ).fillna(0, list(CONFUSION_CELLS))
