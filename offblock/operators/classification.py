"""Confusion matrices and the classification reports derived from them.

The operators take scored rows with 0/1 ``label`` and ``prediction`` columns and can group by any
other columns, such as the model. Rows with a null label or prediction are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from offblock.functions import metrics
from offblock.functions.metrics import CONFUSION_CELLS, ErrorCosts
from offblock.functions.numeric import ratio_or_zero
from offblock.operators.grouping import explode_records


def confusion_totals(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fn``, ``fp`` and ``tn`` for each group with at least one evaluated row."""
    return (
        scored_df.groupBy(*by)
        .agg(*metrics.confusion_counts())
        .filter(metrics.evaluated_count() > 0)
    )


def confusion_cells(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each ``confusion_totals`` row into four rows with each cell's count and share."""
    cells = (
        {
            "label": label,
            "prediction": prediction,
            "cell": cell,
            "scored_rows": col(cell),
            "share": col(cell) / metrics.evaluated_count(),
        }
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return totals_df.select(*by, explode_records(*cells))


def class_report(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report both classes, accuracy, and macro and weighted averages per ``confusion_totals`` row."""
    tp, fn, fp, tn = map(col, CONFUSION_CELLS)
    positives = metrics.positive_count()
    negatives = metrics.negative_count()
    total = metrics.evaluated_count()
    pos_metrics = _compute_class_metrics(hits=tp, misses=fn, false_alarms=fp)
    neg_metrics = _compute_class_metrics(hits=tn, misses=fp, false_alarms=fn)
    report_lines = {
        "class_1": (pos_metrics, positives),
        "class_0": (neg_metrics, negatives),
        "accuracy": (dict.fromkeys(pos_metrics, (tp + tn) / total), total),
        "macro": (
            {name: (pos_metrics[name] + neg_metrics[name]) / 2 for name in pos_metrics},
            total,
        ),
        "weighted": (
            {
                name: (pos_metrics[name] * positives + neg_metrics[name] * negatives)
                / total
                for name in pos_metrics
            },
            total,
        ),
    }
    records = (
        {"line": line, **line_metrics, "support": support}
        for line, (line_metrics, support) in report_lines.items()
    )
    return totals_df.select(*by, explode_records(*records))


def _compute_class_metrics(
    hits: Column, misses: Column, false_alarms: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(hits, hits + false_alarms),
        "recall": ratio_or_zero(hits, hits + misses),
        "f1": ratio_or_zero(2 * hits, 2 * hits + misses + false_alarms),
    }


def compare_model_errors(
    scored_df: DataFrame, item_col: str, model_col: str, costs: ErrorCosts
) -> DataFrame:
    """Compare the errors and costs of each pair of models on the items both have scored.

    ``scored_df`` must have one evaluated row per item and model. To avoid a self-join, each item
    is aggregated into an array of model outcomes, identical arrays are counted, and model pairs
    are generated only from those few distinct arrays.
    """
    cost = coalesce(
        *(
            when(metrics.in_confusion_cell(cell), float(getattr(costs, cell)))
            for cell in CONFUSION_CELLS
        )
    )
    outcome = struct(
        col(model_col).alias("model"),
        (col("label") == col("prediction")).alias("right"),
        cost.alias("cost"),
    )
    pattern_counts_df = (
        scored_df.groupBy(item_col)
        .agg(sort_array(collect_list(outcome)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(count("*").alias("items"))
    )
    remaining_outcomes = F.slice("verdicts", col("at") + 2, size("verdicts"))
    pairs_df = pattern_counts_df.select(
        "*", posexplode("verdicts").alias("at", "a")
    ).select("items", "a", explode(remaining_outcomes).alias("b"))

    item_count = col("items")
    a_correct = col("a.right")
    b_correct = col("b.right")
    conditions = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    model_pair = (col("a.model").alias("model_a"), col("b.model").alias("model_b"))
    return pairs_df.groupBy(*model_pair).agg(
        F.sum(item_count).alias("shared_items"),
        *(
            F.sum(item_count * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        ),
        (F.sum(item_count * col("a.cost")) / F.sum(item_count)).alias("cost_a"),
        (F.sum(item_count * col("b.cost")) / F.sum(item_count)).alias("cost_b"),
    )


def calibration_curve(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean ``score`` and observed positive rate in equal-width bins from 0 to 1.

    Negative scores go to bin -1, and scores above 1 go to bin ``bins``.
    """
    score = col("score")
    bin_index = (
        when(score < 0, -1)
        .when(score > 1, bins)
        .otherwise(least(floor(score * bins), lit(bins - 1)))
    )
    return (
        scored_df.dropna(subset=["label", "score"])
        .groupBy(*by, bin_index.cast("int").alias("bin"))
        .agg(
            count("*").alias("scored_rows"),
            avg(score).alias("mean_score"),
            avg("label").alias("observed_rate"),
        )
    )
