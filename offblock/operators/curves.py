"""Exact precision-recall, ROC and cost curves over every distinct score."""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from offblock.functions.metrics import CONFUSION_CELLS, ErrorCosts
from offblock.operators.grouping import union_tables
from offblock.operators.ordered import scan_in_order
from offblock.sources.workspace import transient_shuffles

_SCENARIOS_PER_PASS = 32


def score_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    label = col("label")
    return (
        scored_df.filter(label.isNotNull() & col("score").isNotNull())
        .groupBy(*by, "score")
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
        )
    )


def area_under_roc() -> Column:
    """Aggregate ROC AUC from score counts with ``running_negatives`` in ascending score order.

    This is the probability that a positive row scores higher than a negative one, with ties
    counted as half. The result is null if either class is absent.
    """
    negatives_below = col("running_negatives") - col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("positives") * negatives_below), num_pairs)


class ThresholdSweep:
    """Computes threshold curves per group from rows with a 0/1 ``label`` and a ``score``.

    Rows are aggregated to counts per distinct score and ranked once; every curve is a
    projection of that table. Rows with a null label or score are excluded.
    """

    def __init__(self, scored_df: DataFrame, by: Sequence[str] = ()) -> None:
        self._by = list(by)
        count_cols = ["positives", "negatives"]
        with transient_shuffles(scored_df.sparkSession):
            ranked_df = scan_in_order(
                score_counts(scored_df, by),
                by,
                ["score"],
                running=count_cols,
                previous=count_cols,
            )
        positives_above = col("total_positives") - col("running_positives")
        negatives_above = col("total_negatives") - col("running_negatives")
        self._scores = ranked_df.withColumns(
            {
                "positives_above": positives_above,
                "negatives_above": negatives_above,
                "is_highest": positives_above + negatives_above == 0,
                "is_lowest": col("previous_positives").isNull(),
            }
        )

    def roc_area(self) -> DataFrame:
        """Return ``positives``, ``negatives`` and ``roc_auc`` for each group."""
        return self._scores.groupBy(*self._by).agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            area_under_roc().alias("roc_auc"),
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return precision and recall per threshold, predicting positive at or above it."""
        predicted_positives = col("tp") + col("fp")
        precision = when(predicted_positives == 0, 1.0).otherwise(
            col("tp") / predicted_positives
        )
        recall = when(predicted_positives == 0, 0.0).otherwise(
            try_divide("tp", "total_positives")
        )
        return _confusion_at_thresholds(self._scores).select(
            *self._by,
            "threshold",
            "tp",
            "fp",
            precision.alias("precision"),
            recall.alias("recall"),
        )

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve, dropping intermediate points between two identical steps."""
        is_intermediate = col("positives").eqNullSafe(col("previous_positives")) & (
            col("negatives").eqNullSafe(col("previous_negatives"))
        )
        points_df = self._scores.filter(col("is_highest") | ~is_intermediate)
        return _confusion_at_thresholds(points_df).select(
            *self._by,
            "threshold",
            "tp",
            "fp",
            try_divide("tp", "total_positives").alias("tpr"),
            try_divide("fp", "total_negatives").alias("fpr"),
        )

    def decisions(self) -> DataFrame:
        """Return the confusion matrix per threshold, predicting positive strictly above it.

        The thresholds are the distinct scores, plus the lowest minus 1 to predict all positive.
        """
        predicts_all_positive = col("extra")
        tp = when(predicts_all_positive, col("total_positives")).otherwise(
            col("positives_above")
        )
        fp = when(predicts_all_positive, col("total_negatives")).otherwise(
            col("negatives_above")
        )
        return _duplicate_rows_where(self._scores, col("is_lowest")).select(
            *self._by,
            (col("score") - predicts_all_positive.cast("int")).alias("threshold"),
            tp.alias("tp"),
            (col("total_positives") - tp).alias("fn"),
            fp.alias("fp"),
            (col("total_negatives") - fp).alias("tn"),
        )

    def cheapest(self, costs: ErrorCosts) -> DataFrame:
        """Return each group's minimum-cost threshold with its ``expected_cost``.

        Ties are broken in favour of fewer predicted positives.
        """
        best_df = (
            self.decisions()
            .groupBy(*self._by)
            .agg(_min_cost_threshold(costs).alias("best"))
        )
        return best_df.select(*self._by, "best.*").withColumn(
            "expected_cost", costs.per_row()
        )

    def cost_curve(self, costs: ErrorCosts) -> DataFrame:
        """Return the ``expected_cost`` per threshold; ``is_cheapest`` marks one row per group."""
        # Within a group, tp and fp uniquely identify a threshold, so the join has no hot keys.
        join_key = struct(*self._by, "tp", "fp")
        best_df = self.cheapest(costs).select(join_key.alias("_winner"))
        return (
            self.decisions()
            .join(best_df, join_key == col("_winner"), "left")
            .withColumn("expected_cost", costs.per_row())
            .withColumn("is_cheapest", col("_winner").isNotNull())
            .drop("_winner")
        )

    def curves(self, costs: ErrorCosts) -> dict[str, DataFrame]:
        """Return the precision-recall, ROC and cost curves, keyed by table name."""
        return {
            "pr_curve": self.precision_recall_curve(),
            "roc_curve": self.roc_curve(),
            "cost_curve": self.cost_curve(costs),
        }

    def cheapest_by_scenario(
        self, scenarios: Iterable[tuple[str, ErrorCosts]]
    ) -> DataFrame:
        """Compute ``cheapest`` for each named cost scenario, evaluating one batch per pass."""
        empty_df = self.cheapest(ErrorCosts()).withColumn("scenario", lit("")).limit(0)
        batch_dfs = (
            self._price(batch) for batch in batched(scenarios, _SCENARIOS_PER_PASS)
        )
        return union_tables([empty_df, *batch_dfs])

    def _price(self, scenarios: Sequence[tuple[str, ErrorCosts]]) -> DataFrame:
        best_thresholds = (
            _min_cost_threshold(
                costs,
                costs.per_row().alias("expected_cost"),
                lit(name).alias("scenario"),
            )
            for name, costs in scenarios
        )
        best_df = (
            self.decisions()
            .groupBy(*self._by)
            .agg(array(*best_thresholds).alias("best"))
        )
        return best_df.select(*self._by, inline("best"))


def _min_cost_threshold(costs: ErrorCosts, *extra_cols: Column) -> Column:
    predicted_positives = col("tp") + col("fp")
    return min_by(
        struct("threshold", *CONFUSION_CELLS, *extra_cols),
        struct(costs.of_flags(), predicted_positives),
    )


def _duplicate_rows_where(scores_df: DataFrame, condition: Column) -> DataFrame:
    """Duplicate the rows that match ``condition``, setting ``extra`` to true on each copy."""
    extra_flags = when(condition, lit([False, True])).otherwise(lit([False]))
    return scores_df.withColumn("extra", explode(extra_flags))


def _confusion_at_thresholds(scores_df: DataFrame) -> DataFrame:
    """Add ``tp`` and ``fp`` at or above each score, plus a row that predicts all negative."""
    predicts_all_negative = col("extra")
    tp = col("positives_above") + col("positives")
    fp = col("negatives_above") + col("negatives")
    return _duplicate_rows_where(scores_df, col("is_highest")).withColumns(
        {
            "threshold": col("score") + predicts_all_negative.cast("int"),
            "tp": when(predicts_all_negative, 0).otherwise(tp),
            "fp": when(predicts_all_negative, 0).otherwise(fp),
        }
    )
