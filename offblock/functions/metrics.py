"""Binary classification metrics computed from the columns ``tp``, ``fn``, ``fp`` and ``tn``."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from offblock.functions.numeric import ratio_or_zero

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}


def in_confusion_cell(cell: str) -> Column:
    """Check whether a row's ``label`` and ``prediction`` match the given confusion matrix cell."""
    label, prediction = CONFUSION_CELLS[cell]
    return (col("label") == label) & (col("prediction") == prediction)


def confusion_counts() -> list[Column]:
    """Return a count aggregate per cell. Rows with a null label or prediction are excluded."""
    return [count_if(in_confusion_cell(cell)).alias(cell) for cell in CONFUSION_CELLS]


def positive_count() -> Column:
    """Return the number of rows with label 1."""
    return col("tp") + col("fn")


def negative_count() -> Column:
    """Return the number of rows with label 0."""
    return col("fp") + col("tn")


def evaluated_count() -> Column:
    """Return the total number of rows in the confusion matrix."""
    return positive_count() + negative_count()


def f1() -> Column:
    """Return the F1 score of the positive class, or 0 if undefined."""
    twice_tp = 2 * col("tp")
    return ratio_or_zero(twice_tp, twice_tp + col("fp") + col("fn"))


def balanced_accuracy() -> Column:
    """Return the mean recall over the classes present in the data."""
    sensitivity = try_divide("tp", positive_count())
    specificity = try_divide("tn", negative_count())
    return coalesce((sensitivity + specificity) / 2, sensitivity, specificity)


@dataclass(frozen=True)
class ErrorCosts:
    """Cost matrix: a constant or per-row cost per prediction. A negative cost is a benefit."""

    tp: Decimal | Column = Decimal(0)
    fn: Decimal | Column = Decimal(0)
    fp: Decimal | Column = Decimal(0)
    tn: Decimal | Column = Decimal(0)

    def total(self) -> Column:
        """Return the total cost as an exact decimal, so that equal costs compare equal."""
        return sum(col(cell) * lit(getattr(self, cell)) for cell in CONFUSION_CELLS)

    def of_flags(self) -> Column:
        """Return the cost relative to always predicting 0. Ranks thresholds as ``total`` does."""
        return col("tp") * lit(self.tp - self.fn) + col("fp") * lit(self.fp - self.tn)

    def per_row(self) -> Column:
        """Return the expected cost per prediction, or null if there are no rows."""
        return try_divide(self.total().cast("double"), evaluated_count())

    def flagging_none(self) -> "ErrorCosts":
        """Return the cost matrix for a baseline that always predicts 0."""
        return ErrorCosts(tp=self.fn, fn=self.fn, fp=self.tn, tn=self.tn)

    def flagging_all(self) -> "ErrorCosts":
        """Return the cost matrix for a baseline that always predicts 1."""
        return ErrorCosts(tp=self.tp, fn=self.tp, fp=self.fp, tn=self.fp)
