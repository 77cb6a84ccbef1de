"""Stratified cross-validation that fits every stage within each fold to prevent data leakage."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import avg, col, lit

from offblock.concurrency import map_concurrently
from offblock.functions import metrics
from offblock.ml.classifiers import DEFAULT_SEED, Classifier
from offblock.ml.training import Trainer, TrainingSet
from offblock.operators.grouping import union_with_source
from offblock.operators.sampling import StratifiedShuffle, assign_fold
from offblock.sources.tables import create_local_dataframe

NUM_FOLDS = 3


def with_folds(df: DataFrame, row_id: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a randomly assigned ``fold``, splitting each label's rows as evenly as possible."""
    shuffle = StratifiedShuffle(df, "label", row_id, f"{seed}:folds")
    return df.withColumn("fold", assign_fold(shuffle, NUM_FOLDS))


def compute_confusion_counts(model: Transformer, df: DataFrame) -> Row:
    """Return ``tp``, ``fn``, ``fp`` and ``tn`` for the model's predictions on labelled rows."""
    return model.transform(df).agg(*metrics.confusion_counts()).first()


def build_confusion_table(
    spark: SparkSession, rows: Iterable[Sequence], key_schema: str
) -> DataFrame:
    """Create a DataFrame of the ``key_schema`` fields (DDL) and the four confusion counts."""
    counts_schema = ", ".join(f"{cell} long" for cell in metrics.CONFUSION_CELLS)
    return create_local_dataframe(spark, rows, f"{key_schema}, {counts_schema}")


def build_cv_train_filters() -> list[Column]:
    """Return one train filter per fold, for rows that already have a ``fold`` column."""
    return [col("fold") != fold for fold in range(NUM_FOLDS)]


def cross_validate_f1(
    folds: Sequence[TrainingSet], classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return confusion counts and ``f1`` per ``model`` and ``fold``, with each ``mean_f1``."""
    spark = folds[0].learning.sparkSession

    def evaluate_trial(trial: tuple[str, int]) -> tuple:
        name, fold = trial
        return (
            *trial,
            *compute_confusion_counts(
                folds[fold].scorer(classifiers[name]), folds[fold].held_out
            ),
        )

    results = map_concurrently(
        spark, product(classifiers, range(len(folds))), evaluate_trial
    )
    return build_fold_metrics(spark, results.values())


def build_fold_metrics(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of confusion counts per model and fold, adding ``f1`` and ``mean_f1``."""
    confusion_df = build_confusion_table(spark, rows, "model string, fold int")
    f1_df = confusion_df.withColumn("f1", metrics.f1())
    return f1_df.withColumn("mean_f1", avg("f1").over(Window.partitionBy("model")))


@dataclass(frozen=True)
class CrossValidation:
    """One training set per held-out fold, plus the ``whole`` set for fitting final models."""

    folds: Sequence[TrainingSet]
    whole: TrainingSet

    @classmethod
    def prepare(cls, trainer: Trainer, df: DataFrame) -> "CrossValidation":
        """Assign folds and fit their features once, for reuse by all classifiers."""
        train_filters = [lit(True), *build_cv_train_filters()]
        full_set, *folds = trainer.training_sets(
            with_folds(df, trainer.row_id), train_filters
        )
        return cls(folds, full_set)

    def held_out_scores(self, classifier: Classifier) -> DataFrame:
        """Return every row with its ``fold`` and out-of-fold ``score``.

        The models are fitted eagerly. The scores are not persisted, so each action recomputes them.
        """

        def score_fold(fold: int) -> DataFrame:
            training_set = self.folds[fold]
            scored_df = training_set.scorer(classifier).transform(training_set.held_out)
            output_df = scored_df.drop("features", "learns", "weight")
            # Block predicate pushdown: a pushed-down filter on the score would compute it twice.
            return output_df.mapInArrow(lambda batches: batches, output_df.schema)

        return union_with_source(
            map_concurrently(
                self.whole.learning.sparkSession, range(NUM_FOLDS), score_fold
            ),
            "fold",
        )
