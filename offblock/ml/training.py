"""Train feature pipelines and class-weighted classifiers together, on rows with a 0/1 ``label``.

Cross-validation and hyperparameter search need many *fits*, each with target means, scaling bounds
and class weights computed only from its own training rows. A fit is defined by a train filter:
true for training rows, false for held-out rows and null for ignored rows. Fits over the same data
filter and project one shared, materialized copy. Large jobs store that copy as ``PackedRows``.
"""

import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit, rint, when

from offblock.concurrency import map_concurrently, run_concurrently
from offblock.ml.binned_trees import BinnedRows, BinnedTreesModel
from offblock.ml.classifiers import (
    Classifier,
    LinearSvm,
    LogisticRegression,
    TreeClassifier,
)
from offblock.ml.decisions import Decision
from offblock.ml.encoders import MeanEncoder, PrecomputedMeans
from offblock.ml.packed_rows import Examples, Matrices, PackedRows
from offblock.ml.scaling import RangeScaler, RangeScalerModel
from offblock.ml.stages import LookupStage
from offblock.operators.checks import InputValidationError, table_fingerprint
from offblock.sources.workspace import checkpoint

MAX_ROWS_PER_PARTITION = 500_000
# Above this row count, trees train on binned rows because MLlib's caches exceed memory and disk.
MAX_MLLIB_TREE_ROWS = 250_000

# Rows per Python task when a fit aggregates its training rows and scores its held-out rows.
_ROWS_PER_AGGREGATION_TASK = 250_000
_ROWS_PER_SCORING_TASK = 100_000

# Trees read the label from ``class``, whose metadata declares two classes. This saves a pass over
# the data and lets a tree trained on a single class still produce scores.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Multiples of a power of two sum without rounding error, so the order in which task histograms
# are merged cannot affect the choice between two equally good splits.
_TREE_WEIGHT_STEP = 2.0**-14


def count_classes_per_fit(
    rows: DataFrame, train_filters: Sequence[Column]
) -> list[dict[int, int]]:
    """Return each fit's training row count per label, omitting labels with no rows."""
    counts = array(*(count_if(is_train) for is_train in train_filters))
    counts_by_label = dict(
        rows.filter(col("label").isin(0, 1)).groupBy("label").agg(counts).collect()
    )
    return [
        {
            label: fit_counts[fit_idx]
            for label, fit_counts in counts_by_label.items()
            if fit_counts[fit_idx]
        }
        for fit_idx in range(len(train_filters))
    ]


def _collect_fit_stats(
    rows: DataFrame, train_filters: Sequence[Column], period: Column
) -> tuple[int, list[dict[int, int]], list]:
    """Collect the total row count and each fit's class counts and latest period in one pass."""
    label = when(col("label").isin(0, 1), col("label")).alias("label")
    counts = array(*(count_if(is_train) for is_train in train_filters)).alias("sizes")
    periods = array(
        *(F.max(when(is_train, period)) for is_train in train_filters)
    ).alias("periods")
    groups = (
        rows.groupBy(label).agg(F.count("*").alias("rows"), counts, periods).collect()
    )
    labelled = [row for row in groups if row.label is not None]
    class_counts = []
    latest_periods = []
    for fit_idx in range(len(train_filters)):
        class_counts.append(
            {row.label: row.sizes[fit_idx] for row in labelled if row.sizes[fit_idx]}
        )
        latest_periods.append(
            max({row.periods[fit_idx] for row in groups} - {None}, default=None)
        )
    return sum(row.rows for row in groups), class_counts, latest_periods


def compute_balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return the row weight per class that balances the classes and preserves the total weight."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def get_num_training_partitions(rows: int) -> int:
    """Return the number of training partitions for the given row count.

    Bootstrap samples are drawn per partition, so the result depends only on the row count, never
    on the cluster. Every partition sends its histograms on each pass of tree training, so small
    datasets get a small power of two, while large ones are sized by ``MAX_ROWS_PER_PARTITION``.
    """
    target_partitions = max(1, math.ceil(math.sqrt(rows) / 32))
    return max(
        2 ** (target_partitions.bit_length() - 1),
        math.ceil(rows / MAX_ROWS_PER_PARTITION),
    )


def is_large(rows: int) -> bool:
    """Return whether a job with this many training rows trains its trees on binned rows."""
    return rows > MAX_MLLIB_TREE_ROWS


class BinningCache:
    """Lazily bins a fit's training rows and caches the result for reuse across tree models."""

    def __init__(
        self,
        rows: DataFrame,
        class_counts: Mapping[int, int],
        examples: Examples | None = None,
    ) -> None:
        self._rows = rows
        self._size = sum(class_counts.values())
        self._examples = examples
        self._weights = [
            compute_balanced_weights(class_counts).get(label, 1.0) for label in (0, 1)
        ]
        self._lock = threading.Lock()
        self._binned: dict[tuple[int, int], BinnedRows] = {}

    def rows_for(self, classifier: TreeClassifier) -> BinnedRows:
        """Return the rows binned with the classifier's ``max_bins`` and ``seed``."""
        cache_key = classifier.max_bins, classifier.seed
        with self._lock:
            if cache_key not in self._binned:
                self._binned[cache_key] = BinnedRows.of(
                    self._rows, self._size, self._weights, *cache_key, self._examples
                )
            return self._binned[cache_key]


@dataclass(frozen=True)
class TrainingSet:
    """The fitted ``features`` pipeline and the feature vectors of one fit.

    ``learning`` holds the ``size`` training rows with their ``weight``, none later than
    ``last_period``. ``held_out`` holds the rows excluded from training, ready for scoring. If the
    job ``is_large``, trees read the training rows through ``binning`` and the SVM reads ``arrays``,
    which avoids building and unpacking a vector per row on every pass. If the rows are packed,
    linear models read ``examples``, so the JVM never processes individual rows.
    """

    features: PipelineModel
    learning: DataFrame
    held_out: DataFrame
    size: int
    last_period: str
    arrays: DataFrame
    binning: BinningCache
    is_large: bool
    examples: Examples | None = None

    def stored(self) -> "TrainingSet":
        """Return a copy with checkpointed feature vectors, for reuse across classifiers.

        A large fit does not checkpoint its training rows; its trees share the binned rows instead.
        Its held-out vectors are checkpointed only if the row count is small.
        """
        train_df = self.learning if self.is_large else checkpoint(self.learning)
        held_out_df = (
            self.held_out if is_large(self.size) else checkpoint(self.held_out)
        )
        return replace(self, learning=train_df, held_out=held_out_df)

    def fit(self, classifier: Classifier) -> Model:
        """Fit the classifier on the feature vectors, without feature or decision stages."""
        if self.is_large and isinstance(classifier, TreeClassifier):
            return classifier.grow(self.binning.rows_for(classifier))
        num_features = self.learning.schema["features"].metadata["ml_attr"]["num_attrs"]
        if self.examples and isinstance(classifier, LogisticRegression):
            return classifier.solve(self.examples, num_features)
        if self.is_large and isinstance(classifier, LinearSvm):
            svm = classifier.estimator(self.size, num_features)
            return (
                svm.fit_examples(self.examples)
                if self.examples
                else svm.fit(self.arrays)
            )
        train_df = self.learning.select(
            "*",
            col("label").alias("class", metadata=_BINARY_LABEL_METADATA),
            (rint(col("weight") / _TREE_WEIGHT_STEP) * _TREE_WEIGHT_STEP).alias(
                "tree_weight"
            ),
        )
        return classifier.estimator(self.size, num_features).fit(train_df)

    def scorer(self, classifier: Classifier) -> PipelineModel:
        """Fit a pipeline that takes feature vectors and adds ``score`` and ``prediction``."""
        decision = Decision.after(classifier, self.size, self.last_period)
        return PipelineModel([self.fit(classifier), decision])

    def model(self, classifier: Classifier) -> PipelineModel:
        """Fit a pipeline that takes raw rows and adds ``score`` and ``prediction``."""
        *stages, scaler = self.features.stages
        classifier_model, decision = self.scorer(classifier).stages
        if isinstance(classifier_model, BinnedTreesModel):
            # Binned trees read arrays, so skip building a vector that would only be unpacked again.
            scaler = scaler.with_values()
        return PipelineModel([*stages, scaler, classifier_model, decision])


@dataclass(frozen=True)
class Trainer:
    """Trains models on features built by stateless transformers, mean encoding and scaling.

    ``row_id`` names a unique, non-null column. It determines the partitioning and order of the
    training rows, which makes random sampling reproducible. ``period`` is a SQL expression for a
    row's date; models record the latest one they were trained on.
    """

    row_stages: Sequence[Transformer]
    encoder: MeanEncoder
    scaler: RangeScaler
    row_id: str
    period: str = "NULL"

    @property
    def features(self) -> Pipeline:
        """The feature stages as a standard Spark ML pipeline."""
        return Pipeline(stages=[*self.row_stages, self.encoder, self.scaler])

    def fingerprint(self) -> str:
        """Return a fingerprint that changes with any stage parameter or lookup table."""

        def describe_stage(stage: Transformer) -> tuple:
            params = sorted(
                (param.name, value) for param, value in stage.extractParamMap().items()
            )
            lookup_fingerprint = (
                table_fingerprint(stage.table)
                if isinstance(stage, LookupStage)
                else None
            )
            return type(stage).__name__, params, lookup_fingerprint

        return repr([self.row_id, *map(describe_stage, self.features.getStages())])

    def fit(self, classifier: Classifier, rows: DataFrame) -> PipelineModel:
        """Fit the feature stages and the classifier on all rows."""
        return self.training_set(rows).model(classifier)

    def training_set(self, rows: DataFrame) -> TrainingSet:
        """Build a single training set from all rows."""
        return self.training_sets(rows, [lit(True)])[0]

    def training_sets(
        self, rows: DataFrame, train_filters: Sequence[Column], large: bool = False
    ) -> list[TrainingSet]:
        """Build one training set per filter, fitting their features and class weights together.

        Set ``large`` to force the large-job code path regardless of the row count.
        """
        spark = rows.sparkSession
        apply_row_stages = PipelineModel(list(self.row_stages)).transform
        derived_df, means, (total_rows, class_counts, latest_periods) = (
            run_concurrently(
                spark,
                lambda: apply_row_stages(rows),
                lambda: self.encoder.fit_each(rows, train_filters),
                lambda: _collect_fit_stats(rows, train_filters, expr(self.period)),
            )
        )
        if not all(class_counts):
            raise InputValidationError("There are no rows to learn from")

        max_train_rows = max(sum(counts.values()) for counts in class_counts)
        large, num_partitions = large or is_large(
            max_train_rows
        ), get_num_training_partitions(max_train_rows)
        if large:
            # Shuffle before feature columns widen the rows. Spark then skips the shuffle below,
            # unless a lookup was too large to broadcast and its join changed the partitioning.
            derived_df = apply_row_stages(rows.repartition(num_partitions, self.row_id))
        unscaled_df = means.attach(derived_df).select(
            self.row_id,
            "label",
            *self.scaler.getInputCols(),
            array(*train_filters).alias("fits"),
        )
        # Bootstrap sampling depends on row position, so make that independent of the input order.
        sorted_df = unscaled_df.repartition(
            num_partitions, self.row_id
        ).sortWithinPartitions(self.row_id)
        materialized = (
            self._packed(sorted_df, means, len(train_filters))
            if large
            else checkpoint(sorted_df)
        )

        def build_training_set(fit_idx: int) -> TrainingSet:
            class_weights = compute_balanced_weights(class_counts[fit_idx])
            if large:
                packed_train, packed_held_out = materialized[fit_idx]
                train_df = packed_train.unpacked()
                held_out_df = packed_held_out.coalesce(
                    math.ceil(total_rows / _ROWS_PER_SCORING_TASK)
                ).unpacked()
                coalesced = packed_train.coalesce(
                    math.ceil(max_train_rows / _ROWS_PER_AGGREGATION_TASK)
                )
                scaler = self.scaler.fit(coalesced.extremes())
                binning_examples = _build_scaled_examples(
                    packed_train, scaler, class_weights
                )
                examples = replace(binning_examples, rows=coalesced)
            else:
                fit_df = means.pick(materialized, lit(fit_idx)).withColumn(
                    "learns", col("fits")[fit_idx]
                )
                train_df = fit_df.filter("learns")
                held_out_df = fit_df.filter(~col("learns"))
                scaler = self.scaler.fit(train_df)
                binning_examples = None
                examples = None
            weight = when(col("label") == 1, class_weights.get(1)).otherwise(
                class_weights.get(0)
            )
            output_cols = (
                self.row_id,
                "label",
                "learns",
                "features",
                weight.alias("weight"),
            )
            arrays_df = train_df.select(
                "label",
                scaler.scaled_values().alias("features"),
                weight.alias("weight"),
            )
            return TrainingSet(
                PipelineModel([*self.row_stages, means.stage(fit_idx), scaler]),
                scaler.transform(train_df).select(*output_cols),
                scaler.transform(held_out_df).select(*output_cols),
                sum(class_counts[fit_idx].values()),
                str(latest_periods[fit_idx] or ""),
                arrays_df,
                BinningCache(arrays_df, class_counts[fit_idx], binning_examples),
                large,
                examples,
            )

        return list(
            map_concurrently(
                spark, range(len(train_filters)), build_training_set
            ).values()
        )

    def _packed(
        self, unscaled_df: DataFrame, means: PrecomputedMeans, num_fits: int
    ) -> list[tuple[PackedRows, ...]]:
        """Return each fit's packed training and held-out rows, storing shared columns once."""
        columns = {"row": col(self.row_id), "label": col("label")}
        column_maps = []
        for fit_idx in range(num_fits):
            column_map = {
                self.row_id: "row",
                "label": "label",
                "learns": f"learns_{fit_idx}",
            }
            columns[column_map["learns"]] = col("fits")[fit_idx]
            mean_cols = means.picked(lit(fit_idx))
            for feature_idx, name in enumerate(self.scaler.getInputCols()):
                column_map[name] = (
                    f"mean_{feature_idx}_{fit_idx}"
                    if name in mean_cols
                    else f"value_{feature_idx}"
                )
                if column_map[name] not in columns:
                    columns[column_map[name]] = mean_cols.get(
                        name, col(f"`{name}`")
                    ).cast("double")
            column_maps.append(column_map)
        flat_df = unscaled_df.select(
            *(column.alias(name) for name, column in columns.items())
        )
        packed = PackedRows.of(flat_df)
        return [
            tuple(
                packed.part(column_map["learns"], is_train, column_map)
                for is_train in (True, False)
            )
            for column_map in column_maps
        ]


def _build_scaled_examples(
    rows: PackedRows, scaler: RangeScalerModel, class_weights: Mapping[int, float]
) -> Examples:
    """Build examples using the scaler's exact arithmetic, so the values match its vectors."""
    feature_cols = scaler.getInputCols()
    label_weights = [class_weights.get(label, 1.0) for label in (1, 0)]
    mins, ranges = (
        np.array(scaler.getOrDefault(param)) for param in (scaler.lows, scaler.spans)
    )

    def to_matrices(batch: pa.RecordBatch) -> Matrices:
        features = np.array([batch[name] for name in feature_cols]).T
        labels = np.asarray(batch["label"])
        features -= mins
        features /= ranges
        return features, labels, np.where(labels == 1, *label_weights)

    return Examples(rows, to_matrices)
