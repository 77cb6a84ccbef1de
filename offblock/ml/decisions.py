"""Pipeline stage, used by every model, that thresholds scores into binary predictions."""

from dataclasses import asdict
from datetime import date
from pkgutil import resolve_name

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offblock.functions.numeric import binarize
from offblock.ml.classifiers import Classifier
from offblock.ml.inspection import find_stage
from offblock.ml.persistence import StagePersistenceMixin
from offblock.ml.stages import get_import_path


class Decision(Transformer, StagePersistenceMixin):
    """Replaces a classifier's output columns with ``score`` and a 0/1 ``prediction``.

    The score is the probability of label 1 if available, otherwise a signed margin. The stage
    persists its threshold and training metadata so the model can be retrained the same way.
    """

    flagAbove = Param(
        Params._dummy(), "flagAbove", "the score above which a row is flagged"
    )
    kind = Param(Params._dummy(), "kind", "import path of the classifier's settings")
    settings = Param(Params._dummy(), "settings", "the values of those settings")
    fitRows = Param(
        Params._dummy(), "fitRows", "how many rows the classifier learned from"
    )
    lastPeriod = Param(
        Params._dummy(), "lastPeriod", "the latest period among those rows"
    )

    @classmethod
    def after(
        cls, classifier: Classifier, fit_rows: int, last_period: str
    ) -> "Decision":
        """Create the stage with the default threshold: 0.5 for probabilities, 0 for margins."""
        return cls()._set(
            flagAbove=0.5 if classifier.gives_probability else 0.0,
            kind=get_import_path(type(classifier)),
            settings=asdict(classifier),
            fitRows=fit_rows,
            lastPeriod=last_period,
        )

    @staticmethod
    def of(model: PipelineModel) -> "Decision":
        """Return the ``Decision`` stage of a fitted pipeline."""
        return find_stage(model, Decision)

    @property
    def threshold(self) -> float:
        """The decision threshold. Scores strictly above it are predicted positive."""
        return self.getOrDefault(self.flagAbove)

    @property
    def classifier(self) -> Classifier:
        """The classifier config used to train the model."""
        return resolve_name(self.getOrDefault(self.kind))(
            **self.getOrDefault(self.settings)
        )

    @property
    def fit_rows(self) -> int:
        """The number of training rows."""
        return self.getOrDefault(self.fitRows)

    def has_learned_up_to(self, period: date) -> bool:
        """Return whether the training data is known to include ``period`` or a later period."""
        return self.isSet(self.lastPeriod) and self.getOrDefault(
            self.lastPeriod
        ) >= str(period)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.classifier.gives_probability:
            score = vector_to_array(col("probability"))[1]
            output_cols = ["probability"]
        else:
            score, output_cols = col("margin"), ["margin"]
        scored_df = dataset.withColumn("score", score).drop(
            "rawPrediction", "prediction", *output_cols
        )
        return scored_df.withColumn(
            "prediction", binarize(col("score"), self.threshold)
        )


def with_threshold(model: PipelineModel, threshold: float) -> PipelineModel:
    """Return a copy of the pipeline with a different decision threshold."""
    old_stage = Decision.of(model)
    new_stage = old_stage.copy({old_stage.flagAbove: float(threshold)})
    return PipelineModel(
        [new_stage if stage is old_stage else stage for stage in model.stages]
    )
