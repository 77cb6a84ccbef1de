"""Helpers for extracting feature names, importances and coefficients from fitted models."""

from types import UnionType

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import ClassificationModel
from pyspark.sql import DataFrame, SparkSession

from offblock.ml.newton import LinearModel
from offblock.ml.scaling import RangeScalerModel
from offblock.sources.tables import create_local_dataframe


def find_stage(model: PipelineModel, stage_type: type | UnionType) -> Transformer:
    """Return the first pipeline stage of the given type."""
    return next(stage for stage in model.stages if isinstance(stage, stage_type))


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the model's feature names in feature vector order."""
    return find_stage(model, RangeScalerModel).getInputCols()


def get_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a tree model's mean decrease in impurity per feature, with its rank as ``place``."""
    [tree_model] = (
        stage for stage in model.stages if hasattr(type(stage), "featureImportances")
    )
    importances = tree_model.featureImportances.toArray().tolist()
    names = get_feature_names(model)
    ranked_indices = sorted(range(len(names)), key=lambda i: (-importances[i], i))
    rows = [
        (i, names[i], importances[i], rank) for rank, i in enumerate(ranked_indices, 1)
    ]
    return create_local_dataframe(
        spark, rows, "slot int, feature string, importance double, place int"
    )


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a linear model's coefficient for each scaled feature, followed by the intercept."""
    linear_model = find_stage(model, ClassificationModel | LinearModel)
    names = [*get_feature_names(model), "intercept"]
    values = [*linear_model.coefficients.toArray().tolist(), linear_model.intercept]
    rows = [(i, *term) for i, term in enumerate(zip(names, values, strict=True))]
    return create_local_dataframe(
        spark, rows, "slot int, feature string, coefficient double"
    )
