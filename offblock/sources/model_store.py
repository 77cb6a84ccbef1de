"""Persistence for fitted models and a registry that tracks the active version."""

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

from offblock.operators.checks import InputValidationError
from offblock.sources.tables import (
    get_latest_committed_version,
    save_table,
    create_local_dataframe,
)
from offblock.sources.workspace import path_exists


def model_path(base_dir: str, name: str) -> str:
    """Return the path of the named model within a job's output directory."""
    return f"{base_dir}/models/{name}"


def save_model(
    spark: SparkSession, model: PipelineModel, base_dir: str, name: str
) -> None:
    """Save a model with its lookups, scaling bounds and threshold, overwriting if it exists."""
    model.write().session(spark).overwrite().save(model_path(base_dir, name))


def load_model(spark: SparkSession, base_dir: str, name: str) -> PipelineModel:
    """Load a model written by ``save_model``. The saved files are self-contained."""
    return PipelineModel.read().session(spark).load(model_path(base_dir, name))


def resolve_and_load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the model saved at ``path``, or the active model if ``path`` is a registry."""
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.read().session(spark).load(path)
    return ModelRegistry(spark, path).load()


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of versioned models with an append-only promotion log.

    Nothing is overwritten, and a promotion takes effect only once its write is committed, so an
    interrupted job leaves the active model unchanged.
    """

    spark: SparkSession
    folder: str

    def add(self, name: str, model: PipelineModel) -> str:
        """Save a new version of the named model and return its version ID."""
        version = f"{name}-{uuid.uuid4().hex}"
        save_model(self.spark, model, self.folder, version)
        return version

    def promote(self, name: str, version: str) -> None:
        """Make a previously added version the active model."""
        log_version = get_latest_committed_version(self.spark, self._log) + 1
        entry_df = create_local_dataframe(
            self.spark, [(name, version)], "model string, version string"
        )
        save_table(entry_df, self._log, str(log_version))

    def in_use(self) -> Row | None:
        """Return the most recently promoted ``model`` and ``version``, if any."""
        log_version = get_latest_committed_version(self.spark, self._log)
        return (
            self.spark.read.parquet(f"{self._log}/{log_version}").first()
            if log_version
            else None
        )

    def load(self) -> PipelineModel:
        """Load the active model."""
        entry = self.in_use()
        if entry is None:
            raise InputValidationError(f"No model has been put to use in {self.folder}")
        return load_model(self.spark, self.folder, entry.version)

    @property
    def _log(self) -> str:
        return f"{self.folder}/promotions"
