"""Persistence for custom pipeline stages in Spark ML's native format."""

from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWriter, MLWritable

from offblock.sources.tables import create_local_dataframe


class StageWriter(DefaultParamsWriter):
    """Writes the same metadata as the default writer without running one Python task per core."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        create_local_dataframe(
            self.sparkSession, [(metadata,)], "value string"
        ).write.text(f"{path}/metadata")


class StagePersistenceMixin(DefaultParamsReadable, MLWritable):
    """Makes stages with JSON-serialisable params saveable and loadable in any ``PipelineModel``."""

    def write(self) -> StageWriter:
        return StageWriter(self)
