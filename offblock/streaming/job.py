"""Base class for streaming jobs: file source reads and checkpointed query execution."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offblock.sources import schemas
from offblock.sources.tables import table_path
from offblock.streaming.keyed_table import KeyedTable

# A larger backlog is split across multiple micro-batches.
FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """Incrementally updates tables from file streams, storing them and the checkpoint in ``folder``.

    No job sets a watermark. Reports can arrive days late and must still be included, so results
    are independent of input order, batching and lateness.
    """

    feeds: ClassVar[Sequence[str]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def seed(self, data_dir: str) -> None:
        """Write the job's initial state, if any. Must be a no-op on restart."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the streams named in ``feeds`` into the stream that ``process`` consumes."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays an unfinished batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def start(
        self,
        data_dir: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the query. With a trigger interval like ``1 minute``, run until stopped."""
        self.seed(data_dir)
        streams = (
            read_table_stream(self.spark, data_dir, name, files_per_batch)
            for name in self.feeds
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(data_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        ranged_by: str | None = None,
    ) -> KeyedTable:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", struct_type, keys, ranged_by=ranged_by
        )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream using its declared schema."""
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name])
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    parent_dir, _, basename = table_path(spark, data_dir, name).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{basename}}}")
