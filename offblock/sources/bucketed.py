"""Tables that are hash-bucketed by key, so they can be joined without a shuffle.

Spark stores bucketing metadata in its catalog, which may not outlive the session. This module
persists the metadata next to the data files and registers a catalog entry only while building a
plan.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.checks import InputValidationError, require_unique_key
from offblock.sources.workspace import (
    list_dir,
    path_exists,
    qualified_path,
    read_json_record,
    write_json_record,
)

ROWS_PER_BUCKET = 2_000_000

_MIN_BUCKETS = 8
_LAYOUT_FILE = "_layout.json"


def compute_num_buckets(rows: int) -> int:
    """Return a power-of-two bucket count that averages at most ``ROWS_PER_BUCKET`` rows each."""
    return max(_MIN_BUCKETS, 1 << (math.ceil(rows / ROWS_PER_BUCKET) - 1).bit_length())


@dataclass(frozen=True)
class BucketedTable:
    """Numbered versions of a table in which the ``key`` is filled and unique.

    A version counts once its key has been checked. Until then, and for good if the check fails or
    the writer is stopped, readers get the one before. No version is overwritten or removed.
    """

    spark: SparkSession
    folder: str
    key: str

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions())

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order. Failed writes leave gaps."""
        all_versions = sorted(self._numbers())
        return [
            v
            for v in all_versions
            if path_exists(self.spark, f"{self.folder}/{v}/{_LAYOUT_FILE}")
        ]

    @property
    def buckets(self) -> int:
        """The bucket count, which another table must match for a shuffle-free join."""
        return self._layout()[1]["buckets"]

    def publish(self, rows: DataFrame, buckets: int) -> None:
        """Write the rows as the next version, with one sorted file per bucket."""
        path = self._path(max(self._numbers(), default=0) + 1)
        writer = rows.repartition(buckets, self.key).write.bucketBy(buckets, self.key)
        with self._catalog_entry() as table_name:
            writer.sortBy(self.key).saveAsTable(table_name, "parquet", path=path)
        layout = {"buckets": buckets, "columns": rows.schema.toNullable().toDDL()}
        require_unique_key(self._open(path, layout), self.key)
        write_json_record(self.spark, f"{path}/{_LAYOUT_FILE}", layout)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest. Equality filters on the key prune buckets."""
        return self._open(*self._layout(version))

    def _open(self, path: str, layout: dict) -> DataFrame:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet "
                f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) "
                f"INTO {layout['buckets']} BUCKETS LOCATION '{escaped_path}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table, then drop the table. Its files are kept."""
        table_name = f"offblock_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _layout(self, version: int | None = None) -> tuple[str, dict]:
        versions = self.versions()
        if not versions:
            raise InputValidationError(f"There is no table at {self.folder}")
        if version not in (None, *versions):
            raise InputValidationError(
                f"{self.folder} has no version {version}, only {versions}"
            )
        path = self._path(version or versions[-1])
        return path, read_json_record(self.spark, f"{path}/{_LAYOUT_FILE}")

    def _numbers(self) -> list[int]:
        return [
            int(name) for name in list_dir(self.spark, self.folder) if name.isdigit()
        ]

    def _path(self, version: int) -> str:
        # The catalog would resolve a relative path against the warehouse directory.
        return qualified_path(self.spark, f"{self.folder}/{version}")
