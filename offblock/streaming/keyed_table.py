"""Exactly-once upserts into plain Parquet directories."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit
from pyspark.sql.types import StructType

from offblock.operators.grouping import latest_per_key, union_tables, union_with_source
from offblock.operators.joins import Lookup
from offblock.sources.tables import (
    is_table_committed,
    get_latest_committed_version,
    save_table,
    create_local_dataframe,
)
from offblock.sources.workspace import OwnedDirectories, list_dir

ROWS_PER_RANGE = 2_000_000
RETAINED_BATCHES = 16

_SEED_VERSION = 0


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a seed snapshot and versioned deltas.

    Micro-batch ``b`` writes version ``b + 1``. A version is visible only once committed and is
    then immutable, so replaying a batch is idempotent and readers never see a partial update.

    Batches never rewrite the seed. To limit read amplification, every second version compacts the
    previous one, every fourth the previous three, and so on. After ``n`` batches, a read opens
    about ``log2(n)`` versions, and a changed row has been rewritten about as many times.

    Superseded versions are retained for ``kept_batches`` batches to support replays and in-flight
    readers, then deleted by the run that wrote them. Versions from earlier runs are not deleted.

    If batches look up rows by an integer column, pass it as ``ranged_by``. Versions with more than
    ``rows_per_range`` rows are then range-partitioned on it, which enables partition pruning.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    kept_batches: int = RETAINED_BATCHES
    ranged_by: str | None = None
    rows_per_range: int = ROWS_PER_RANGE
    _own_versions: OwnedDirectories = field(
        default_factory=OwnedDirectories, compare=False, repr=False
    )

    def is_seeded(self) -> bool:
        """Return whether the seed snapshot has been committed."""
        return is_table_committed(self.spark, self.folder, str(_SEED_VERSION))

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table is already seeded."""
        if not self.is_seeded():
            self._write(df, _SEED_VERSION)

    def seed_in_ranges(
        self, df: DataFrame, rows_per_range: int = ROWS_PER_RANGE
    ) -> None:
        """Like ``seed``, but range-partitioned on ``ranged_by`` or the first key for lookups."""
        if not self.is_seeded():
            self._write(df, _SEED_VERSION, self._range_width(df, rows_per_range))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Update or insert rows, at most one per key. Must be called for every batch."""
        version = batch_id + 1
        if not is_table_committed(self.spark, self.folder, str(version)):
            versions_to_compact = set(_get_covering_versions(batch_id)) - set(
                _get_covering_versions(version)
            )
            version_dfs = {
                **self._layers(sorted(versions_to_compact)),
                version: self._conformed(changes_df),
            }
            unmerged_df = union_tables(version_dfs.values())
            range_width = (
                self._range_width(unmerged_df, self.rows_per_range)
                if self.ranged_by
                else None
            )
            self._own_versions.claim(self.spark, self._path(version))
            self._write(self._merged(version_dfs), version, range_width)
        retention_window = range(max(batch_id - self.kept_batches, 0), version + 1)
        retained_paths = {
            self._path(v)
            for num_batches in retention_window
            for v in _get_covering_versions(num_batches)
        }
        self._own_versions.remove_all_but(self.spark, retained_paths)

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Like ``upsert``, but add each non-key column to its stored value."""
        value_columns = [name for name in self.schema.names if name not in self.keys]
        combined_df = union_tables(
            [increments_df, self.before(batch_id, increments_df.select(*self.keys))]
        )
        sum_exprs = (F.sum(name).alias(name) for name in value_columns)
        self.upsert(combined_df.groupBy(*self.keys).agg(*sum_exprs), batch_id)

    def before(
        self, batch_id: int, keys_df: DataFrame, with_seed: bool = True
    ) -> DataFrame:
        """Return the rows matching ``keys_df`` as they were before the given batch.

        ``keys_df`` must have distinct rows and only key columns or columns that are immutable per
        key. The min/max of its first column is pushed down to the scan, so a batch of recent
        flights skips the files containing older ones.
        """
        seed_versions = [_SEED_VERSION] if with_seed and self.is_seeded() else []
        paths_by_version = {
            v: self._touched_paths(v, keys_df)
            for v in _get_covering_versions(batch_id) + seed_versions
        }
        version_dfs = {
            v: self._read(*paths) for v, paths in paths_by_version.items() if paths
        }
        if not version_dfs:
            return self._empty()
        leading_col = col(keys_df.columns[0])
        in_range = leading_col.between(
            *keys_df.agg(F.min(leading_col), F.max(leading_col)).first()
        )
        key_lookup = Lookup.of(keys_df, *keys_df.columns)
        return self._merged(
            {
                v: key_lookup.attach(df.filter(in_range), "left_semi")
                for v, df in version_dfs.items()
            }
        )

    def narrowed(self, *columns: str) -> "KeyedTable":
        """Return a view for reads that projects only the keys and the given columns."""
        fields = [self.schema[name] for name in (*self.keys, *columns)]
        return replace(self, schema=StructType(fields))

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        version_dfs = self._layers(
            _get_covering_versions(
                get_latest_committed_version(self.spark, self.folder)
            )
        )
        changes_df = self._merged(version_dfs) if version_dfs else self._empty()
        if not self.is_seeded():
            return changes_df
        changed_keys = Lookup.of(changes_df.select(*self.keys), *self.keys)
        return changes_df.unionByName(
            changed_keys.attach(
                self._layers([_SEED_VERSION])[_SEED_VERSION], "left_anti"
            )
        )

    @property
    def _range_key(self) -> str:
        return self.ranged_by or self.keys[0]

    def _range_width(self, df: DataFrame, rows_per_range: int) -> int | None:
        """Estimate the key range width for ``rows_per_range`` rows, or None if one range suffices."""
        key = self._range_key
        min_key, max_key, row_count = df.agg(F.min(key), F.max(key), count("*")).first()
        if row_count <= rows_per_range:
            return None
        return min((max_key - min_key) * rows_per_range // row_count + 1, 2**62)

    def _touched_paths(self, version: int, keys_df: DataFrame) -> list[str]:
        """Return the partition paths that may match, or the version path if pruning is impossible."""
        version_path = self._path(version)
        key = self._range_key
        width_dirs = [
            name
            for name in list_dir(self.spark, version_path)
            if name.startswith("range_width")
        ]
        if not width_dirs or key not in keys_df.columns:
            return [version_path]
        partition_root = f"{version_path}/{width_dirs[0]}"
        width = int(width_dirs[0].removeprefix("range_width="))
        stored_ids = [
            int(name.removeprefix("key_range="))
            for name in list_dir(self.spark, partition_root)
        ]
        range_ids_df = keys_df.select(
            _key_range_id(key, width).alias("key_range")
        ).distinct()
        range_rows = range_ids_df.filter(
            col("key_range").between(min(stored_ids), max(stored_ids))
        ).collect()
        return [
            f"{partition_root}/key_range={range_id}"
            for range_id in {row[0] for row in range_rows} & set(stored_ids)
        ]

    def _layers(self, versions: Sequence[int]) -> dict[int, DataFrame]:
        return {version: self._read(self._path(version)) for version in versions}

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version}"

    def _read(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _merged(self, version_dfs: dict[int, DataFrame]) -> DataFrame:
        df = union_with_source(version_dfs, "_version")
        if len(version_dfs) > 1:
            df = latest_per_key(df, self.keys, ["_version"])
        return df.select(*self.schema.names)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*(col(f.name).cast(f.dataType) for f in self.schema))

    def _write(
        self, df: DataFrame, version: int, range_width: int | None = None
    ) -> None:
        df = self._conformed(df)
        key = self._range_key
        partition_cols = {}
        if range_width:
            partition_cols = {
                "range_width": lit(range_width),
                "key_range": _key_range_id(key, range_width),
            }
            rebalanced_df = df.withColumns(partition_cols).hint(
                "rebalance", "key_range"
            )
            df = rebalanced_df.sortWithinPartitions(*partition_cols, key)
        save_table(df, self.folder, str(version), partition_by=list(partition_cols))

    def _empty(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], self.schema.toNullable().toDDL())


def _key_range_id(key: str, width: int) -> Column:
    return call_function("div", col(key), lit(width))


def _get_covering_versions(num_batches: int) -> list[int]:
    """Return the versions covering the first ``num_batches`` batches, e.g. [13, 12, 8] for 13."""
    return (
        [num_batches, *_get_covering_versions(num_batches & (num_batches - 1))]
        if num_batches
        else []
    )
