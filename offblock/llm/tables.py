"""Table utilities shared by the corpus operators."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from offblock.operators.joins import Lookup
from offblock.sources.tables import table_path
from offblock.sources.workspace import create_app_temp_dir

# Session config overrides applied while intermediate tables are being written.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held off-heap twice: in the executor and in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5800k",
}

_writers_lock = threading.Lock()
# Maps each session with active writers to its writer count and original config.
_active_writers: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def store(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialise ``df`` to shared storage, clean up its shuffle files, and read it back.

    The table lasts as long as ``scratch_dir`` if given, otherwise as long as the application. A
    join with a stored table reshuffles both sides, which lets Spark split skewed partitions.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or create_app_temp_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    with _override_write_conf(spark):
        # A row can be several megabytes, so the writer must check page size from the first row.
        df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _override_write_conf(spark: SparkSession) -> Iterator[None]:
    """Apply ``_WRITE_CONF`` until the last concurrent writer exits, then restore the config."""

    def update_writer_count(delta: int) -> None:
        with _writers_lock:
            current_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
            writer_count, original_conf = _active_writers.pop(spark, (0, current_conf))
            if writer_count := writer_count + delta:
                _active_writers[spark] = writer_count, original_conf
            for key, value in (_WRITE_CONF if writer_count else original_conf).items():
                spark.conf.set(key, value)

    update_writer_count(+1)
    try:
        yield
    finally:
        update_writer_count(-1)


def document_key(*content_cols: str | Column) -> Column:
    """Build a composite ``key`` column that identifies documents despite null or duplicate ids.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and ``content_cols`` share a key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64(*content_cols).alias("content"),
    ).alias("key")


def replicate_documents(
    documents: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate or drop documents according to ``copy_counts``, preserving all columns.

    Each row of ``copy_counts`` gives a ``key``, its number of input ``rows`` and its number of
    output ``copies``. Only keys whose row count changes are joined to the documents.
    """
    totals = copy_counts.groupBy("key").agg(
        F.sum("rows").alias("rows"), F.sum(col("copies").cast("long")).alias("copies")
    )
    changes = store(totals.filter("copies != rows"))
    keyed = documents.select(key, struct("*").alias("row"))
    with_counts = (
        Lookup.of(changes, "key").attach(keyed).filter("coalesce(rows, 1) = 1")
    )
    duplicate_keys = Lookup.of(changes.filter("rows > 1"), "key")
    if duplicate_keys.size_in_bytes:
        with_counts = with_counts.unionByName(
            duplicate_keys.attach(keyed, "inner").dropDuplicates(["key"])
        )
    copies = coalesce("copies", lit(1))
    return (
        with_counts.filter(copies > 0)
        .select("row", explode(sequence(lit(1), copies)))
        .select("row.*")
    )


def drop_documents(documents: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against the ``key`` column of ``excluded``, preserving all columns."""
    excluded_keys = Lookup.of(store(excluded.select("key").distinct()), "key")
    keyed = documents.select(key, struct("*").alias("row"))
    return excluded_keys.attach(keyed, "left_anti").select("row.*")


def sample_ids(df: DataFrame, size: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sample up to ``size`` distinct ``doc_id`` values per group, taking the lowest hashes.

    An approximate count of each group sets a hash threshold for pre-filtering, so only about twice
    ``size`` ids per group are shuffled. Rows with a null id or group are never sampled.
    """
    ids = df.filter(col("doc_id").isNotNull()).select("doc_id", *group_cols)
    counts = ids.groupBy(*group_cols).agg(approx_count_distinct("doc_id").alias("ids"))
    if group_cols:
        with_counts = Lookup.of(store(counts), *group_cols).attach(ids)
    else:
        with_counts = ids.withColumn("ids", lit(counts.first().ids))
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    candidates = (
        with_counts.filter(uniform_hash * col("ids") < 2 * size + 100)
        .drop("ids")
        .distinct()
    )
    if not group_cols:
        return candidates.orderBy(uniform_hash, "doc_id").limit(size)
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(uniform_hash, "doc_id")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= size)
        .select("doc_id", *group_cols)
    )
