"""Scratch space on storage shared by all executors.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
Only a local-mode session without that setting falls back to a temporary directory. Scratch tables
and that temporary directory are deleted no later than application exit.
"""

import atexit
import json
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_NUM_PROBE_FILES = 32

_setup_lock = threading.Lock()
_prepared_dirs: set[str] = set()
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str | None] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which Spark creates under the configured one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and posixpath.normpath(urlparse(configured_dir).path) not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            sc.setCheckpointDir(_get_local_mode_dir(sc.master))
        shared_dir = sc.getCheckpointDir()
        if shared_dir not in _prepared_dirs:
            if urlparse(shared_dir).scheme == "file" and not sc.master.startswith(
                "local"
            ):
                require_shared_mount(spark, shared_dir)
            _prepared_dirs.add(shared_dir)
        return shared_dir


def _get_local_mode_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="offblock-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def require_shared_mount(spark: SparkSession, directory: str) -> None:
    """Raise unless the executors can read files that the driver writes to a ``file:`` directory."""
    with _managed_temp_dir(spark, directory, "probe") as probe_dir:
        for index in range(_NUM_PROBE_FILES):
            fs, hadoop_path = _resolve_hadoop_path(spark, f"{probe_dir}/{index}")
            stream = fs.create(hadoop_path)
            stream.writeBytes("shared\n")
            stream.close()
        if (
            spark.read.option("ignoreMissingFiles", True).text(probe_dir).count()
            < _NUM_PROBE_FILES
        ):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is local to this machine: {directory}"
            )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{create_app_temp_dir(spark, purpose)}/{purpose}"


def create_app_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    temp_dir = _create_unique_dir(spark, get_shared_dir(spark), purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def temporary_dir(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Create an empty directory on shared storage that is deleted when the ``with`` block exits."""
    return _managed_temp_dir(spark, get_shared_dir(spark), purpose)


@contextmanager
def _managed_temp_dir(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    temp_dir = _create_unique_dir(spark, parent, purpose)
    try:
        yield temp_dir
    finally:
        _delete_dir(spark, temp_dir)


class OwnedDirectories:
    """Tracks the directories a writer created in this run, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def claim(self, spark: SparkSession, directory: str) -> None:
        """Create the directory and take ownership of it, unless it already exists."""
        fs, hadoop_path = _resolve_hadoop_path(spark, directory)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._made.add(directory)

    def remove_all_but(self, spark: SparkSession, retained_dirs: set[str]) -> None:
        """Delete all owned directories except those in ``retained_dirs``."""
        for directory in self._made - retained_dirs:
            _delete_dir(spark, directory)
        self._made &= retained_dirs


def _delete_dir(spark: SparkSession, owned_dir: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, owned_dir)
    fs.delete(hadoop_path, True)


def _create_unique_dir(spark: SparkSession, parent: str, purpose: str) -> str:
    directory = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
    return directory


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query created in this block as soon as it finishes.

    Otherwise they remain until garbage collection, and a multi-step job needs disk space for all
    of them at once. The last thread to exit restores the session's previous setting.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(
                SHUFFLE_CLEANUP_KEY, None
            )
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                if (previous_value := _previous_cleanup_settings.pop(spark)) is None:
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)
                else:
                    spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return the same rows with shuffle file cleanup enabled, for one collect or checkpoint."""
    with transient_shuffles(rows.sparkSession):
        return rows.select("*")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitioning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so reads of wide tables benefit from column pruning."""
    return _round_trip_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    with temporary_dir(rows.sparkSession, purpose) as temp_dir:
        yield _round_trip_parquet(rows, f"{temp_dir}/{purpose}")


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    with transient_shuffles(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition and checkpoint only if there are so few partitions that most cores would idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpoint(df.repartition(parallelism))
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Supports any file system that Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write a single-line JSON file without running a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.writeBytes(json.dumps(record) + "\n")
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be written")


def read_json_record(spark: SparkSession, path: str) -> dict:
    """Read a record written by ``write_json_record``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def copy_dir(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory to a new path, which may be on a different file system."""
    copy_args = (
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
