"""Helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.operators.checks import InputValidationError, require_columns
from offblock.sources import schemas
from offblock.sources.workspace import list_dir, path_exists


def require_table_path(spark: SparkSession, path: str) -> str:
    """Return the path of a table's file or directory, raising if it does not exist."""
    if not path_exists(spark, path):
        raise InputValidationError(f"There is no table at {path}")
    return path


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the named input table, raising if it does not exist."""
    return require_table_path(spark, f"{data_dir}/{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate it against its declared schema."""
    schema = schemas.SCHEMAS_BY_TABLE[name]
    df = spark.read.parquet(table_path(spark, data_dir, name))
    require_columns(df, schema)
    return df.select(*schema.names)


def save_table(
    df: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to ``<base_dir>/<name>`` in overwrite mode and read it back."""
    path = f"{base_dir}/{name}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_table_committed(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Return whether ``save_table`` completed, based on the table's ``_SUCCESS`` marker."""
    return path_exists(spark, f"{base_dir}/{name}/_SUCCESS")


def get_latest_committed_version(spark: SparkSession, base_dir: str) -> int:
    """Return the latest committed version among tables named 1, 2, 3, ..., or 0 if none."""
    versions = sorted(int(name) for name in list_dir(spark, base_dir) if name.isdigit())
    return next(
        (v for v in reversed(versions) if is_table_committed(spark, base_dir, str(v))),
        0,
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it is inlined in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
