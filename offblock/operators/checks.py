"""Input validation checks that make a job fail fast on bad data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64
from pyspark.sql.types import StructField


class InputValidationError(ValueError):
    """Raised when an input table does not meet the job's requirements."""


def require_columns(df: DataFrame, fields: Iterable[StructField]) -> None:
    """Raise if any field is missing from the schema or has the wrong type. Reads no data."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in fields
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise InputValidationError("Unexpected schema: " + "; ".join(mismatches))


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise unless the column is filled and unique."""
    counts_df = df.groupBy(key).agg(count("*").alias("_copies"))
    violation = counts_df.filter(col(key).isNull() | (col("_copies") > 1)).first()
    if violation is not None:
        value, row_count = violation
        raise InputValidationError(
            f"{key} must be filled and unique, but {row_count} row(s) hold {value!r}"
        )


def table_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of the schema and data that ignores row and column order."""
    # Spark's hashes skip nulls. Null flags detect a value moving to an adjacent null column.
    hash_inputs = (
        expr for name in sorted(df.columns) for expr in (isnull(name), col(name))
    )
    row_count, checksum = df.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(38, 0)"))
    ).first()
    return f"{sorted(df.dtypes)}:{row_count}:{checksum}"
