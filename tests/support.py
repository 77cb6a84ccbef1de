"""Helpers shared by the tests."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row, SparkSession

from offblock.operators.joins import BROADCAST_BYTES_CONF
from offblock.queries import load_sql_statements
from offblock.session import session_builder
from offblock.sources.schemas import SCHEMAS_BY_TABLE

# Force small tables through the large-table code paths: many range partitions and salted joins.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_CONF: "-1",
}


def local_session() -> SparkSession:
    """Get or create a local SparkSession that logs only errors."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    spark = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """The folder of sample tables at a scale such as ``sf0.001``."""
    if not os.environ.get("TEST_DATA_DIR"):
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS_BY_TABLE:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's reference SQL against the tables in ``data_dir``."""
    return run_sql(data_dir, load_sql_statements()[query_name])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(map(_values_match, left, right)), (left, right)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*sorted_table.to_pydict().values(), strict=True))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def pair_counting_auc(labels: ArrayLike, scores: ArrayLike) -> float | None:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_wins = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_wins.sum() / (2 * len(positives) * len(negatives))


def excess_log_loss(
    coefficients: np.ndarray, features: np.ndarray, sign: np.ndarray, weight: np.ndarray
) -> float:
    """Return the relative excess in L2-penalised log loss over the Newton's method optimum."""
    penalty = np.diag([1.0] * (len(coefficients) - 1) + [0.0])
    optimum = np.zeros(len(coefficients))
    for _ in range(25):
        error_prob = 1 / (1 + np.exp(sign * (features @ optimum)))
        hessian = (
            features.T * weight * error_prob * (1 - error_prob)
        ) @ features + penalty
        optimum -= np.linalg.solve(
            hessian, penalty @ optimum - features.T @ (weight * sign * error_prob)
        )

    def objective(beta: np.ndarray) -> float:
        return (
            weight @ np.logaddexp(0, -sign * (features @ beta))
            + beta @ penalty @ beta / 2
        )

    return objective(coefficients) / objective(optimum) - 1


def cost(row: Row) -> float:
    """Return the expected cost per prediction from a row's confusion matrix counts."""
    return (16.6 * row.tp + 81.3 * row.fn + 0.5 * row.fp) / (
        row.tp + row.fn + row.fp + row.tn
    )


def spy_on_method(
    monkeypatch: pytest.MonkeyPatch, target_class: type, method_name: str
) -> list[tuple]:
    """Patch a method and return a list that records the arguments of each subsequent call."""
    calls = []
    method = getattr(target_class, method_name)

    def record_call(*args: object) -> object:
        calls.append(args)
        return method(*args)

    monkeypatch.setattr(target_class, method_name, record_call)
    return calls


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def stop(*args: object, **kwargs: object) -> None:
    """Raise ``SimulatedCrash``. Patch this over the step at which a job should fail."""
    raise SimulatedCrash("stopped by the test")
