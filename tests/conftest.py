"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from offblock.ml.training import Trainer
from offblock.plans.features import build_flight_trainer
from offblock.plans.splits import TrainTestSplit, build_modelling_split
from offblock.sources.tables import load_table
from tests import odd_tables
from tests.support import LARGE_SCALE_CONF, local_session, sample_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.make_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {name: [] for name in odd_tables.make_all_tables()}
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def trainer(spark: SparkSession, small_dir: str) -> Trainer:
    return build_flight_trainer(load_table(spark, small_dir, "airport_types"))


@pytest.fixture(scope="session")
def split(spark: SparkSession, small_dir: str) -> TrainTestSplit:
    return build_modelling_split(load_table(spark, small_dir, "flights"))
