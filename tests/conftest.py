"""Shared Spark session fixtures."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from costloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "costloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config options for the duration of one test."""
    original_conf = {}

    def set_option(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
