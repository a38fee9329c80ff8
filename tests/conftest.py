"""Shared fixtures for the Spark session and the sample table folders."""

import os
import pathlib
from collections.abc import Iterator

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from crewledger.session import build_session
from tests.support import TINY_LIMITS, configured

# The optimising JIT is not worth its cost on tiny inputs, and running many queries fills the
# default code cache.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Retry failed tasks, as a cluster would.
_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        f"local[*,{_TASK_ATTEMPTS}]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(pathlib.Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_tables("sf0.01")


@pytest.fixture(params=["usual limits", "tiny limits"])
def either_way(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default limits, and with limits that force large-input code paths."""
    with configured(spark, TINY_LIMITS if request.param == "tiny limits" else {}):
        yield


@pytest.fixture
def subject(spark: SparkSession) -> Column:
    """Return the input column that ``support.evaluate_expression`` fills with each test string."""
    return col("subject")
