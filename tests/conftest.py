"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from roadrisk.plans.models import train_and_save
from roadrisk.session import get_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import QUICK_FOREST, write_tables

# The JVM's optimizing JIT compiler is not worth its overhead for hundreds of small, distinct queries.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "roadrisk-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with daylight saving time to catch unintended shifts in wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EDGE_CASE_TABLES, [])
    )


@pytest.fixture(scope="session")
def saved_forest(spark, data_dir):
    return train_and_save(spark, data_dir, QUICK_FOREST)


@pytest.fixture
def spark_settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = []

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.append((name, spark.conf.get(name)))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in reversed(original_settings):
        spark.conf.set(name, value)
