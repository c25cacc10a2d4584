"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from poolgauge.session import start_session
from tests import dirty_estate

# Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "poolgauge tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one with daylight saving.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_estate() -> str:
    """Directory of sample tables with a few pools."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_estate() -> str:
    """Directory of sample tables with a few dozen pools."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_estate() -> str:
    """Directory of sample tables with enough pools to measure model accuracy."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def empty_estate(tmp_path_factory) -> str:
    """Directory of empty tables with the expected schemas."""
    return dirty_estate.write(tmp_path_factory.mktemp("empty"), {})
