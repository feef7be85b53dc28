"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airward.session import STARTUP_CONF
from airward.sources.tables import Tables
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset and DST. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        # The tests run many tiny jobs that finish too quickly to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config(map=STARTUP_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the sample data directory, which covers 100 towns."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """Create a small data directory in which most rows are edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Tables:
    return Tables(spark, str(sample_dir))


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Tables:
    return Tables(spark, str(odd_dir))
