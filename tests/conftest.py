"""Shared fixtures for the Spark session, the sample dataset and per-test input tables."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tallyfold.session import start_session
from tests.support.tables import write_tables

# Tests run many tiny jobs, so tune the JVM for startup time over peak throughput.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = SparkConf().setMaster("local[*]")
    conf.set("spark.sql.shuffle.partitions", "8")
    conf.set("spark.default.parallelism", "3")
    conf.set("spark.driver.memory", "4g")
    conf.set("spark.driver.extraJavaOptions", _JVM_OPTIONS)
    conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    conf.set("spark.ui.showConsoleProgress", "false")
    conf.set("spark.sql.ui.explainMode", "simple")
    # A large UTC offset and daylight saving expose any dependence on the session time zone.
    conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session = start_session("tallyfold tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def make_tables(tmp_path) -> Callable[..., str]:
    """Provide a helper that appends one file to each given table and returns the data directory."""
    return lambda **tables: write_tables(tmp_path / "input tables", **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out put")
