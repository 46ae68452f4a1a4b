"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import builders


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks, as on a cluster. The time zone observes daylight saving time, which must not affect results.
    session = (
        SparkSession.builder.master("local[*,2]")
        .appName("shelfcast-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir(pytestconfig) -> str:
    """Return the sample data directory selected by ``--sample``, the smallest by default."""
    return os.path.join(os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--sample"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory of small tables covering every kind of edge case."""
    return builders.write_data_folder(
        tmp_path_factory.mktemp("awkward"),
        sales=builders.make_edge_case_sales(),
        lines=builders.make_edge_case_lines(),
        requests=builders.make_edge_case_requests(),
    )


@pytest.fixture(scope="session")
def young_dir(tmp_path_factory) -> str:
    """Create a data directory with 40 days of sales, which yields test sequences but no training rows."""
    return builders.write_data_folder(
        tmp_path_factory.mktemp("young"), sales=builders.make_chain_sales(2, 40)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory in which every table except ``model_releases`` is empty."""
    return builders.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the data directories in which every table is populated."""
    return request.getfixturevalue(request.param)
