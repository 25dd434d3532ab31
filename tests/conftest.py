import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blotter.operators.joins import BROADCAST_LIMIT_SETTING
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time to check that no result depends on the session zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(settings):
    """Disable broadcast joins so that every join uses its code path for large inputs."""
    settings(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def sample_tables(scale_factor):
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(folder) / scale_factor)


@pytest.fixture(scope="session")
def small_city():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def city():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_city(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_city(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_city(tmp_path_factory):
    """Return a factory that writes the given tables, leaves the rest empty and returns the path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("city"), **tables)
