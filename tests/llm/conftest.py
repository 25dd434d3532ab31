import pytest

from tests.conftest import sample_tables


@pytest.fixture(scope="session")
def small_corpus():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def corpus():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    return sample_tables("sf0.1")


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so that even small shuffles run as multiple tasks."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
