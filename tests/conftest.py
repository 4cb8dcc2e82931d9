"""Fixtures shared by all tests."""

import os

import pytest

from tests.awkward_capture import write_edge_case_capture
from tests.helpers import Inbox
from wordtide.session import build_session

# The tests run many tiny jobs, for which the JVM's optimizing JIT compiler costs more than it saves.
# Codegen fallback is disabled so that compilation errors fail the test instead of just slowing it down.
SESSION_OPTIONS = {
    "spark.master": "local[*]",
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.fallback": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "FATAL",
}


def recorded_capture_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark():
    return build_session("wordtide-tests", SESSION_OPTIONS)


@pytest.fixture(scope="session")
def small_capture():
    return recorded_capture_path("sf0.001")


@pytest.fixture(scope="session")
def medium_capture():
    return recorded_capture_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_capture(tmp_path_factory):
    return write_edge_case_capture(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def inbox(spark, tmp_path_factory):
    """Return a factory for streaming sources that a test feeds one batch at a time."""
    return lambda schema: Inbox(spark, str(tmp_path_factory.mktemp("inbox")), schema)
