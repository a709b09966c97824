"""Shared fixtures: the Spark session, the sample tables and a small edge-case bank dataset."""

import os
from pathlib import Path

import pytest

from riskloom.session import start_session
from tests.awkward_bank import write_edge_case_inputs
from tests.support import lowered_limits

_SESSION_OPTIONS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session("local[*]", _SESSION_OPTIONS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> Path:
    """Write input tables with a skewed client key, ties, boundary values, nulls and duplicates."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward_bank"), seed=7)


@pytest.fixture
def as_if_large(spark):
    with lowered_limits(spark):
        yield
