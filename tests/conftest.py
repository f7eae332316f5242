"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.storage.scratch import CHECKPOINT_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            # Thousands of tiny queries run faster without the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "4m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a dataset of about 20,000 events."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to about 200,000 events, enough to measure estimate and model accuracy."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small input tables with many ties, nulls, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


def _get_sample_data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(root) / scale)
