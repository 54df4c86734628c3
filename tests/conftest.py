"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shelfspark.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session in a time zone with midnight DST transitions, which must not affect any result."""
    session = build_session(
        "shelfspark-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a sample dataset with about 10,000 order items."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir():
    """Path to a sample dataset with about 100,000 order items."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to edge-case tables with ties, nulls, duplicates and boundary values."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to empty input tables."""
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})
