"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from formcast.session import build_session
from tests.support import write_tables


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    """Sample data directory with one league."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Sample data directory with ten leagues, enough to train a model."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
