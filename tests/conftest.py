"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from rollbook.session import build_session
from tests import staged


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def stage(spark, tmp_path_factory):
    """Provide a function that writes tables to a new staging directory and returns its path."""
    return lambda **tables: staged.write_staging(
        tmp_path_factory.mktemp("staging"), **tables
    )


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
