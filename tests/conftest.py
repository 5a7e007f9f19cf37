"""Shared fixtures: one local Spark session per test run, and the folder of
input tables taken from the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from flowwatch.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]",
        app_name="flowwatch-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        extra={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
