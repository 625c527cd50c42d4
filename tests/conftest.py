"""Shared fixtures: one local session and access to the sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from innflow.session import build_session


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="innflow-tests-", dir="/tmp")
    session = build_session(
        master="local[4]", app_name="innflow-tests",
        extra_conf={"spark.sql.shuffle.partitions": "8",
                    "spark.checkpoint.dir": checkpoints,
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_root("sf0.01")
