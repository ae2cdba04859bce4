"""Shared fixtures: one local UTC session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from flowpulse.session import build_session
    work = tmp_path_factory.mktemp("spark")
    session = build_session("flowpulse-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": str(work / "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(work / "checkpoints"))
    yield session
    session.stop()
