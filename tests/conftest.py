"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from echoscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="echoscope-tests",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="echoscope-test-ckpt-")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="echoscope-test-")
