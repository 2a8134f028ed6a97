"""Shared fixtures: one local Spark session and the test-data folders.

Test data lives in the folder named by the TEST_DATA_DIR environment
variable (holding sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from hoopline.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="hoopline-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hoopline-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
