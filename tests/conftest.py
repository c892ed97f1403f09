"""Shared fixtures: one local session and the folder of test tables.

The folder that holds the scale folders (sf0.001, sf0.01, sf0.1) and the
``odd`` folder comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from sward.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "sward-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sward-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_root() + "/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sward-test-")
