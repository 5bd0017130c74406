"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from revlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not (
        session.sparkContext.getCheckpointDir()
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-test-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    """Map from a short name to a folder of test tables."""
    root = data_root()
    return {
        "small": os.path.join(root, "sf0.001"),
        "medium": os.path.join(root, "sf0.01"),
        "odd": os.path.join(root, "odd"),
    }


@pytest.fixture()
def scratch_dir():
    """A fresh local folder for one test's output."""
    return tempfile.mkdtemp(prefix="revlens-out-")
