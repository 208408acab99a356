"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from cuelink.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = build_session(
        "local[*]",
        app_name="cuelink-tests",
        shuffle_partitions=8,
        conf={
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.local.dir": f"{scratch}/local",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")
