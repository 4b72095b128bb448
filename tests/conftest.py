"""Shared fixtures: one local SparkSession and the extracts' folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from erpflow.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="erpflow-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="erpflow-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
