"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 lakes.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from chargewell.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def lake(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", app_name="chargewell-tests", shuffle_partitions=8,
                            extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
