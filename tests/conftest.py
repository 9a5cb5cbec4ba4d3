"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from leadtime.session import build_session, ensure_work_area

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="leadtime-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_work_area(session, tempfile.mkdtemp(prefix="leadtime-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def duck(sf_dir):
    from tests.compare import duck_connection

    return duck_connection(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from tests.compare import duck_connection

    return duck_connection(odd_dir)
