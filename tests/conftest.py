"""Shared fixtures: one local Spark session and the folder holding the test tables.

The tables live under the folder named by ``TEST_DATA_DIR`` (with ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` inside).
"""

from __future__ import annotations

import os

import pytest

from cuadrante.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, driver_memory="8g")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")
