"""Shared fixtures for the Spark session and test input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from crossfoot import clock
from crossfoot.session import build_session
from tests import made_up


@pytest.fixture(scope="session", autouse=True)
def snapshot_time():
    clock.freeze_time(made_up.AS_OF)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("crossfoot-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables at a scale factor large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case tables with nulls, duplicates, hot keys and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    """Edge-case tables with maximum amounts, minimum and maximum dates, and control characters."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("extreme"), **made_up.generate_extreme_tables(seed=5)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory) -> str:
    """Tables containing only all-null rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("blank"), **{name: [{}, {}] for name in made_up.TABLES}
    )
