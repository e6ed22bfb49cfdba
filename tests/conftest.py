"""Shared pytest fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from scoreloom.runtime import build_session
from tests.tables import write_dirty_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the jobs are tested on",
    )
    parser.addoption(
        "--as-is", action="store_true", help="do not add odd values to the tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the test tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, data_root, tmp_path_factory) -> str:
    """Return the directory of input tables for the jobs under test."""
    source_dir = data_root / request.config.getoption("--tables")
    if request.config.getoption("--as-is"):
        return str(source_dir)
    return write_dirty_tables(source_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    """Return the directory of the smallest dataset, for testing job outputs and input validation."""
    return str(data_root / "sf0.001")


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and auto-broadcast joins so that small tables run the same code paths as large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
