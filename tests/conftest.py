"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from airshed.session import session_builder
from tests.builders import write_tables
from tests.messy_network import generate_messy_tables

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "4",
    # Use a zone with daylight saving time to expose accidental dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # The remaining settings only reduce fixed overhead in small local runs.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = _SETTINGS | {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = (
        session_builder("airshed tests")
        .master("local[4]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset with about 50 sensor locations."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Dataset ten times the size of ``sample_dir``, for models that need more training data."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Small dataset with ties, gaps, duplicates and invalid readings."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and messy datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table exists but is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_messy_tables(), ())
    )


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
