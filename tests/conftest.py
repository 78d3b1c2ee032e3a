"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from laketrail.session import build_session, settings
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, to catch results that depend on it."""
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            # Test jobs are so short that the optimizing JIT compiler would cost more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the salted join path."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the directory containing realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Write a small set of edge-case input tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
