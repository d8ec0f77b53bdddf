"""Shared fixtures: a local Spark session and the sample tables under TEST_DATA_DIR."""

import logging
import os
from pathlib import Path

import pytest

from blotter.session import build_session
from tests.building import write_tables
from tests.towns import make_edge_case_town, make_tiny_town


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Queries on small tables finish before the optimising JIT compiler (C2) would pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def figures(caplog):
    """Provide a function that returns the metrics logged so far."""
    caplog.set_level(logging.INFO, "blotter")
    return lambda: {
        name: value
        for record in caplog.records
        for name, value in getattr(record, "figures", {}).items()
    }


@pytest.fixture(scope="session")
def tiny(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("tiny"), **make_tiny_town())


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_town())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample(samples) -> Path:
    return samples / "sf0.01"


@pytest.fixture(params=["awkward", "sample"])
def tables(request) -> Path:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)
