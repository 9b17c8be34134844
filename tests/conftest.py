"""Shared fixtures. ``TEST_DATA_DIR`` must point to the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""

import os
from pathlib import Path

import pytest

from propensity.runtime import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # On tiny inputs the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "8",
        # Limit AQE coalescing so that small inputs still span multiple partitions, as large ones would.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a source folder in which all tables except the model tables are empty."""
    tables = awkward_tables.build_tables()
    truncated_tables = {
        name: table if name in awkward_tables.MODELS else table.slice(0, 0)
        for name, table in tables.items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), truncated_tables)


@pytest.fixture(params=["small", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)
