"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_shop
from tests.support import new_namespaces, write_dataset
from tillhouse.session import STARTUP_SPARK_CONF, configure_session
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case retail dataset to a temporary directory and return its path."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_shop.TABLES)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse with isolated namespaces."""
    return Warehouse(spark, str(tmp_path / "warehouse"), new_namespaces())


@pytest.fixture
def zone(spark: SparkSession, tmp_path: Path) -> LandingZone:
    """Return an empty landing zone."""
    return LandingZone(spark, str(tmp_path / "landing"))
