"""Shared fixtures: one local Spark session per test run, its own warehouse and checkpoint folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakecheck-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lakecheck-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def fresh_db(spark):
    """A database of its own for a test, made current while the test runs."""
    name = "t_" + next(tempfile._get_candidate_names()).replace("-", "_")
    location = tempfile.mkdtemp(prefix="lakecheck-db-")
    previous = spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}/{name}'")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase(previous)
