"""Shared fixtures: the Spark session and input data directories for the named queries."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with task retries and a non-UTC time zone that must not affect results."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions", "-XX:+UseParallelGC -XX:+DisableExplicitGC"
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def always_cut(monkeypatch):
    """Force running aggregates to range-partition small groups as they would large ones."""
    monkeypatch.setattr("centavo.distributed.running.UNCUT_ROWS", 0)


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of sample tables large enough to evaluate estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of the smallest sample tables with edge-case rows appended."""
    source_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    tables = {
        name: builders.read_table(source_dir, name) + rows
        for name, rows in awkward.generate_edge_case_tables().items()
    }
    return builders.write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every source table is empty."""
    return builders.write_tables(tmp_path_factory.mktemp("empty"))
