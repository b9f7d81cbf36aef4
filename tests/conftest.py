"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import edge_case_tables, learnable_tables, write_tables
from tests.support import NO_BROADCASTS, session_settings
from tunelode.session import build_session

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Tiny jobs don't benefit from the optimizing JIT, and Hadoop spawns a process per new file.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.driver.memory": "3g",
    # Lets queries share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # With micro-batches this small, checkpoint I/O would otherwise dominate streaming run time.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Force every join to use the code path for tables that are too large to broadcast."""
    with session_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables large enough to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, duplicates, ties and unusual text."""
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "planted"])
def learnable_dir(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Parametrized over the sample and edge-case tables with synthetic genres and preferences."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(tmp_path_factory.mktemp("planted"), **learnable_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which every table except ``feature_attributes`` is empty."""
    attributes = edge_case_tables()["feature_attributes"]
    return write_tables(tmp_path_factory.mktemp("empty"), feature_attributes=attributes)
