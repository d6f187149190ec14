from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linemill.session import build_session, temporary_settings
from linemill.sources import text
from tests.awkward import write_edge_case_tables

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    "spark.driver.memory": "4g",
    "spark.sql.ui.retainedExecutions": "200",
    # Test jobs are too short to benefit from the optimising JIT. Hadoop spawns a process for every file it writes.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC -Xmn1g"
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture
def spark() -> SparkSession:
    """Return a session with partition coalescing disabled, so even tiny datasets span multiple tasks and files.

    It has eight task slots on any machine and retries failed tasks, as a cluster would. The session is shared
    until a test stops it.
    """
    return SparkSession.getActiveSession() or build_session(
        "local[8,2]", SPARK_SETTINGS
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for very large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def small_splits(spark):
    """Read files in many small input splits."""
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 997,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request) -> str:
    """Return the input table directory, parametrized over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)
