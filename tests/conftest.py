"""Shared Spark session and dataset fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from claimloom.plans.refresh import refresh
from claimloom.session import applied, build_session
from tests.builders import write_dirty_sources

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Reduce startup overhead, which dominates runtime on small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("claimloom tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(applied(spark, conf))


@pytest.fixture
def as_on_a_cluster(configure):
    """Mimic large-scale plans: disable broadcasts and coalescing, and split skewed partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        }
    )


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    """Return a copy of the small dataset with extra nulls, duplicate rows and duplicate keys."""
    return write_dirty_sources(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def rough_store(spark, rough_dir, tmp_path_factory):
    """Run a full refresh on the dirty dataset and return the store directory."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    refresh(spark, rough_dir, store_dir)
    return store_dir
