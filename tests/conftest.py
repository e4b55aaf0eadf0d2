"""Shared fixtures. `TEST_DATA_DIR` is the directory containing the sf0.001, sf0.01 and sf0.1 exports."""

import os

import pytest

from airledger import Store, start_session
from airledger.operators import ordered
from airledger.sources.export import Export


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Start a session with shuffle partition coalescing disabled, so that even tiny groups are sliced."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def export(spark):
    return Export(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_export(spark):
    return Export(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by disabling automatic broadcast joins and small-input fast paths."""
    monkeypatch.setattr(ordered, "MAX_UNSLICED_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
