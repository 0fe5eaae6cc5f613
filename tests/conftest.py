"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pricecast import settings
from tests import odd_data
from tests.support import spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with daylight saving, so that no test can rely on UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    """Lower the size limits so that small test data exercises the large-scale code paths."""
    limits = {
        settings.BLOCK_ROWS_KEY: 100,
        settings.BROADCAST_BYTES_KEY: 0,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, limits):
        yield


@pytest.fixture(params=["whole", "split"])
def either_limits(request) -> None:
    """Run a test once with the default limits and once with `tiny_limits`."""
    if request.param == "split":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a small data directory of edge-case rows."""
    return odd_data.write(tmp_path_factory.mktemp("odd"), odd_data.make_input_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory in which every table is empty except for the stored models."""
    tables = {
        name: rows if name == "tree_nodes" else []
        for name, rows in odd_data.make_input_tables().items()
    }
    return odd_data.write(tmp_path_factory.mktemp("empty"), tables)
