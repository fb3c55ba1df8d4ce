"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import SparkSession

from tabletree.sources.storage import get_scratch_root
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs. These settings reduce per-job overhead without changing the query plans.
_TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -Xms2g -XX:ReservedCodeCacheSize=512m",
    "spark.default.parallelism": "4",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=_TEST_SPARK_CONF)
        # Results are defined in UTC, so an unusual session time zone must not affect them.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return a directory of tables large enough to train a model on."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Return a directory of tables at the smallest scale factor, with edge-case rows added to each."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(f"{os.environ['TEST_DATA_DIR']}/sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def scratch_files(spark):
    """Return a function that lists all intermediate files in the scratch directory."""
    return lambda: {
        path
        for path in Path(urlsplit(get_scratch_root(spark)).path).rglob("*")
        if path.is_file()
    }
