import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carbonloom.jobs.landing import land_documents
from carbonloom.jobs.stages import run_stages
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.warehouse.catalog import Warehouse
from tests.builders import COUNTRIES, START, bronze, table

# The tests run many short queries, which the JVM's optimising compiler would only slow down.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"), buckets=2
    )


@pytest.fixture
def countries(spark):
    return table(spark, "countries", COUNTRIES)


@pytest.fixture
def load(spark, warehouse, countries):
    """Provide a function that lands documents, runs silver and gold, and returns the report."""

    def run_pipeline(factors=(), estimates=(), fetched_at=START):
        land_documents(
            warehouse, FACTORS, bronze(spark, factors, fetched_at=fetched_at)
        )
        land_documents(
            warehouse, ESTIMATES, bronze(spark, estimates, fetched_at=fetched_at)
        )
        return run_stages(warehouse, ["transform", "gold"], countries=countries)

    return run_pipeline


@pytest.fixture
def configure(spark):
    """Override ``spark.sql.*`` settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(f"spark.sql.{name}"))
            spark.conf.set(f"spark.sql.{name}", value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(f"spark.sql.{name}", value)


@pytest.fixture
def in_blocks(configure):
    """Force the ordering operators to split small inputs into multiple partitions, as at scale."""
    configure(
        {"adaptive.coalescePartitions.enabled": "false", "shuffle.partitions": "9"}
    )


@pytest.fixture(params=["one block", "blocks"])
def any_size(request):
    if request.param == "blocks":
        request.getfixturevalue("in_blocks")
