import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallymill.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

SESSION_TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with cross joins disabled and a time zone that observes DST."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Duser.timezone={SESSION_TIME_ZONE} -Dderby.stream.error.file={base_dir}/derby.log",
        )
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table_name: [] for table_name in SCHEMAS}
    )


@pytest.fixture(params=["typical_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Simulate large-data plans: disable auto-broadcast and partition coalescing, and lower skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
