from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_dataset
from tests.support import get_sample_data_dir
from tramfolio.operators.joins import TILE_ROWS_SETTING
from tramfolio.operators.running import HOT_KEY_ROWS_SETTING
from tramfolio.plans.papers.indexing import paper_index_load
from tramfolio.plans.transit.loads import transit_load
from tramfolio.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Return a session whose time zone has a DST transition during the sample feed's month."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny tasks, which benefit from fast JIT compilation and small buffers.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with low skew thresholds, so that a few rows trigger the hot-key code paths."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "2")
    session.conf.set(TILE_ROWS_SETTING, "3")
    return session


@pytest.fixture(scope="session")
def unbroadcast(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_warehouse(
    spark: SparkSession, sample: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    transit_load(spark, sample, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="session")
def sample_index(
    spark: SparkSession, sample: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    index_dir = str(tmp_path_factory.mktemp("index"))
    paper_index_load(spark, sample, index_dir)
    return index_dir
