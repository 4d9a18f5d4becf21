"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from evenbook.session.settings import session_builder
from evenbook.sources.database import Database
from tests import tables
from tests.support import LOW_HOT_KEY_THRESHOLD_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving to expose accidental conversions.

    The inputs are tiny, so it is tuned for query startup time rather than throughput.
    """
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.codegen.wholeStage", "false")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def observing_session(spark) -> SparkSession:
    """Return a session that has run a query with an ``Observation``, as every traced append does."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    return spark


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark)


@pytest.fixture
def small_keys_are_hot(spark) -> Iterator[None]:
    with settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_route(request) -> None:
    """Run a test once with default hot-key thresholds and once with :func:`small_keys_are_hot`."""
    if request.param == "hot":
        request.getfixturevalue("small_keys_are_hot")


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return tables.write_folder(
        tmp_path_factory.mktemp("tangled"), tables.tangled(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write_folder(tmp_path_factory.mktemp("empty"), {})
