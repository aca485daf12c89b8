"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import SparkSession

from haulbook import limits
from tests.awkward_tables import generate_edge_case_tables
from tests.support import simulate_executor_loss, write_tables

# The tests run thousands of tiny queries, which finish before the optimizing JIT compiler pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:ParallelGCThreads=2 -XX:+UseTransparentHugePages"
)
EXECUTOR_LOSS_INTERVAL_SECONDS = 0.7


def generated_tables(scale_factor: str) -> str:
    """Return the directory of the generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.001", help="folder in TEST_DATA_DIR to test against"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with DST and a half-hour offset exposes any dependence on the session zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session with low size limits, so small tables exercise the large-data code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(limits.SHUFFLE_PARTITIONS.key, "3")
    session.conf.set(limits.MAX_BROADCAST_BYTES.key, "0")
    session.conf.set(limits.MAX_GROUP_ROWS.key, "4")
    session.conf.set(limits.MAX_ROW_VALUES.key, "4")
    session.conf.set(limits.ROWS_PER_WRITER.key, "100")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both the default session and the low-limit session."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory of generated tables at the scale factor selected with --tables."""
    return generated_tables(request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return a directory of generated tables large enough for statistical assertions."""
    return generated_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def repeated_losses(spark) -> Iterator[None]:
    stop_event = Event()

    def inject_executor_losses() -> None:
        """Simulate executor loss with exponential backoff, so stages finish on slow machines."""
        delay_seconds = EXECUTOR_LOSS_INTERVAL_SECONDS
        while not stop_event.wait(delay_seconds):
            simulate_executor_loss(spark)
            delay_seconds *= 1.1

    with ThreadPoolExecutor() as pool:
        future = pool.submit(inject_executor_losses)
        yield
        stop_event.set()
        future.result()
