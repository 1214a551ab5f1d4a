"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from dewline.operators.joins import BROADCAST_BYTES_SETTING
from dewline.operators.skew import TASK_ROWS_SETTING
from dewline.session import configured
from dewline.sources.folders import Folder
from tests import fleets

Query = Callable[[SparkSession, str], DataFrame]

# Tuned for many short queries: a small young generation, and no costly JIT optimisation of code that runs once.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn600m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

# Low thresholds make small tables exercise the code paths for hot keys and for tables too large to broadcast.
AT_SCALE_CONF = {
    TASK_ROWS_SETTING: "150",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a non-UTC time zone, to expose any dependence on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Apply ``AT_SCALE_CONF`` for one test."""
    with configured(spark, AT_SCALE_CONF):
        yield


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """An empty temporary folder."""
    return Folder(spark, str(tmp_path))


def get_recorded_data_dir(scale_factor: str) -> str:
    """Return the directory of the recorded dataset for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_fleet() -> str:
    """A recorded dataset of about 20 devices."""
    return get_recorded_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_fleet() -> str:
    """A recorded dataset of about 2,000 devices, enough to measure the accuracy of estimates and models."""
    return get_recorded_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small edge-case dataset with nulls, duplicates, ties, boundary values and heavy skew towards one device."""
    return fleets.write_edge_case_fleet(tmp_path_factory.mktemp("odd-fleet"))


@pytest.fixture(scope="session")
def lone_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset with one registered, inspected device and a single reading."""
    row = fleets.make_reading(1, "10:00:00")
    tables = {
        "readings": [row],
        "device_types": [(1, "room")],
        "inspections": [(1, 1, row.event_time.date(), True)],
    }
    return fleets.write_fleet(tmp_path_factory.mktemp("lone-fleet"), **tables)


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset of empty tables."""
    return fleets.write_fleet(tmp_path_factory.mktemp("empty-fleet"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, fleet: str) -> str:
    """The data directory of the fixture named by the test's ``fleet`` parameter."""
    return request.getfixturevalue(fleet)


@pytest.fixture
def result(results: dict[tuple, Future], query: Query, fleet: str) -> DataFrame:
    """The result of running the test's ``query`` on its ``fleet``. ``odd_fleet`` runs with ``AT_SCALE_CONF``."""
    return results[query, fleet].result()


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Query results for the module's selected tests, computed concurrently because one query leaves most cores idle."""

    def run_query(query: Query, fleet: str, path: str) -> DataFrame:
        session = spark.newSession()
        with configured(session, AT_SCALE_CONF if fleet == "odd_fleet" else {}):
            return query(session, path).checkpoint()

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["fleet"]) for test in tests
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)
