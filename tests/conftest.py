"""Shared fixtures for the Spark session, snapshots and storage."""

import os
from collections.abc import Iterator
from concurrent.futures import Future

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from shoplake.catalog import QUERIES
from shoplake.session import build_session
from shoplake.sources.lake import Lake
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.warehouse import Warehouse
from tests.awkward import write_awkward_snapshot
from tests.builders import write_snapshot
from tests.running import prefetch_job_results

_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone far from UTC and with daylight saving to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}
_SHOP_SIZES = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class _LazySnapshots(dict):
    """Resolve shop dataset paths lazily, so only tests that use them need ``TEST_DATA_DIR``."""

    def __missing__(self, size: str) -> str:
        return f"{os.environ['TEST_DATA_DIR']}/{_SHOP_SIZES[size]}"


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the shop dataset at three scale factors, an edge-case snapshot and an empty one."""
    edge_case_dir, empty_dir = map(tmp_path_factory.mktemp, ("awkward", "empty"))
    return _LazySnapshots(
        awkward=write_awkward_snapshot(edge_case_dir), empty=write_snapshot(empty_dir)
    )


@pytest.fixture(scope="module")
def results(request, spark, snapshots) -> Iterator[dict[tuple[str, str], Future]]:
    def run_query(name: str, snapshot: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), snapshots[snapshot]).toArrow()

    yield from prefetch_job_results(request, run_query)


@pytest.fixture
def result(results, name, snapshot) -> pa.Table:
    return results[name, snapshot].result()


@pytest.fixture
def data_dir(snapshots, snapshot) -> str:
    return snapshots[snapshot]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def quarantine(spark, tmp_path) -> Quarantine:
    return Quarantine(spark, f"{tmp_path}/quarantine")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")
