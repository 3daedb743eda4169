"""Test helpers for running jobs concurrently, simulating crashes and counting input rows."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import product
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession


def parametrize_queries(
    *names: str, on: tuple[str, ...] = ("large", "awkward")
) -> pytest.MarkDecorator:
    """Parametrize a test by query and snapshot, exposed through the ``result`` and ``data_dir`` fixtures."""
    return pytest.mark.parametrize(("name", "snapshot"), list(product(names, on)))


def prefetch_job_results(
    request: pytest.FixtureRequest, job: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``job`` with the parameters of each selected test that uses the calling module-scoped fixture.

    Small Spark jobs leave most cores idle, so running them concurrently greatly reduces wall-clock time.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    tests = [test for test in module_tests if request.fixturename in test.fixturenames]
    cases = [
        tuple(test.callspec.params[name] for name in inspect.signature(job).parameters)
        for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stopped_at(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Inject a ``SimulatedCrash`` just before (or just ``after``) ``method`` runs, and assert the block raises it."""
    original = getattr(owner, method)

    def simulate_crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, simulate_crash)
        yield


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows its tasks read from storage."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first. They read no rows, so they can be ignored.
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
