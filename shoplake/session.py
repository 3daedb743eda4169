"""Helpers for building a Spark session and running jobs in it.

Results do not depend on session settings: dates are computed in UTC regardless of the session time zone,
and expressions behave the same with and without ANSI mode. The settings here only affect performance.
"""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and streaming micro-batches reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the preferred settings unless ``settings`` or the cluster already set them."""
    builder = SparkSession.builder.appName("shoplake").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for workload size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads; each setting is reference-counted and unset when the last one exits.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _settings_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _settings_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to use otherwise idle cores.

    Waits for all jobs to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
