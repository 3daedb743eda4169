"""Scratch directories and intermediate tables on storage shared by all executors."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from shoplake.session import preferring
from shoplake.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, Spark keeps a query's shuffle files until its plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_intermediate_tables = ExitStack()
_cleanup_stacks: WeakKeyDictionary[DataFrame, ExitStack] = WeakKeyDictionary()


@atexit.register
def drop_intermediate_tables() -> None:
    """Delete all tables written by :func:`materialize`. DataFrames derived from them become unreadable.

    Runs at process exit; long-running processes can also call it between jobs.
    """
    with suppress(Py4JError, ConnectionError):
        _intermediate_tables.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured in ``spark.checkpoint.dir``.

    Only local sessions may leave it unset. They fall back to a temporary directory that is deleted at process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="shoplake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> Location:
    return (
        Location(spark, get_checkpoint_dir(spark))
        / "shoplake"
        / spark.sparkContext.applicationId
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path under this application's checkpoint subdirectory."""
    return _get_application_dir(spark).unused_subfolder(f"{purpose}-").path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to the checkpoint directory.

    Unlike a cache, the files survive executor loss and give downstream joins accurate size statistics.
    Upstream shuffle files are no longer needed, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    cleanup_stack = _intermediate_tables.enter_context(ExitStack())
    scratch_dir = cleanup_stack.enter_context(
        (_get_application_dir(spark) / "intermediate").new_subfolder()
    )
    path = (scratch_dir / purpose).path
    with preferring(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_stacks[materialized_df] = cleanup_stack
    return materialized_df


@contextmanager
def intermediate_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path for an intermediate table written in several steps, kept until :func:`drop_intermediate_tables`."""
    scratch_dir = _intermediate_tables.enter_context(
        (_get_application_dir(spark) / "intermediate").new_subfolder()
    )
    with preferring(spark, _SHUFFLE_CLEANUP_SETTINGS):
        yield (scratch_dir / purpose).path


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. Call only when nothing derived from them will be read again."""
    for table in tables:
        _cleanup_stacks.pop(table).close()


def materialize_and_release(
    previous_df: DataFrame, rows: DataFrame, purpose: str
) -> DataFrame:
    """Materialize the next state of an iteration, then release ``previous_df``, the state it was computed from."""
    next_df = materialize(rows, purpose)
    release(previous_df)
    return next_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
