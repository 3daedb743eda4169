"""File-based table with Hive-style partitioning and writes that can be retried after an interruption."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from secrets import randbits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, lit, struct
from pyspark.sql.types import StructType

from shoplake.functions.columns import ColumnOrName
from shoplake.functions.times import utc_date
from shoplake.operators.joins import lookup_join
from shoplake.operators.repeats import SplitOutput, merge_duplicates, split_duplicates
from shoplake.session import preferring
from shoplake.sources.files import Location
from shoplake.sources.scratch import cached

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of partitions to list in a partition-pruning filter. Above this, a join is used instead.
MAX_NAMED_FOLDERS = 10_000

# Small files are compaction candidates. A rewrite skips the largest file of each partition unless it is tiny.
SMALL_FILE_BYTES = 16 * 2**20
TINY_FILE_BYTES = 128 * 2**10

# Schema of Spark's binaryFile source, which only opens files when the content column is selected.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_READY_MARKER = "+ready+"
_WHOLE_TABLE = "+whole"
_PUBLISHED = "published"

# The most shuffle partitions that Spark tracks exact sizes for, and the AQE settings that coalesce the empty ones.
_WRITE_SHUFFLE_PARTITIONS = 2000
_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

_FILE_SETTINGS = {
    # Writing many partitions is slow even when they are small, so avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    # Each task writes to only a few partitions, so use concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # List up to a few dozen directories on the driver, and cap the number of listing tasks beyond that.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Unlike the legacy INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def filter_by_partitions(
    df: DataFrame, other_df: DataFrame, partition_by: Sequence[str], inside: bool = True
) -> DataFrame:
    """Filter ``df`` to the partitions present in ``other_df``, or exclude them if ``inside`` is False."""
    partition_key = concat_ws("/", *partition_by)
    partitions = other_df.select(partition_key.alias("_folder")).distinct()
    values = [
        value for (value,) in partitions.orderBy("_folder").take(MAX_NAMED_FOLDERS + 1)
    ]
    if len(values) <= MAX_NAMED_FOLDERS:
        return df.where(
            partition_key.isin(values) if inside else ~partition_key.isin(values)
        )
    join_type = "left_semi" if inside else "left_anti"
    return lookup_join(
        df.withColumn("_folder", partition_key), partitions, ["_folder"], join_type
    ).drop("_folder")


def _rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to write few files per table partition while splitting skewed partitions across tasks.

    Table partitions that hash to the same shuffle partition are split together, so a small one would be
    fragmented if it collided with a huge one. A high shuffle partition count makes such collisions rare.
    """
    can_coalesce = all(
        df.sparkSession.conf.get(setting).lower() == "true"
        for setting in _COALESCE_SETTINGS
    )
    return df.hint(
        "rebalance",
        *([_WRITE_SHUFFLE_PARTITIONS] if can_coalesce else []),
        *partition_by,
    )


def _split_compaction_candidates(
    df: DataFrame, data_dir: Location, partition_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a file scan into rows from files to compact and rows from files that can be copied without a shuffle."""
    path = col("_metadata.file_path")
    size = col("_metadata.file_size")
    schema = StructType(
        [
            *StructType.fromDDL(FILE_LISTING_SCHEMA),
            *(df.schema[name] for name in partition_by),
        ]
    )
    with preferring(data_dir.spark, _FILE_SETTINGS):
        files = data_dir.spark.read.load(data_dir.path, "binaryFile", schema).select(
            *partition_by, size, path
        )
    largest = (
        files.groupBy(*partition_by)
        .agg(F.max(struct("file_size", "file_path")).alias("file"))
        .select("file.*")
    )
    exempt = largest.where(
        col("file_size").between(TINY_FILE_BYTES, SMALL_FILE_BYTES)
    ).orderBy(desc("file_size"))
    skip_compaction = (size >= SMALL_FILE_BYTES) | path.isin(
        [name for _, name in exempt.take(MAX_NAMED_FOLDERS)]
    )
    return df.where(~skip_compaction), df.where(skip_compaction)


def _staged_rows_dir(staging_dir: Location) -> Location:
    """Return the directory of the staged output. ``fold`` uses a subdirectory, next to the duplicates it split off."""
    result_dir = staging_dir / "rows" / SplitOutput.RESULT
    return result_dir if result_dir.exists() else staging_dir / "rows"


class StoredTable:
    """A fixed-schema table stored as files in one directory. Concurrent writers are not supported.

    Spark commits overwritten partitions one at a time, so an interrupted write leaves a mix of old and new
    data. That is harmless for rows that can be recomputed. Rows derived from the table itself go through
    :meth:`rewrite`, which stages them under ``_staged`` first so that the next writer can finish the commit.

    Staged data and markers are kept in the metadata directory ``notes``, which defaults to the table directory.
    If ``dated_by`` names a timestamp column, the table is partitioned by its UTC date, which is hidden on read.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        notes: Location | None = None,
        dated_by: str | None = None,
    ):
        self.spark = location.spark
        self.location = location
        self.notes = notes or location
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.schema = StructType.fromDDL(
            f"{schema}, {partition_by[0]} date" if dated_by else schema
        )
        self.columns = self.schema.names[:-1] if dated_by else self.schema.names
        self._dated_by = dated_by
        self._stages = self.notes / "_staged"
        self._receipts = self.notes / "_applied"
        self._loads = self.notes / "_loads"

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally applying ``partition_filter``, a predicate on the partition columns.

        The result is empty if nothing has been written yet. A staged but unpublished rewrite is read as committed.
        """
        pending = self._unpublished()
        if self.has_files() and not any(
            batch_id == _WHOLE_TABLE for _, batch_id in pending
        ):
            with preferring(self.spark, _FILE_SETTINGS):
                df = self.spark.read.load(
                    self.location.path, self.file_format, self.schema
                )
        else:
            df = self._no_rows()
        for staging_dir, _ in pending:
            staged_df = self._staged_rows(staging_dir)
            df = filter_by_partitions(
                df, staged_df, self.partition_by, inside=False
            ).unionByName(staged_df)
        return (df if partition_filter is None else df.where(partition_filter)).select(
            *self.columns
        )

    def has_files(self) -> bool:
        """Return whether anything has been written to the table."""
        return (
            self.location.has_entry(f"{self.partition_by[0]}=")
            if self.partition_by
            else self.location.exists()
        )

    def is_settled(self) -> bool:
        """Return True if no rewrite is pending, so the table's files are safe to read directly."""
        return not self._unpublished()

    def partition(self, value: str) -> Location:
        """Return the directory for one value of the first partition column."""
        return self.location / f"{self.partition_by[0]}={value}"

    def newest_day(self) -> int | None:
        """Return the latest non-empty date partition as days since the epoch, without scanning older partitions."""
        for day, value in sorted(self._days().items(), reverse=True):
            if not self.spark.read.load(
                self.partition(value).path, self.file_format, self.schema
            ).isEmpty():
                return day
        return None

    def files_by_folder(self) -> dict[str, list[str]]:
        """Map each partition value to its sorted file names. Requires a single partition column."""
        files = defaultdict(list)
        for path in sorted(self.read().inputFiles()):
            *_, partition_dir, file_name = path.split("/")
            files[partition_dir.partition("=")[2]].append(file_name)
        return files

    def in_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in ``df``."""
        return filter_by_partitions(self.read(), df, self.partition_by)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. The old rows stay readable until all new rows are written."""
        self.recover()
        if not self.has_files():
            self._save(df, "append", "static")
        elif len(self.partition_by) == 1:
            self.replace_folders(df, self._folder_values())
        else:
            self.rewrite_all(df)

    def append(
        self, df: DataFrame, encode: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Append rows as new files.

        ``encode`` derives the stored columns after the shuffle, for rows that are smaller before encoding.
        """
        self.recover()
        self._save(df, "append", "static", encode)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
        self.recover()
        self._save(df, "overwrite", "dynamic")

    def replace_folders(self, df: DataFrame, partition_values: Collection[str]) -> None:
        """Like :meth:`replace_partitions`, but also truncate any of ``partition_values`` with no rows in ``df``."""
        self.recover()
        old_listings = [
            (directory, directory.names())
            for directory in map(self.partition, partition_values)
        ]
        self._save(df, "overwrite", "dynamic")
        for directory, old_files in old_listings:
            if old_files and old_files == directory.names():
                self._no_rows().drop(*self.partition_by).write.save(
                    directory.path, self.file_format, "overwrite"
                )

    def replace_days(self, df: DataFrame, is_recomputed: Callable[[int], bool]) -> None:
        """Like :meth:`replace_folders`, for a date-partitioned table. ``is_recomputed`` takes days since the epoch."""
        self.replace_folders(
            df, [value for day, value in self._days().items() if is_recomputed(day)]
        )

    def rewrite(
        self,
        data: DataFrame | Callable[[SplitOutput], DataFrame],
        batch_id: str = "",
        unchanged_df: DataFrame | None = None,
        more: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Atomically replace partitions with rows that were computed from them.

        Call :meth:`recover` before reading those partitions. A non-empty ``batch_id`` is recorded as applied.
        ``unchanged_df`` holds extra rows read directly from the table's files, most of which can skip the shuffle.
        ``more`` derives extra rows from the staged rows, which avoids recomputing those.
        ``data`` is a DataFrame or, as used by :meth:`fold`, a callback that writes to the given ``SplitOutput``.
        """
        if not (batch_id or more or callable(data) or self.has_files()):
            self._save(data, "append", "static")
            return
        staging_dir = self._stages.unused_subfolder()
        try:
            self._stage(staging_dir, data, unchanged_df)
            if more:
                self._stage(
                    staging_dir,
                    more(self._staged_rows(staging_dir)),
                    None if unchanged_df is None else self._no_rows(),
                )
        except Exception:
            staging_dir.remove()
            raise
        # The ready marker is removed before the staged data, so partially deleted data is never published.
        with staging_dir.new_subfolder(prefix=f"{batch_id}{_READY_MARKER}"):
            self._publish(staging_dir, batch_id)
        staging_dir.remove()

    def rewrite_all(self, df: DataFrame, unchanged_df: DataFrame | None = None) -> None:
        """Like :meth:`rewrite`, for the whole table. ``notes`` must be outside the table directory."""
        if self.notes is self.location:
            raise ValueError(
                f"replacing all of {self.location.path} would lose its stages and markers"
            )
        self.rewrite(df, _WHOLE_TABLE, unchanged_df)

    def fold(
        self,
        df: DataFrame,
        key: Sequence[ColumnOrName],
        combine: Callable[[DataFrame], DataFrame],
        duplicate_keys: DataFrame,
    ) -> None:
        """Deduplicate the partitions of ``df`` by ``key`` in a single pass, using precomputed ``duplicate_keys``."""

        def combine_and_rebalance(duplicates_df: DataFrame) -> DataFrame:
            return _rebalance_by_partition(combine(duplicates_df), self.partition_by)

        with preferring(self.spark, _FILE_SETTINGS):
            self.rewrite(
                lambda output: merge_duplicates(
                    df, key, combine_and_rebalance, output, duplicate_keys
                )
            )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: str = "",
        key: Sequence[ColumnOrName] = (),
    ) -> bool:
        """Upsert ``updates_df`` into the affected partitions.

        ``combine`` receives those partitions' rows together with the updates and returns one row per key.
        If it is additive, pass a ``batch_id``: the batch is then applied exactly once, and a replay is a
        no-op that returns False. If ``key`` is given, existing rows with no duplicate or update bypass ``combine``.
        """
        self.recover()
        if self.has_applied(batch_id):
            return False
        if self.has_files():
            with cached(updates_df):
                existing_df, unchanged_df = self.in_partitions_of(updates_df), None
                if key:
                    unchanged_df, existing_df = split_duplicates(
                        existing_df, key, among=existing_df.unionByName(updates_df)
                    )
                self.rewrite(
                    combine(existing_df.unionByName(updates_df)), batch_id, unchanged_df
                )
        else:
            self.rewrite(combine(updates_df), batch_id)
        return True

    def has_applied(self, batch_id: str) -> bool:
        """Return whether the rewrite or load with this ID has completed."""
        return bool(batch_id) and (self._receipts / batch_id).exists()

    def begin_load(self, load_id: str) -> bool:
        """Mark the load as started and return whether this is its first attempt."""
        return (self._loads / load_id).mark()

    def finish_load(self, load_id: str) -> None:
        """Mark the load as completed."""
        (self._receipts / load_id).mark()

    def finished_loads(self) -> list[str]:
        """Return the IDs of completed loads and rewrites."""
        return self._receipts.names()

    def unfinished_loads(self) -> set[str]:
        """Return the IDs of loads that started but did not complete."""
        return set(self._loads.names()) - set(self.finished_loads())

    def recover(self) -> None:
        """Publish any rewrite that an earlier run staged but did not finish committing."""
        for staging_dir, batch_id in self._unpublished():
            self._publish(staging_dir, batch_id)

    def _stage(
        self,
        staging_dir: Location,
        data: DataFrame | Callable,
        unchanged_df: DataFrame | None,
    ) -> None:
        path = (staging_dir / "rows").path
        if callable(data):
            data(SplitOutput(path, self.partition_by, compression="zstd"))
            return
        data = self._as_stored(data)
        if unchanged_df is None:
            data.write.parquet(path, "append", compression="zstd")
            return
        data = self._as_stored(unchanged_df).union(
            _rebalance_by_partition(data, self.partition_by)
        )
        with preferring(data.sparkSession, _FILE_SETTINGS):
            data.write.parquet(
                path, "append", partitionBy=list(self.partition_by), compression="zstd"
            )

    def _publish(self, staging_dir: Location, batch_id: str) -> None:
        df = self._staged_rows(staging_dir)
        bulk = None
        data_dir = _staged_rows_dir(staging_dir)
        if self.partition_by and data_dir.has_entry(f"{self.partition_by[0]}="):
            df, bulk = _split_compaction_candidates(df, data_dir, self.partition_by)
        self._save(
            df,
            "overwrite",
            "static" if batch_id == _WHOLE_TABLE else "dynamic",
            bulk=bulk,
        )
        if batch_id not in ("", _WHOLE_TABLE):
            self.finish_load(batch_id)
        (staging_dir / _PUBLISHED).mark()

    def _unpublished(self) -> list[tuple[Location, str]]:
        """Return the staging directory and batch ID of each fully staged but unpublished rewrite."""
        pending = []
        for staging_dir in (self._stages / name for name in self._stages.names()):
            markers = staging_dir.names()
            if _PUBLISHED not in markers:
                pending += [
                    (staging_dir, m.rpartition(_READY_MARKER)[0])
                    for m in markers
                    if _READY_MARKER in m
                ]
        return pending

    def _staged_rows(self, staging_dir: Location) -> DataFrame:
        with preferring(self.spark, _FILE_SETTINGS):
            return self.spark.read.schema(self.schema).parquet(
                _staged_rows_dir(staging_dir).path
            )

    def _folder_values(self) -> list[str]:
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        ]

    def _days(self) -> dict[int, str]:
        # NumPy can parse years outside 1 to 9999, which a misconfigured clock can produce.
        return {
            int(np.datetime64(day, "D").astype(int)): day
            for day in self._folder_values()
            if day != NULL_PARTITION
        }

    def _with_date(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.partition_by[0], utc_date(self._dated_by))
            if self._dated_by
            else df
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self._with_date(df).select(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        return (
            self.spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in self.schema))
            .limit(0)
        )

    def _format_options(self) -> dict[str, str]:
        return {}

    def _save(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str,
        encode: Callable[[DataFrame], DataFrame] | None = None,
        bulk: DataFrame | None = None,
    ) -> None:
        if self.partition_by:
            df = _rebalance_by_partition(self._with_date(df), self.partition_by)
        df = self._as_stored(encode(df) if encode else df)
        if bulk is not None:
            df = df.unionByName(bulk)
        writer = df.write.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", overwrite_mode
        )
        # Use a random attempt ID: Hadoop commits all task output under that ID, including leftovers from a killed job.
        writer = writer.option("mapreduce.job.application.attempt.id", randbits(31))
        with preferring(df.sparkSession, _FILE_SETTINGS):
            writer.save(
                self.location.path, self.file_format, mode, **self._format_options()
            )
