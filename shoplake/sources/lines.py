"""Partitioned JSON Lines tables, the storage layer for the lake and the quarantine."""

from collections.abc import Sequence
from functools import reduce
from operator import truediv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    split,
    when,
    xxhash64,
)

from shoplake.schema import ddl
from shoplake.sources.files import Location
from shoplake.sources.scratch import materialize, release
from shoplake.sources.table import (
    FILE_LISTING_SCHEMA,
    StoredTable,
    filter_by_partitions,
)

_BLANK_FILE_BYTES = 1
_BLANK_GZIP_BYTES = 21


class JsonLinesTable(StoredTable):
    """A table whose rows consist of a line of text, ``value``, and its partition columns."""

    def __init__(self, location: Location, partition_by: Sequence[str]):
        super().__init__(
            location,
            ddl(dict.fromkeys(("value", *partition_by), "string")),
            partition_by,
            "text",
        )
        self._gzip = location / "_gzip"

    def use_gzip(self) -> None:
        """Enable gzip for all future writes by any writer. A partition can mix compressed and uncompressed files."""
        self._gzip.mark()

    def read(self, partition_predicate: Column | None = None) -> DataFrame:
        """Read the non-blank lines."""
        return super().read(partition_predicate).where(col("value") != "")

    def folders(self) -> DataFrame:
        """List non-empty partitions with their ``files`` count, total ``bytes`` and file metadata ``fingerprint``.

        No files are opened. Call :meth:`recover` first.
        """
        fingerprint = bit_xor(xxhash64("path", "length", "modificationTime")).alias(
            "fingerprint"
        )
        files_by_partition = (
            self._files().where(~_is_blank_file()).groupBy(*self.partition_by)
        )
        return files_by_partition.agg(
            count("*").alias("files"), F.sum("length").alias("bytes"), fingerprint
        )

    def drop(
        self,
        lines_df: DataFrame,
        condition: Column,
        partitions_to_truncate_df: DataFrame | None = None,
        found: DataFrame | None = None,
    ) -> None:
        """Delete lines matching ``condition`` by rewriting their partitions, and empty ``partitions_to_truncate_df``.

        ``lines_df`` must hold complete partitions, read after :meth:`recover`, and may have extra columns. An emptied
        partition is overwritten with a blank line, which JSON readers skip. Its directory is removed only if
        this process created it; otherwise cleanup is left to the storage lifecycle rules.
        If the affected partitions are already known, pass them as ``found`` to skip the scan for matches.
        """
        should_delete = coalesce(condition, lit(False))
        found = lines_df.where(should_delete) if found is None else found
        affected_partitions_df = materialize(
            found.select(*self.partition_by).distinct(), "changed-folders"
        )
        retained_df = (
            filter_by_partitions(lines_df, affected_partitions_df, self.partition_by)
            .where(~should_delete)
            .select(*self.columns)
        )

        def build_blank_lines(staged_df: DataFrame) -> DataFrame:
            empty_partitions_df = affected_partitions_df.subtract(
                staged_df.select(*self.partition_by).distinct()
            )
            if partitions_to_truncate_df is not None:
                empty_partitions_df = empty_partitions_df.union(
                    partitions_to_truncate_df.select(*self.partition_by)
                )
            return empty_partitions_df.withColumn("value", lit(""))

        self.rewrite(retained_df, more=build_blank_lines)
        release(affected_partitions_df)
        if self.location.is_own():
            self._remove_blank_folders()

    def _format_options(self) -> dict[str, str]:
        return {"compression": "gzip"} if self._gzip.exists() else {}

    def _files(self) -> DataFrame:
        schema = (
            f"{FILE_LISTING_SCHEMA}, {ddl(dict.fromkeys(self.partition_by, 'string'))}"
        )
        if not self.has_files():
            return self.spark.range(0).select(
                inline(from_json(lit("[]"), f"array<struct<{schema}>>"))
            )
        return self.spark.read.load(self.location.path, "binaryFile", schema)

    def _remove_blank_folders(self) -> None:
        depth = len(self.partition_by)
        partition_segments = F.slice(split("path", "/"), -depth - 1, depth)
        partitions_df = (
            self._files()
            .groupBy(partition_segments)
            .agg(bool_and(_is_blank_file()).alias("is_blank"))
        )
        for segments, _ in partitions_df.where("is_blank").toLocalIterator():
            directories = [
                reduce(truediv, segments[:level], self.location)
                for level in range(depth, 0, -1)
            ]
            directories[0].remove()
            for parent in directories[1:]:
                if not parent.names():
                    parent.remove()


def _is_blank_file() -> Column:
    return col("length") <= when(
        col("path").endswith(".gz"), _BLANK_GZIP_BYTES
    ).otherwise(_BLANK_FILE_BYTES)
