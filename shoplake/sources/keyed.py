"""Warehouse tables with one row per key, where the cost of an upsert depends only on the incoming data."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoplake.operators.repeats import merge_duplicates, split_duplicates
from shoplake.sources.warehouse import TableSpec, Warehouse

LOAD = "load"

_COMPACTED = "compacted"


@dataclass(frozen=True, kw_only=True)
class KeyedSpec(TableSpec):
    """A keyed table spec. ``fold`` reduces rows to one per key and must give the same result for any batching.

    Set ``key`` if most keys have a single row that ``fold`` leaves unchanged, so only duplicate keys are shuffled.
    """

    fold: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ()


class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    Each load is reduced by key and written to its own partition, without reading or modifying existing files.
    Reads merge all loads, and :meth:`compact` replaces them with the merged result.
    """

    def __init__(self, warehouse: Warehouse, spec: KeyedSpec):
        partition_by = (*spec.partition_by, LOAD)
        storage_spec = TableSpec(
            name=spec.name,
            schema=f"{spec.schema}, {LOAD} string",
            partition_by=partition_by,
        )
        self._spec = spec
        self._table = warehouse[storage_spec]
        self.notes = self._table.notes

    def read(self) -> DataFrame:
        """Return the current row for each key. Each load becomes visible atomically."""
        committed_df = self._finished_rows()
        return self._fold(committed_df).select(*committed_df.columns)

    def applied_loads(self) -> list[str]:
        """Return the names of the loads committed by :meth:`upsert`."""
        return self._table.finished_loads()

    def upsert(
        self, updates_df: DataFrame, load_name: str, exactly_once: bool = False
    ) -> None:
        """Upsert ``updates_df``, which may have duplicate keys, as the named load. Interrupted loads can be retried.

        Set ``exactly_once`` for additive aggregations, so that a load that was already applied is skipped.
        """
        if exactly_once and self._table.has_applied(load_name):
            return
        self._table.begin_load(load_name)
        self._table.replace_partitions(
            self._fold(updates_df).withColumn(LOAD, lit(load_name))
        )
        self._table.finish_load(load_name)

    def restate(self, df: DataFrame, load_names: Collection[str]) -> None:
        """Overwrite the given loads with ``df``, which must have a ``load`` column. Cannot be mixed with upserts."""
        if self.applied_loads():
            raise ValueError(
                f"{self._table.location.path} holds upserts, which cannot be taken back"
            )
        self._table.replace_folders(df, load_names)

    def compact(self) -> None:
        """Rewrite the table with one row per key, so reads are cheap and plain Parquet readers see current rows."""
        self._table.recover()
        if not self.applied_loads():
            return
        df = self._finished_rows()
        unique_df = None
        load_col = lit(_COMPACTED)
        if self._spec.key:
            singletons_df, df = split_duplicates(df, self._spec.key)
            unique_df = singletons_df.withColumn(LOAD, load_col)
        self._table.rewrite_all(
            self._spec.fold(df).withColumn(LOAD, load_col), unique_df
        )

    def _finished_rows(self) -> DataFrame:
        return self._table.read(~col(LOAD).isin(self._table.unfinished_loads())).drop(
            LOAD
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return (
            merge_duplicates(df, self._spec.key, self._spec.fold)
            if self._spec.key
            else self._spec.fold(df)
        )
