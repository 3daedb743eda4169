"""The four raw tables, bundled as the common input to every model."""

from collections.abc import Callable, Collection
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date

from shoplake.functions.times import (
    DAY,
    timestamp_literal,
    duration_micros,
    period_index,
)
from shoplake.schema import AD_CLICK, ADD_TO_CART, EVENT_TYPES, PAGE_VIEW, PURCHASE
from shoplake.session import run_concurrently
from shoplake.sources.folders import partition_date
from shoplake.sources.scratch import materialize


def table_name(event_type: str) -> str:
    """Return the raw table name for an event type."""
    return f"raw_{event_type}"


class RawTables:
    """One lazily loaded DataFrame per event type, batch or streaming.

    ``in_lake`` tables are read from the lake's JSON files, where each event is partitioned by the date in its
    timestamp. That date is within a day of the UTC date, so event-time filters can also prune partitions.
    """

    def __init__(self, load: Callable[[str], DataFrame], in_lake: bool = False):
        self._load = cache(load)
        self.in_lake = in_lake

    def __getitem__(self, event_type: str) -> DataFrame:
        return self._load(event_type)

    @property
    def ad_clicks(self) -> DataFrame:
        return self[AD_CLICK]

    @property
    def page_views(self) -> DataFrame:
        return self[PAGE_VIEW]

    @property
    def cart_adds(self) -> DataFrame:
        return self[ADD_TO_CART]

    @property
    def purchases(self) -> DataFrame:
        return self[PURCHASE]

    def events(self, *event_types: str, type_column: str = "event_type") -> DataFrame:
        """Union the given tables (default: all four), with each table's event type in ``type_column``."""
        tables = [
            self[event_type].withColumn(type_column, lit(event_type))
            for event_type in event_types or EVENT_TYPES
        ]
        return reduce(DataFrame.unionByName, tables)

    def where(self, condition: Column) -> "RawTables":
        """Filter each table by ``condition``."""
        return RawTables(
            lambda event_type: self[event_type].where(condition), self.in_lake
        )

    def in_folders(
        self, partition_filter: Callable[[DataFrame], DataFrame]
    ) -> "RawTables":
        """Apply ``partition_filter`` to each table. It must depend only on ``year``, ``month`` and ``day``."""
        return RawTables(
            lambda event_type: partition_filter(self[event_type]), self.in_lake
        )

    def since(self, start_micros: int) -> "RawTables":
        """Return the events that occurred at or after ``start_micros``, in microseconds since the epoch."""
        pruned_tables = self._near(
            unix_date(partition_date()) >= start_micros // duration_micros(DAY) - 1
        )
        return pruned_tables.where(col("timestamp") >= timestamp_literal(start_micros))

    def on_days(self, days: Collection[int]) -> "RawTables":
        """Return the events on one or more UTC dates, given as days since the epoch."""
        pruned_tables = self._near(
            unix_date(partition_date()).isin(
                {day + offset for day in days for offset in (-1, 0, 1)}
            )
        )
        return pruned_tables.since(min(days) * duration_micros(DAY)).where(
            period_index("timestamp", DAY).isin(list(days))
        )

    def materialized(self) -> "RawTables":
        """Materialize the tables as Parquet, so that downstream jobs do not each parse and deduplicate the JSON."""
        write_tasks = [
            partial(materialize, self[event_type], table_name(event_type))
            for event_type in EVENT_TYPES
        ]
        tables_by_type = dict(
            zip(EVENT_TYPES, run_concurrently(self.purchases.sparkSession, write_tasks))
        )
        return RawTables(tables_by_type.get)

    def create_views(self) -> None:
        """Register the tables as temporary views named ``raw_ad_click``, ``raw_page_view`` and so on."""
        for event_type in EVENT_TYPES:
            self[event_type].createOrReplaceTempView(table_name(event_type))

    def _near(self, partition_predicate: Column) -> "RawTables":
        return (
            self.in_folders(lambda rows: rows.where(partition_predicate))
            if self.in_lake
            else self
        )


class MixedRawTables(RawTables):
    """Raw tables backed by one DataFrame of all event types, scanned once however many types are requested."""

    def __init__(self, rows: DataFrame):
        super().__init__(self.events)
        self._rows = rows

    def events(self, *event_types: str, type_column: str = "event_type") -> DataFrame:
        event_type = col("event_type")
        return self._rows.where(
            event_type.isin(*(event_types or EVENT_TYPES))
        ).withColumn(type_column, event_type)

    def where(self, condition: Column) -> RawTables:
        return MixedRawTables(self._rows.where(condition))
