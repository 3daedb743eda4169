"""Backfill a streaming job's tables by replaying historical data in arrival order.

The history is copied to a feed directory one time slice at a time. After each slice the job starts
from its checkpoint, processes the available data and stops. An interrupted backfill resumes where it
left off when rerun with the same history and feed directory.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.times import (
    HOUR,
    timestamp_literal,
    duration_micros,
    period_index,
)
from shoplake.schema import (
    AD_CLICK,
    ADD_TO_CART,
    EVENT_TYPES,
    PAGE_VIEW,
    PURCHASE,
    RAW_COLUMNS,
)
from shoplake.session import run_concurrently
from shoplake.sources import snapshot, topic
from shoplake.sources.files import Location
from shoplake.sources.raw import RawTables, table_name
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming import carts, events

MIN_SLICES = 2
ROWS_PER_SLICE = 2_000_000_000

_TIME_COLUMNS = ("timestamp", "stored_at")


@dataclass(frozen=True)
class EventStream:
    """A streaming job over raw tables, with the event types and columns that it reads."""

    start: Callable[..., StreamingQuery]
    event_types: tuple[str, ...]
    columns: tuple[str, ...]


USER_SESSIONS = EventStream(
    events.start_user_sessions, EVENT_TYPES, (*_TIME_COLUMNS, "user_id", "price")
)
HOURLY_TRAFFIC = EventStream(events.start_hourly_traffic, EVENT_TYPES, RAW_COLUMNS)
PRODUCT_WINDOWS = EventStream(
    events.start_product_windows,
    (PAGE_VIEW,),
    (*_TIME_COLUMNS, "event_id", "product_id"),
)
CART_ALERTS = EventStream(
    carts.start_cart_alerts,
    (ADD_TO_CART, PURCHASE),
    (*_TIME_COLUMNS, "user_id", "product_id"),
)
CONVERSIONS = EventStream(
    events.start_conversions,
    (AD_CLICK, PURCHASE),
    (*_TIME_COLUMNS, "session_id", "event_id", "ad_source", "campaign_id", "price"),
)


def backfill_from_events(
    stream: EventStream,
    history: RawTables,
    warehouse: Warehouse,
    feed: str,
    slices: int | None = None,
) -> None:
    """Replay the raw events in ``history`` through a streaming job in ingestion order."""
    tables = {
        table_name(event_type): history[event_type].select(*stream.columns)
        for event_type in stream.event_types
    }
    sources = snapshot.raw_streams(warehouse.spark, feed)
    _backfill(
        tables,
        "stored_at",
        Location(warehouse.spark, feed),
        partial(stream.start, sources, warehouse),
        slices,
    )


def backfill_from_messages(
    start_query: Callable[[DataFrame], StreamingQuery],
    history: DataFrame,
    feed: str,
    slices: int | None = None,
) -> None:
    """Replay the messages in ``history`` through a streaming job in publish order."""
    spark = history.sparkSession

    def start_feed_query() -> StreamingQuery:
        return start_query(
            topic.stream_folder(spark, snapshot.table_path(feed, snapshot.TOPIC_TABLE))
        )

    _backfill(
        {snapshot.TOPIC_TABLE: history},
        "publish_time",
        Location(spark, feed),
        start_feed_query,
        slices,
    )


def _compute_slice_boundaries(
    tables: Collection[DataFrame], arrival_col: str, slices: int | None
) -> list[int]:
    """Return hour-aligned boundaries, in epoch microseconds, that split all rows into slices of similar size.

    If ``slices`` is not given, it scales with the row count to keep the size of each slice bounded.
    """
    arrivals = reduce(
        DataFrame.union,
        (df.select(period_index(arrival_col, HOUR).alias("hour")) for df in tables),
    )
    hours, counts = zip(*sorted(arrivals.groupBy("hour").count().collect()) or [(0, 0)])
    cumulative_counts = list(accumulate(counts))
    total_rows = cumulative_counts[-1]
    slices = slices or max(MIN_SLICES, math.ceil(total_rows / ROWS_PER_SLICE))
    end_hours = {
        hours[bisect_left(cumulative_counts, total_rows * i // slices)] + 1
        for i in range(1, slices + 1)
    }
    return [hour * duration_micros(HOUR) for hour in (hours[0], *sorted(end_hours))]


def _backfill(
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    feed: Location,
    start_query: Callable[[], StreamingQuery],
    slices: int | None,
) -> None:
    def write_slice(name: str, start: int, end: int) -> None:
        slice_df = tables[name].where(
            col(arrival_col).between(
                timestamp_literal(start), timestamp_literal(end - 1)
            )
        )
        slice_df.write.parquet(
            f"{snapshot.table_path(feed.path, name)}/{start}-to-{end}", mode="overwrite"
        )

    ranges = list(
        pairwise(_compute_slice_boundaries(tables.values(), arrival_col, slices))
    )
    progress_dir = feed / "_progress"
    if {name.partition(".")[0] for name in progress_dir.names()} - {
        f"{start}-to-{end}" for start, end in ranges
    }:
        raise ValueError(
            f"{feed.path} was fed in other slices, so going on would feed some rows twice"
        )
    for start, end in ranges:
        written_marker, consumed_marker = (
            progress_dir / f"{start}-to-{end}.{step}" for step in ("fed", "consumed")
        )
        if not written_marker.exists():
            run_concurrently(
                feed.spark, [partial(write_slice, name, start, end) for name in tables]
            )
            written_marker.mark()
        if not consumed_marker.exists():
            query = start_query()
            try:
                query.awaitTermination()
            finally:
                query.stop()
            consumed_marker.mark()
