"""Streaming jobs backfilled from a snapshot; each returns its output table once the backfill completes.

Historical data is replayed in ``slices`` (by default two or more, depending on its size), and the query is
stopped and restarted between slices.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources import snapshot
from shoplake.sources.folders import date_partition_values
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.lake import Lake, dedup_id
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.scratch import new_scratch_path
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming import backfill, carts, events, messages


def _stream_topic(
    start: Callable[[DataFrame], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    slices: int | None,
) -> None:
    backfill.backfill_from_messages(
        start,
        snapshot.topic_messages(spark, data_dir),
        new_scratch_path(spark, "feed"),
        slices,
    )


def _run_event_stream(
    stream: backfill.EventStream, spark: SparkSession, data_dir: str, slices: int | None
) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    raw_tables = snapshot.raw_tables(spark, data_dir)
    backfill.backfill_from_events(
        stream, raw_tables, warehouse, new_scratch_path(spark, "feed"), slices
    )
    return warehouse


def stream_ingest(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Stream the topic into the lake and return the latest record per deduplication key, with its JSON body."""
    lake = Lake.fresh(spark)
    quarantine = Quarantine.fresh(spark)
    _stream_topic(
        partial(messages.start_ingest, lake=lake, quarantine=quarantine),
        spark,
        data_dir,
        slices,
    )
    return lake.events().select(
        col("folder_type").alias("event_type"),
        *date_partition_values(),
        dedup_id().alias("event_id"),
        "message_id",
        col("timestamp").alias("occurred_at"),
        "body",
    )


def stream_sales_transactions(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Return the live sales table: one row per transaction, with corrections applied."""
    warehouse = Warehouse.fresh(spark)
    _stream_topic(
        partial(messages.start_live_sales, warehouse=warehouse), spark, data_dir, slices
    )
    return KeyedTable(warehouse, messages.LIVE_SALES).read().drop("publish_time")


def stream_reject_alerts(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Return rejected message counts per hour and reason, with an alert on spikes."""
    warehouse = Warehouse.fresh(spark)
    _stream_topic(
        partial(messages.start_reject_alerts, warehouse=warehouse),
        spark,
        data_dir,
        slices,
    )
    return warehouse[messages.REJECT_ALERTS].read().drop("month")


def stream_user_sessions(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Return the user-day table maintained by the stream, including late events."""
    return KeyedTable(
        _run_event_stream(backfill.USER_SESSIONS, spark, data_dir, slices),
        events.LIVE_USER_SESSIONS,
    ).read()


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Return event counts and revenue per hour and location; events over a day late go to a separate table."""
    return (
        _run_event_stream(backfill.HOURLY_TRAFFIC, spark, data_dir, slices)[
            events.HOURLY_TRAFFIC
        ]
        .read()
        .drop("month")
    )


def stream_trending_products(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Return the five most viewed products in each 24-hour window."""
    return events.trending_products(
        _run_event_stream(backfill.PRODUCT_WINDOWS, spark, data_dir, slices)
    )


def stream_click_to_purchase(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Join each ad click to the purchases made in the same visit within the following hour."""
    return (
        _run_event_stream(backfill.CONVERSIONS, spark, data_dir, slices)[
            events.CONVERSIONS
        ]
        .read()
        .drop("batch")
    )


def stream_cart_abandonment(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Return alerts for add-to-cart events with no matching purchase within an hour."""
    return carts.standing_alerts(
        _run_event_stream(backfill.CART_ALERTS, spark, data_dir, slices)
    )
