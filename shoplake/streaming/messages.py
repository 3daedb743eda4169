"""Streaming jobs over the topic: ingestion, the live sales table and rejection-rate alerts.

These jobs accept arbitrarily late messages, so they keep state in their tables instead of using a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.columns import sum_columns
from shoplake.functions.times import HOUR, period_start, utc_month
from shoplake.ingestion.jobs import ingest
from shoplake.ingestion.validation import (
    REJECTION_REASONS,
    to_raw_tables,
    has_verdict,
    decode_and_validate,
)
from shoplake.sources.keyed import KeyedSpec, KeyedTable
from shoplake.sources.lake import Lake, dedup_id
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.warehouse import TableSpec, Warehouse
from shoplake.streaming.runner import start_foreach_batch

# An hour triggers an alert when its rejects reach the minimum count and exceed this percentage of deliveries.
ALERT_MIN_REJECTS = 3
ALERT_PERCENT = 5


def start_ingest(
    messages: DataFrame,
    lake: Lake,
    quarantine: Quarantine | None = None,
    every: str | None = None,
    name: str = "topic",
) -> StreamingQuery:
    """Start a stream that validates messages and writes them to the lake or the quarantine.

    ``name`` distinguishes the checkpoints of different topics. Each micro-batch is a separate load, so a
    batch replayed after a restart writes only the missing rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest(batch_df, lake, quarantine, load=f"{name}-{batch_id}")

    return start_foreach_batch(messages, process_batch, lake.location, every, name)


def _keep_latest_published(versions: DataFrame) -> DataFrame:
    columns = (
        "publish_time",
        "message_id",
        "user_id",
        "transaction_time",
        "product_name",
        "revenue",
        "location",
    )
    latest = F.max(struct(*columns))
    return versions.groupBy("transaction_id").agg(
        *(latest[name].alias(name) for name in columns)
    )


LIVE_SALES = KeyedSpec(
    name="live_sales",
    schema="""transaction_id string, user_id string, transaction_time timestamp, product_name string,
        revenue double, location string, message_id bigint, publish_time timestamp""",
    fold=_keep_latest_published,
)


def start_live_sales(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts purchases by ID. The latest published version is kept, so replays are idempotent."""
    table = KeyedTable(warehouse, LIVE_SALES)
    sales = to_raw_tables(messages).purchases.select(
        dedup_id().alias("transaction_id"),
        "user_id",
        col("timestamp").alias("transaction_time"),
        "product_name",
        col("price").alias("revenue"),
        "location",
        "message_id",
        col("stored_at").alias("publish_time"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, f"batch-{batch_id}")

    return start_foreach_batch(sales, process_batch, table.notes, every)


REJECT_ALERTS = TableSpec(
    name="reject_alerts",
    schema="""hour_start timestamp, deliveries bigint, undecodable bigint, not_object bigint,
        missing_field bigint, bad_timestamp bigint, alert boolean, month date""",
    partition_by=("month",),
)


def _merge_hourly_rejects(parts: DataFrame) -> DataFrame:
    reject_count = sum_columns(REJECTION_REASONS)
    should_alert = (reject_count >= ALERT_MIN_REJECTS) & (
        reject_count * 100 > col("deliveries") * ALERT_PERCENT
    )
    return (
        parts.groupBy("hour_start")
        .agg(*(F.sum(name).alias(name) for name in ("deliveries", *REJECTION_REASONS)))
        .withColumns({"alert": should_alert, "month": utc_month("hour_start")})
    )


def start_reject_alerts(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts deliveries and rejects by reason per publish hour, and flags rejection spikes."""
    table = warehouse[REJECT_ALERTS]
    validation_counts = decode_and_validate(messages).select(
        period_start("publish_time", HOUR).alias("hour_start"),
        lit(1).alias("deliveries"),
        *(
            has_verdict(reason).cast("int").alias(reason)
            for reason in REJECTION_REASONS
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            _merge_hourly_rejects(batch_df), _merge_hourly_rejects, f"batch-{batch_id}"
        )

    return start_foreach_batch(validation_counts, process_batch, table.notes, every)
