"""Ingestion and data lake jobs run on a snapshot. Each writes to new scratch directories and returns its output."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from shoplake.functions.columns import alias_columns
from shoplake.functions.measures import sum_or_zero
from shoplake.functions.times import timestamp_literal, utc_date
from shoplake.ingestion.jobs import (
    BACKLOG_TIEBREAKERS,
    ingest,
    run_nightly_maintenance,
    merge_backlog,
    replay_quarantine,
)
from shoplake.ingestion.validation import (
    ADDRESS_COLUMNS,
    get_accepted_events,
    decode_and_validate,
    get_rejected_records,
)
from shoplake.schema import DATE_PARTITION_COLUMNS, EVENT_COLUMNS, RAW_COLUMNS
from shoplake.sources import snapshot, topic
from shoplake.sources.folders import date_parts
from shoplake.sources.lake import Lake, dedup_id
from shoplake.sources.quarantine import RETENTION, Quarantine
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import new_scratch_path

EXPIRY_AS_OF = datetime(2026, 2, 2, tzinfo=UTC)
MAINTENANCE_RUN_TIMES = (
    datetime(2026, 2, 5, 2, tzinfo=UTC),
    datetime(2026, 2, 9, 2, tzinfo=UTC),
)


def _restore_quarantine(spark: SparkSession, data_dir: str) -> Quarantine:
    quarantine = Quarantine.fresh(spark)
    quarantine.add(snapshot.quarantine_records(spark, data_dir), load="snapshot")
    return quarantine


def _select_lake_rows(raw: RawTables) -> DataFrame:
    raw.create_views()
    return raw.events(type_column="folder_type").select(
        *EVENT_COLUMNS, *DATE_PARTITION_COLUMNS
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered message's validation result and, if accepted, its lake key and event time."""
    return decode_and_validate(snapshot.topic_messages(spark, data_dir)).select(
        "message_id", "verdict", *ADDRESS_COLUMNS
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return one quarantine record per rejected delivery, with its error and payload."""
    quarantine = Quarantine.fresh(spark)
    ingest(
        snapshot.topic_messages(spark, data_dir),
        Lake.fresh(spark),
        quarantine,
        load="topic",
    )
    return quarantine.records().select(
        "message_id", *DATE_PARTITION_COLUMNS, "reason", "error", "payload"
    )


def raw_tables_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the four typed raw tables over the resulting lake."""
    lake = Lake.fresh(spark)
    ingest(snapshot.topic_messages(spark, data_dir), lake, load="topic")
    return _select_lake_rows(lake.raw_tables())


def lake_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a lake with its placeholders, backfill the full event history, and return all rows."""
    lake = Lake.fresh(spark)
    lake.initialize()
    lake.import_history(snapshot.raw_tables(spark, data_dir))
    return _select_lake_rows(lake.raw_tables(every_copy=True))


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history including duplicates, compact it, and return the one remaining row per lake key."""
    lake = Lake.fresh(spark)
    lake.import_history(snapshot.raw_tables(spark, data_dir))
    lake.compact()
    return (
        lake.raw_tables(every_copy=True)
        .events(type_column="folder_type")
        .select("folder_type", *RAW_COLUMNS)
    )


def lake_backlog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a lake preloaded with the history and return the merge outcome per lake key."""
    history = snapshot.raw_tables(spark, data_dir)
    lake = Lake.fresh(spark)
    lake.import_history(history, keep_greatest=("stored_at", *BACKLOG_TIEBREAKERS))
    merge_backlog(
        snapshot.topic_messages(spark, data_dir), lake, Quarantine.fresh(spark)
    )

    existing_keys = (
        history.events()
        .select("event_type", *DATE_PARTITION_COLUMNS, dedup_id().alias("event_id"))
        .distinct()
    )
    outcome = (
        when(col("message_id").isNull(), "kept")
        .when(col("was_held"), "replaced")
        .otherwise("inserted")
    )
    return (
        lake.copies()
        .withColumns({"event_id": dedup_id(), "event_type": col("folder_type")})
        .join(
            existing_keys.withColumn("was_held", lit(True)),
            existing_keys.columns,
            "left",
        )
        .select(
            *existing_keys.columns,
            col("timestamp").alias("occurred_at"),
            "price",
            outcome.alias("outcome")
        )
    )


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event history as messages to a topic directory that ingestion can replay."""
    messages = topic.publish(
        snapshot.raw_tables(spark, data_dir), new_scratch_path(spark, "topic")
    )
    return messages.select("event_id", "event_type", "occurred_at", "data")


def quarantine_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPIRY_AS_OF,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Load the quarantined records, apply the retention policy, and return the remaining records."""
    quarantine = _restore_quarantine(spark, data_dir)
    quarantine.expire(as_of, retention)
    failed_date = utc_date("failed_at").alias("failed_date")
    return quarantine.records().select(
        "record_id", failed_date, "failed_at", "error", "payload"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantined records into a lake and return each record's outcome."""
    outcomes = replay_quarantine(
        _restore_quarantine(spark, data_dir), Lake.fresh(spark)
    )
    return outcomes.select("record_id", "outcome", *ADDRESS_COLUMNS)


def nightly_lake_upkeep(
    spark: SparkSession,
    data_dir: str,
    nights: Sequence[datetime] = MAINTENANCE_RUN_TIMES,
) -> DataFrame:
    """Run nightly ingestion, compaction and expiry, then summarize each lake and quarantine partition."""
    lake = Lake.fresh(spark)
    quarantine = _restore_quarantine(spark, data_dir)
    lake.import_history(snapshot.raw_tables(spark, data_dir))
    pending = snapshot.topic_messages(spark, data_dir)
    for run_time in nights[:-1]:
        is_due = col("publish_time") < timestamp_literal(run_time)
        run_nightly_maintenance(pending.where(is_due), lake, quarantine, run_time)
        pending = pending.where(~is_due)
    run_nightly_maintenance(pending, lake, quarantine, nights[-1])

    def select_partition_measures(
        df: DataFrame, area: str, event_type: Column, **measures: Column
    ) -> DataFrame:
        partition_columns = (col(name).cast("int") for name in DATE_PARTITION_COLUMNS)
        return df.select(
            lit(area).alias("area"),
            event_type.alias("event_type"),
            *partition_columns,
            *alias_columns(measures)
        )

    validated = decode_and_validate(pending)
    null_event_type = lit(None).cast("string")
    true_literal = lit(True)
    accepted = get_accepted_events(validated).withColumns(date_parts("folder_date"))
    rejected = get_rejected_records(validated).withColumns(
        date_parts(utc_date("failed_at"))
    )
    measure_dfs = [
        select_partition_measures(
            lake.copies(),
            "lake",
            col("folder_type"),
            line=true_literal,
            price=col("price"),
        ),
        select_partition_measures(
            quarantine.records(), "quarantine", null_event_type, line=true_literal
        ),
        select_partition_measures(
            accepted, "lake", col("event_type"), delivery=true_literal
        ),
        select_partition_measures(
            rejected, "quarantine", null_event_type, delivery=true_literal
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), measure_dfs)
        .groupBy("area", "event_type", *DATE_PARTITION_COLUMNS)
        .agg(
            count("line").alias("line_count"),
            sum_or_zero("price").alias("price_sum"),
            (count("delivery") > 0).alias("received_messages"),
        )
        .where(col("line_count") > 0)
    )
