"""Queries that run warehouse jobs on a snapshot, write to a fresh warehouse and return the stored results.

``stored_at`` identifies what the lake contained at any earlier time, so a single snapshot is enough to
replay a series of runs.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from shoplake.functions.measures import sum_if
from shoplake.functions.times import timestamp_literal
from shoplake.ingestion.jobs import ingest
from shoplake.models.cleaning import CLEAN_EVENTS
from shoplake.models.dimensions import CURRENT_SALES, USER_PROFILES
from shoplake.models.marts import (
    AD_CAMPAIGNS,
    PRODUCT_PERFORMANCE,
    SALES_TRANSACTIONS,
    USER_SESSIONS,
    Mart,
)
from shoplake.models.reports import PEAK_TRAFFIC_HOURS, TOP_PRODUCTS
from shoplake.plans.daily import load_marts, run_daily, run_from_topic, write_report
from shoplake.plans.incremental import (
    LoadMode,
    collect_event_days,
    load_mart,
    repair_days,
)
from shoplake.plans.names import register_tables
from shoplake.plans.revisions import catch_up, erase
from shoplake.plans.upserts import merge_clean_events, merge_sales, merge_users
from shoplake.quality.gate import GATE_RESULTS, STRICT_CHECKS, QualityGateError
from shoplake.quality.tables import (
    control_totals,
    control_totals_by_day,
    control_totals_by_name,
    grain_report,
)
from shoplake.sources.batches import (
    Batch,
    split_into_batches,
    get_as_of_and_current_tables,
)
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.lake import Lake
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.scratch import materialize
from shoplake.sources.snapshot import (
    product_catalog,
    quarantine_records,
    raw_tables,
    topic_messages,
)
from shoplake.sources.warehouse import Warehouse

FIRST_RUN = datetime(2026, 1, 19, 12, tzinfo=UTC)
RUN_BEFORE_REPAIR = datetime(2026, 1, 26, tzinfo=UTC)
CLEANING_BOUNDARY = datetime(2026, 1, 26, tzinfo=UTC)
DORMANT_BEFORE = datetime(2025, 12, 22, tzinfo=UTC)
BATCH_BOUNDARIES = (datetime(2026, 1, 5, tzinfo=UTC), datetime(2026, 1, 19, tzinfo=UTC))


def _run_initial_and_incremental_load(
    mart: Mart,
    spark: SparkSession,
    data_dir: str,
    first_run: datetime,
    late_days: int = 0,
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    for raw in get_as_of_and_current_tables(raw_tables(spark, data_dir), first_run):
        load_mart(mart, raw, warehouse, late_days=late_days)
    return warehouse[mart].read()


def inc_user_sessions(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the user-day table after an initial load and an incremental load."""
    return _run_initial_and_incremental_load(USER_SESSIONS, spark, data_dir, first_run)


def inc_daily_product_performance(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the daily product table after an initial load and an incremental load."""
    return _run_initial_and_incremental_load(
        PRODUCT_PERFORMANCE, spark, data_dir, first_run
    )


def inc_sales_transactions(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the sales table after an initial load and an incremental load."""
    return _run_initial_and_incremental_load(
        SALES_TRANSACTIONS, spark, data_dir, first_run
    )


def inc_ad_campaigns(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the daily campaign table after an initial load and an incremental load."""
    return _run_initial_and_incremental_load(AD_CAMPAIGNS, spark, data_dir, first_run)


def inc_sales_with_lookback(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN,
    late_days: int = 3,
) -> DataFrame:
    """Return the sales table after an incremental load with a lookback window for late-arriving purchases."""
    return _run_initial_and_incremental_load(
        SALES_TRANSACTIONS, spark, data_dir, first_run, late_days
    )


def inc_peak_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the peak hours report from historical data, ingest the topic, then refresh the report from changed partitions."""
    lake = Lake.fresh(spark)
    warehouse = Warehouse.fresh(spark)
    lake.import_history(raw_tables(spark, data_dir))
    write_report(PEAK_TRAFFIC_HOURS, lake.raw_tables(), warehouse)
    ingest(topic_messages(spark, data_dir), lake)
    write_report(PEAK_TRAFFIC_HOURS, lake.raw_tables(), warehouse)
    return warehouse[PEAK_TRAFFIC_HOURS].read().orderBy(PEAK_TRAFFIC_HOURS.order())


def late_day_repair(
    spark: SparkSession, data_dir: str, first_run: datetime = RUN_BEFORE_REPAIR
) -> DataFrame:
    """Return the daily product table after an initial load and a repair; ``rebuilt`` flags the repaired days."""
    warehouse = Warehouse.fresh(spark)
    initial_raw, current_raw = get_as_of_and_current_tables(
        raw_tables(spark, data_dir), first_run
    )
    load_mart(PRODUCT_PERFORMANCE, initial_raw, warehouse)
    rebuilt_days = repair_days(
        PRODUCT_PERFORMANCE,
        current_raw,
        warehouse,
        collect_event_days(Batch(since=first_run).of(current_raw)),
    )
    return (
        warehouse[PRODUCT_PERFORMANCE]
        .read()
        .withColumn("rebuilt", unix_date("date_key").isin(rebuilt_days))
    )


def dq_grain(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Load the marts twice in insert-only mode and report the resulting duplicate keys."""
    warehouse = Warehouse.fresh(spark)
    for raw in get_as_of_and_current_tables(raw_tables(spark, data_dir), first_run):
        load_marts(raw, warehouse, LoadMode.INSERT_ONLY)
    return grain_report(warehouse)


def daily_run(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return control totals for all nine tables after two runs of the daily job."""
    warehouse = Warehouse.fresh(spark)
    for raw in get_as_of_and_current_tables(raw_tables(spark, data_dir), first_run):
        run_daily(raw, warehouse)
    return control_totals(warehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for all nine tables after a full refresh."""
    warehouse = Warehouse.fresh(spark)
    run_daily(raw_tables(spark, data_dir), warehouse, mode=LoadMode.FULL)
    return control_totals(warehouse)


def daily_run_gate_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict quality gate's results for a full refresh, and whether the reports were written."""
    warehouse = Warehouse.fresh(spark)
    try:
        run_daily(
            raw_tables(spark, data_dir),
            warehouse,
            mode=LoadMode.FULL,
            checks=STRICT_CHECKS,
        )
        reports_written = True
    except QualityGateError:
        reports_written = False
    return (
        warehouse[GATE_RESULTS]
        .read()
        .withColumn("reports_written", lit(reports_written))
    )


def topic_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products report after running the pipeline end to end on the topic's messages."""
    warehouse = Warehouse.fresh(spark)
    run_from_topic(
        topic_messages(spark, data_dir),
        Lake.fresh(spark),
        Quarantine.fresh(spark),
        warehouse,
    )
    return warehouse[TOP_PRODUCTS].read().orderBy(TOP_PRODUCTS.order())


def lake_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-day table from a JSON lake of historical events, deduplicated and including placeholder records."""
    lake = Lake.fresh(spark)
    warehouse = Warehouse.fresh(spark)
    lake.initialize()
    lake.import_history(raw_tables(spark, data_dir))
    load_mart(USER_SESSIONS, lake.raw_tables(), warehouse)
    return warehouse[USER_SESSIONS].read()


def sales_merge_upsert(
    spark: SparkSession, data_dir: str, borders: Sequence[datetime] = BATCH_BOUNDARIES
) -> DataFrame:
    """Return the current version of each transaction after upserting the purchases in batches."""
    raw = raw_tables(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for batch in split_into_batches(borders):
        merge_sales(raw, warehouse, batch)
    return KeyedTable(warehouse, CURRENT_SALES).read()


def dim_user_upsert(
    spark: SparkSession, data_dir: str, borders: Sequence[datetime] = BATCH_BOUNDARIES
) -> DataFrame:
    """Return each user's profile after merging the events in batches."""
    raw = raw_tables(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for batch in split_into_batches(borders):
        merge_users(raw, warehouse, batch)
    return (
        KeyedTable(warehouse, USER_PROFILES)
        .read()
        .drop("last_device_at", "last_location_at")
    )


def clean_events(
    spark: SparkSession, data_dir: str, border: datetime = CLEANING_BOUNDARY
) -> DataFrame:
    """Return the cleaned, deduplicated events that have an ID, after merging the raw tables in two batches."""
    raw = raw_tables(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for batch in split_into_batches([border]):
        merge_clean_events(raw, product_catalog(spark, data_dir), warehouse, batch)
    table = KeyedTable(warehouse, CLEAN_EVENTS)
    table.compact()
    return table.read().drop("stored_at")


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for each mart day and report, before and after catching up with the topic's messages."""
    lake = Lake.fresh(spark)
    warehouse = Warehouse.fresh(spark)
    lake.import_history(raw_tables(spark, data_dir), keep_greatest=["stored_at"])
    run_daily(lake.raw_tables(), warehouse)
    totals_before = materialize(
        control_totals_by_day(warehouse).withColumn("is_new", lit(False)),
        "totals-before",
    )
    catch_up(topic_messages(spark, data_dir), lake, Quarantine.fresh(spark), warehouse)
    is_new = col("is_new")
    return (
        totals_before.union(
            control_totals_by_day(warehouse).withColumn("is_new", lit(True))
        )
        .groupBy("table_name", "date_key")
        .agg(
            sum_if(~is_new, "row_count").alias("rows_before"),
            sum_if(is_new, "row_count").alias("rows_after"),
            sum_if(~is_new, "control_sum").alias("sum_before"),
            sum_if(is_new, "control_sum").alias("sum_after"),
        )
    )


def erase_users(
    spark: SparkSession, data_dir: str, dormant_before: datetime = DORMANT_BEFORE
) -> DataFrame:
    """Return each table's row count before and after erasing users with no events stored since ``dormant_before``."""
    lake = Lake.fresh(spark)
    quarantine = Quarantine.fresh(spark)
    warehouse = Warehouse.fresh(spark)
    history = raw_tables(spark, data_dir)
    lake.import_history(history)
    quarantine.add(quarantine_records(spark, data_dir), load="snapshot")
    run_daily(history, warehouse)

    def compute_totals() -> DataFrame:
        return control_totals(warehouse, lake.raw_tables(every_copy=True), quarantine)

    totals_before = materialize(
        compute_totals().select("table_name", col("row_count").alias("rows_before")),
        "totals-before",
    )
    users = (
        history.events()
        .where(col("user_id") != "")
        .groupBy("user_id")
        .agg(F.max("stored_at").alias("last"))
    )
    erase(
        users.where(col("last") < timestamp_literal(dormant_before)),
        lake,
        quarantine,
        warehouse,
        every_copy=True,
    )
    return totals_before.join(
        compute_totals().withColumnRenamed("row_count", "rows_after"), "table_name"
    )


def named_tables(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN,
    database: str | None = None,
) -> DataFrame:
    """Return control totals for all tables and views after each of two loads, read through the catalog in a new session."""
    lake = Lake.fresh(spark)
    warehouse = Warehouse.fresh(spark)
    database = database or f"shop_{uuid4().hex}"
    totals_per_load = []
    for load_number, batch in enumerate(split_into_batches([first_run]), 1):
        lake.import_history(batch.of(raw_tables(spark, data_dir)))
        run_daily(lake.raw_tables(every_copy=True), warehouse)
        register_tables(database, lake, warehouse)
        totals = control_totals_by_name(spark.newSession(), database)
        totals_per_load.append(
            totals.select(lit(load_number).alias("load_number"), "*").toArrow()
        )
    return spark.createDataFrame(pa.concat_tables(totals_per_load))
