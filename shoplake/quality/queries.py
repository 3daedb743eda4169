"""Queries that run the data quality checks and audits on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.quality import audits, events, messages
from shoplake.sources import snapshot


def dq_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types, devices and locations outside their allowed values."""
    return events.find_invalid_values(snapshot.raw_tables(spark, data_dir))


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in required event fields."""
    return events.measure_completeness(snapshot.raw_tables(spark, data_dir))


def dq_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with a purchase but no page view or no add-to-cart."""
    return events.find_broken_funnels(snapshot.raw_tables(spark, data_dir))


def dq_session_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with multiple users or multiple products."""
    return events.find_inconsistent_visits(snapshot.raw_tables(spark, data_dir))


def dq_ad_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per day with a missing source or campaign."""
    return events.count_missing_ad_metadata(snapshot.raw_tables(spark, data_dir))


def dq_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily message reject rate with the expected one percent."""
    return messages.reject_rate(snapshot.topic_messages(spark, data_dir))


def dq_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price anomalies and their booked revenue per day and product."""
    return events.find_price_anomalies(
        snapshot.raw_tables(spark, data_dir), snapshot.product_catalog(spark, data_dir)
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, messages and stored events by route."""
    return messages.summarize_routing(snapshot.topic_messages(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and value types that clients send with the event schema."""
    return messages.detect_schema_drift(snapshot.topic_messages(spark, data_dir))


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined records by day and error kind."""
    return messages.summarize_quarantine(snapshot.quarantine_records(spark, data_dir))


def lake_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each lake partition."""
    return audits.audit_partitions(snapshot.raw_tables(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency quantiles per arrival date."""
    return audits.arrival_delays(snapshot.raw_tables(spark, data_dir))


def late_events_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving events that nightly incremental loads would miss."""
    return audits.find_events_missed_by_nightly_loads(
        snapshot.raw_tables(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue in the daily product table with sales revenue."""
    return audits.reconcile_revenue(snapshot.raw_tables(spark, data_dir))
