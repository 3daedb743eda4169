"""Read and write snapshots: directories that store each of the platform's tables as ``<name>.parquet``.

Schemas are always explicit, so opening a table does not trigger a Spark job for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from shoplake.schema import (
    AD_SPEND_SCHEMA,
    CATALOG_SCHEMA,
    EVENT_TYPES,
    QUARANTINE_RECORD_SCHEMA,
    RAW_SCHEMA,
    REFUND_SCHEMA,
)
from shoplake.sources import topic
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.raw import RawTables, table_name

TOPIC_TABLE = "topic_messages"
QUARANTINE_TABLE = "quarantine_records"


def table_path(snapshot_dir: str, name: str) -> str:
    """Return the path of a snapshot table, which is a Parquet file or a directory of Parquet files."""
    return f"{snapshot_dir}/{name}.parquet"


def _read(spark: SparkSession, snapshot_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(snapshot_dir, name))


def raw_tables(spark: SparkSession, snapshot_dir: str) -> RawTables:
    """Read the raw event tables, including duplicates."""
    return RawTables(
        lambda event_type: _read(
            spark, snapshot_dir, table_name(event_type), RAW_SCHEMA
        )
    )


def raw_streams(
    spark: SparkSession, snapshot_dir: str, batch_bytes: int = topic.BATCH_BYTES
) -> RawTables:
    """Stream the files added under each raw table's directory, reading up to ``batch_bytes`` per micro-batch."""

    def read_stream(event_type: str) -> DataFrame:
        reader = spark.readStream.schema(RAW_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(
            table_path(snapshot_dir, table_name(event_type)), recursiveFileLookup=True
        )

    return RawTables(read_stream)


def topic_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the messages awaiting ingestion, including redeliveries."""
    return topic.read_folder(spark, table_path(snapshot_dir, TOPIC_TABLE))


def quarantine_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the deliveries rejected by earlier ingestion runs."""
    return _read(spark, snapshot_dir, QUARANTINE_TABLE, QUARANTINE_RECORD_SCHEMA)


def product_catalog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the product catalog, with one row per product."""
    return _read(spark, snapshot_dir, "product_catalog", CATALOG_SCHEMA)


def ad_spend(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the billing line items for the ad channels."""
    return _read(spark, snapshot_dir, "ad_spend", AD_SPEND_SCHEMA)


def refunds(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the refunds reported by the payment desk, including duplicates."""
    return _read(spark, snapshot_dir, "raw_refund", REFUND_SCHEMA)


def write(
    snapshot_dir: str, raw: RawTables, quarantine: Quarantine | None = None
) -> None:
    """Write the raw tables and, optionally, quarantine records with new ids. The tables must not already exist."""
    for event_type in EVENT_TYPES:
        raw[event_type].write.parquet(table_path(snapshot_dir, table_name(event_type)))
    if quarantine is not None:
        record_id = monotonically_increasing_id().alias("record_id")
        records_df = quarantine.records().select(
            record_id, "failed_at", "error", "payload"
        )
        records_df.write.parquet(table_path(snapshot_dir, QUARANTINE_TABLE))
