"""Read and write the event topic. Messages have ``message_id``, ``publish_time`` and ``data`` (base64-encoded JSON)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    shiftleft,
    xxhash64,
)

from shoplake.functions.jsontext import encode_base64, to_json_object
from shoplake.functions.times import parse_iso
from shoplake.schema import EVENT_COLUMNS, MESSAGE_SCHEMA
from shoplake.sources.raw import RawTables

# Default input size limit per micro-batch. Remaining input is deferred to the next batch.
BATCH_BYTES = 16 * 2**30

_ENVELOPE_SCHEMA = (
    "message struct<data: string, messageId: string, publishTime: string>"
)
_KAFKA_PARTITION_BITS = 16
_REPARTITION_FILE_THRESHOLD = 16


def _repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are few input files; encoding or decoding costs far more than a shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if len(df.inputFiles()) < min(num_cores, _REPARTITION_FILE_THRESHOLD)
        else df
    )


def encode_events(raw: RawTables) -> DataFrame:
    """Encode each raw row as a message with ``event_id``, ``event_type`` and ``occurred_at`` attributes.

    The publish time is the row's ingestion time, so a correction still follows the original event. The message
    ID is a content hash, so task retries and repeated replays produce redeliveries rather than new messages.
    """
    return (
        _repartition_if_few_files(raw.events(type_column="table_type"))
        .select(
            "event_id",
            "event_type",
            col("timestamp").alias("occurred_at"),
            col("stored_at").alias("publish_time"),
            encode_base64(to_json_object(*EVENT_COLUMNS)).alias("data"),
        )
        .withColumn("message_id", xxhash64("data", "publish_time"))
    )


def publish(raw: RawTables, path: str) -> DataFrame:
    """Append the encoded events to a topic directory and return all messages in it."""
    messages = encode_events(raw)
    messages.write.parquet(path, mode="append")
    return messages.sparkSession.read.schema(messages.schema).parquet(path)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a directory of Parquet files."""
    return _repartition_if_few_files(
        spark.read.schema(MESSAGE_SCHEMA).parquet(path, recursiveFileLookup=True)
    )


def stream_folder(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream messages from the Parquet files added anywhere under ``path``.

    A backlog is split into micro-batches of at most ``batch_bytes``. A larger file gets a batch of its own.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=True)


def from_envelopes(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming text lines of the form ``{"message": {data, messageId, publishTime}}`` into messages.

    A malformed envelope still yields a message so that it reaches the quarantine. Its ID falls back to a
    hash of the line, and its publish time to the processing time.
    """
    message = col("envelope.message")
    return lines.withColumn("envelope", from_json("value", _ENVELOPE_SCHEMA)).select(
        coalesce(message["messageId"].try_cast("bigint"), xxhash64("value")).alias(
            "message_id"
        ),
        coalesce(parse_iso(message["publishTime"]), current_timestamp()).alias(
            "publish_time"
        ),
        message["data"].alias("data"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert batch or streaming records from Spark's Kafka source, whose values are JSON events, into messages.

    The message ID packs the offset into the high bits and the partition number into the low bits, so it is
    unique within a topic and increases with the offset.
    """
    return records.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        encode_base64(col("value")).alias("data"),
    )
