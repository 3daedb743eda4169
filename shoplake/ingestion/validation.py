"""Message validation rules shared by batch ingestion, streaming and replay.

Validation is a narrow projection of built-in expressions: it needs no shuffle or Python UDF and never raises on bad input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from shoplake.functions.columns import with_pushdown_barrier
from shoplake.functions.jsontext import (
    is_empty_field,
    with_decoded_text,
    with_object_fields,
)
from shoplake.functions.times import parse_iso
from shoplake.schema import RAW_COLUMNS, UNKNOWN_EVENT_ID
from shoplake.sources.bodies import parse_bodies
from shoplake.sources.folders import date_parts
from shoplake.sources.raw import MixedRawTables, RawTables

ACCEPTED = "accepted"
UNDECODABLE = "undecodable"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

# Quarantine error message for each rejection reason, and the fallback payload for undecodable messages.
ERROR_MESSAGES = {
    UNDECODABLE: "Data is not base64 of UTF-8 text",
    NOT_OBJECT: "Text is not exactly one JSON object",
    MISSING_FIELD: "Missing 'timestamp' or 'event_type'",
    BAD_TIMESTAMP: "Field 'timestamp' is not an ISO 8601 date or time",
}
UNKNOWN_PAYLOAD = "Unknown payload"

REJECTION_REASONS = tuple(ERROR_MESSAGES)
ADDRESS_COLUMNS = ("event_type", "event_id", "folder_date", "occurred_at")


def has_verdict(verdict: str) -> Column:
    """Return a predicate matching validated rows with the given verdict."""
    return col("verdict") == verdict


def validate_json_text(df: DataFrame) -> DataFrame:
    """Validate the JSON in column ``text``, where null means the data could not be decoded.

    Adds ``verdict`` and, on accepted rows only, ``event_type``, ``event_id``, ``occurred_at`` and
    ``folder_date``. The last is the date as written by the client, which may differ from the UTC date.
    Only the event type and timestamp are validated; all other fields are stored as is.
    """
    text = col("text")
    fields = col("_fields")
    event_time = col("_moment")
    event_id = fields["event_id"]
    event_type = fields["event_type"]
    timestamp = fields["timestamp"]
    is_missing_field = is_empty_field(text, "timestamp", timestamp) | is_empty_field(
        text, "event_type", event_type
    )
    verdict = (
        when(text.isNull(), UNDECODABLE)
        .when(fields.isNull(), NOT_OBJECT)
        .when(is_missing_field, MISSING_FIELD)
        .when(event_time.isNull(), BAD_TIMESTAMP)
        .otherwise(ACCEPTED)
    )
    address_columns = {
        "event_type": event_type,
        "event_id": coalesce(event_id, lit(UNKNOWN_EVENT_ID)),
        "folder_date": substring(timestamp, 1, len("YYYY-MM-DD")).try_cast("date"),
        "occurred_at": event_time,
    }
    return (
        with_object_fields(df, "_fields", text, ("event_id", "event_type", "timestamp"))
        .withColumn("_moment", parse_iso(timestamp))
        .select("*", with_pushdown_barrier(verdict=verdict, **address_columns))
        .withColumns(
            {name: when(has_verdict(ACCEPTED), col(name)) for name in address_columns}
        )
        .drop("_fields", "_moment")
    )


def decode_and_validate(messages: DataFrame) -> DataFrame:
    """Decode each message's ``data`` into ``text`` and validate it; see :func:`validate_json_text`."""
    return validate_json_text(
        with_decoded_text(messages, "text", col("data")).select(
            "message_id", "publish_time", "text"
        )
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return the accepted messages, ready to write to the lake."""
    return validated.where(has_verdict(ACCEPTED)).withColumnRenamed(
        "publish_time", "stored_at"
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected messages as quarantine records.

    ``failed_at`` is the publish time rather than the processing time, so reruns write to the same partitions.
    """
    return validated.where(~has_verdict(ACCEPTED)).select(
        "message_id",
        col("publish_time").alias("failed_at"),
        col("verdict").alias("reason"),
        coalesce(
            *(
                when(has_verdict(verdict), error)
                for verdict, error in ERROR_MESSAGES.items()
            )
        ).alias("error"),
        coalesce("text", lit(UNKNOWN_PAYLOAD)).alias("payload"),
    )


def to_raw_tables(messages: DataFrame) -> RawTables:
    """Parse accepted messages into raw tables with an extra ``message_id``, for low-latency jobs that bypass the lake."""
    events = get_accepted_events(decode_and_validate(messages))
    passthrough_columns = (
        col("event_type").alias("judged_type"),
        "folder_date",
        "stored_at",
        "message_id",
    )
    parsed = parse_bodies(events, "text", *passthrough_columns).withColumns(
        date_parts("folder_date")
    )
    # Reuse the event type from validation so that filters on it, and only those, are pushed down below the full parse.
    other_columns = with_pushdown_barrier(
        **{name: col(name) for name in RAW_COLUMNS if name != "event_type"}
    )
    raw_events = parsed.select(
        col("judged_type").alias("event_type"), "message_id", other_columns
    )
    return MixedRawTables(raw_events.select(*RAW_COLUMNS, "message_id"))
