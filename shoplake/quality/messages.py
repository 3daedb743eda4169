"""Monitoring for incoming topic messages and quarantined records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    reverse,
    sha2,
    size,
    struct,
    substring_index,
    unhex,
    when,
)

from shoplake.functions.columns import with_pushdown_barrier
from shoplake.functions.jsontext import (
    json_type,
    blank_string_values,
    parse_top_level_fields,
)
from shoplake.functions.times import utc_date
from shoplake.ingestion.validation import (
    ACCEPTED,
    MISSING_FIELD,
    has_verdict,
    decode_and_validate,
)
from shoplake.schema import EVENT_COLUMNS, EVENT_FIELDS, EVENT_TYPES

EXPECTED_REJECT_PERCENT = 1


def summarize_routing(messages: DataFrame) -> DataFrame:
    """Count messages by event type and route: a raw ``table``, ``unrouted`` (unknown type) or ``quarantine``."""
    has_raw_table = col("event_type").isin(*EVENT_TYPES)
    route = (
        when(~has_verdict(ACCEPTED), "quarantine")
        .when(has_raw_table, "table")
        .otherwise("unrouted")
    )
    return (
        decode_and_validate(messages)
        .groupBy(route.alias("route"), "event_type")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("message_id").alias("messages"),
            count_distinct("folder_date", "event_id").alias("stored_events"),
        )
    )


def reject_rate(
    messages: DataFrame, expected_percent: float = EXPECTED_REJECT_PERCENT
) -> DataFrame:
    """Compute the daily rate of rejected deliveries and flag days above ``expected_percent``."""
    rejected = col("rejected")
    deliveries = col("deliveries")
    return (
        decode_and_validate(messages)
        .groupBy(utc_date("publish_time").alias("publish_date"))
        .agg(
            count("*").alias("deliveries"),
            count_if(~has_verdict(ACCEPTED)).alias("rejected"),
            count_if(has_verdict(MISSING_FIELD)).alias("missing_field"),
        )
        .withColumn("reject_rate", rejected / deliveries)
        .withColumn("above_expected", rejected * 100 > deliveries * expected_percent)
    )


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["key"]

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return index + array_position(reverse(names), field["key"]) == size(names)

    return when(size(array_distinct(names)) == size(names), fields).otherwise(
        F.filter(fields, is_last_occurrence)
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Compare every field name and JSON type in accepted messages with the fixed event schema.

    Raw tables silently ignore an ``unknown_field`` and coerce or null out a ``wrong_type`` value. Most messages
    differ only in their string values, so they are pre-aggregated with those blanked before fields are exploded.
    """
    field_name = col("field_name")
    actual_type = col("json_type")
    numeric_fields = [
        field for field, data_type in EVENT_FIELDS.items() if data_type == "double"
    ]
    expected_type = when(field_name.isin(numeric_fields), "number").otherwise("string")
    status = (
        when(~field_name.isin(*EVENT_COLUMNS), "unknown_field")
        .when((actual_type == expected_type) | (actual_type == "null"), "ok")
        .otherwise("wrong_type")
    )
    message_shapes = (
        decode_and_validate(messages)
        .where(has_verdict(ACCEPTED))
        .groupBy(blank_string_values(col("text")).alias("skeleton"))
        .agg(
            count("*").alias("count"),
            F.min("publish_time").alias("first"),
            F.max("publish_time").alias("last"),
        )
    )
    return (
        message_shapes.select(
            "count",
            "first",
            "last",
            with_pushdown_barrier(fields=parse_top_level_fields(col("skeleton"))),
        )
        .select("count", "first", "last", inline(_deduplicate_fields(col("fields"))))
        .withColumns({"field_name": col("key"), "json_type": json_type(col("value"))})
        .groupBy("field_name", "json_type", status.alias("status"))
        .agg(
            F.sum("count").alias("deliveries"),
            F.min("first").alias("first_published"),
            F.max("last").alias("last_published"),
        )
    )


def summarize_quarantine(records: DataFrame) -> DataFrame:
    """Summarize quarantined records by day and error kind (the text before the first colon).

    The earliest record in each group is reported as an example. Payloads are compared by SHA-256 hash,
    so only 32 bytes per payload are shuffled.
    """
    return records.groupBy(
        utc_date("failed_at").alias("failed_date"),
        substring_index("error", ":", 1).alias("error_kind"),
    ).agg(
        count("*").alias("records"),
        count_distinct(unhex(sha2("payload", 256))).alias("distinct_payloads"),
        F.max(length("payload")).alias("longest_payload"),
        F.min(struct("failed_at", "record_id"))["record_id"].alias("example_record_id"),
    )
