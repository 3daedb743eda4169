"""Batch jobs that ingest messages into the lake. Each is safe to retry after a failure at any point."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from shoplake.functions.jsontext import (
    append_json_fields,
    to_json_object,
    with_object_fields,
)
from shoplake.ingestion.validation import (
    ACCEPTED,
    get_accepted_events,
    has_verdict,
    decode_and_validate,
    validate_json_text,
    get_rejected_records,
)
from shoplake.sources.lake import Lake
from shoplake.sources.quarantine import RETENTION, Quarantine
from shoplake.sources.scratch import cached, materialize

# When messages are merged into history, these columns break ties between duplicates stored at the same time.
BACKLOG_TIEBREAKERS = ("timestamp", "price")


def derive_load_id(messages: DataFrame) -> str:
    """Derive a load ID from the message IDs and payloads. It is stable across retries and differs between inputs."""
    checksum = F.sum(xxhash64("message_id", "data").cast("decimal(20)"))
    return "input-{}-{}".format(*messages.agg(count("*"), checksum).first())


@contextmanager
def _validate_and_quarantine(
    messages: DataFrame, quarantine: Quarantine | None, load: str
) -> Iterator[DataFrame]:
    """Validate the messages once, quarantine the rejected records, and yield the accepted events."""
    with cached(decode_and_validate(messages)) as validated_messages:
        if quarantine is not None:
            quarantine.add(get_rejected_records(validated_messages), load)
        yield get_accepted_events(validated_messages)


def ingest(
    messages: DataFrame,
    lake: Lake,
    quarantine: Quarantine | None = None,
    load: str | None = None,
) -> None:
    """Append valid messages to the lake. Invalid ones are quarantined, or dropped if no quarantine is given.

    ``load`` is the idempotency key, derived from the input's content by default. A new load is appended
    without checking existing data for duplicates. Rerunning with the same key adds nothing.
    """
    load = derive_load_id(messages) if load is None else load
    with _validate_and_quarantine(messages, quarantine, load) as events:
        lake.add(events, load)


def merge_backlog(
    messages: DataFrame,
    lake: Lake,
    quarantine: Quarantine | None = None,
    load: str | None = None,
) -> None:
    """Like :func:`ingest`, but upsert by rewriting the affected partitions, removing superseded versions immediately."""
    with _validate_and_quarantine(
        messages, quarantine, derive_load_id(messages) if load is None else load
    ) as events:
        lake.upsert(events)


def run_nightly_maintenance(
    messages: DataFrame,
    lake: Lake,
    quarantine: Quarantine,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> None:
    """Ingest messages, compact changed lake partitions, and expire old quarantined records.

    This leaves the files deduplicated, so any plain JSON reader sees each event once.
    """
    ingest(messages, lake, quarantine)
    lake.compact(ties=BACKLOG_TIEBREAKERS)
    quarantine.expire(as_of, retention)


def revalidate_records(records: DataFrame) -> DataFrame:
    """Revalidate quarantined payloads and add an ``outcome`` column: recovered, repaired or still_bad.

    A JSON object with a missing, null or empty timestamp is repaired using ``failed_at``, the best
    available approximation of its event time.
    """
    payload = col("payload")
    fields = col("_payload")
    is_missing_timestamp = col("_is_timeless")
    repaired_payload = append_json_fields(
        payload, to_json_object(col("failed_at").alias("timestamp"))
    )
    prepared_records = (
        with_object_fields(records, "_payload", payload, ["timestamp"])
        .withColumn(
            "_is_timeless",
            fields.isNotNull() & (coalesce(fields["timestamp"], lit("")) == ""),
        )
        .withColumn(
            "text", when(is_missing_timestamp, repaired_payload).otherwise(payload)
        )
    )
    outcome = (
        when(~has_verdict(ACCEPTED), "still_bad")
        .when(is_missing_timestamp, "repaired")
        .otherwise("recovered")
    )
    return (
        validate_json_text(prepared_records)
        .withColumn("outcome", outcome)
        .drop("_payload", "_is_timeless")
    )


def replay_quarantine(quarantine: Quarantine, lake: Lake) -> DataFrame:
    """Move recoverable events from the quarantine to the lake and return every record's outcome.

    The lake is written first. If the job fails before the quarantine is rewritten, the next replay
    just upserts the same events under the same keys.
    """
    outcomes = materialize(
        revalidate_records(quarantine.records_for_update()), "replay-outcomes"
    )
    lake.upsert(
        outcomes.where(has_verdict(ACCEPTED)).withColumnRenamed(
            "failed_at", "stored_at"
        )
    )
    quarantine.drop(outcomes, has_verdict(ACCEPTED))
    return outcomes
