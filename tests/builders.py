"""Builders for small test events, messages and snapshots. All values are synthetic."""

import base64
import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoplake.schema import (
    AD_SPEND_SCHEMA,
    CATALOG_SCHEMA,
    EVENT_TYPES,
    MESSAGE_SCHEMA,
    QUARANTINE_RECORD_SCHEMA,
    RAW_SCHEMA,
    REFUND_SCHEMA,
)
from shoplake.sources.raw import RawTables

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


def at(timestamp: str | datetime) -> datetime:
    """Parse an ISO string as a naive UTC datetime; return a datetime unchanged."""
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_event(
    kind: str,
    event_time: str | datetime,
    ingest_time: str | datetime | None = None,
    **fields,
) -> dict:
    """Build a row for the raw table ``kind``, by default ingested without delay and partitioned by its UTC date."""
    event_time = at(event_time)
    partition_values = {
        "year": event_time.year,
        "month": event_time.month,
        "day": event_time.day,
    }
    timestamps = {"timestamp": event_time, "stored_at": at(ingest_time or event_time)}
    return {
        "kind": kind,
        "event_type": kind,
        **timestamps,
        **partition_values,
        **fields,
    }


def make_message(
    message_id: int,
    content: dict | str | bytes,
    publish_time: str | datetime = "2026-02-02 10:00",
) -> dict:
    """Build a topic message with a base64-encoded payload from a dict, a string or bytes."""
    payload = json.dumps(content) if isinstance(content, dict) else content
    data = base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()
    return {"message_id": message_id, "publish_time": at(publish_time), "data": data}


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def raw_tables(spark: SparkSession, events: list[dict]) -> RawTables:
    return RawTables(
        lambda kind: make_df(
            spark, [row for row in events if row["kind"] == kind], RAW_SCHEMA
        )
    )


def make_topic_df(spark: SparkSession, messages: list[dict]) -> DataFrame:
    return make_df(spark, messages, MESSAGE_SCHEMA)


def write_snapshot(
    output_dir: Path,
    events=(),
    messages=(),
    records=(),
    catalog=(),
    spend=(),
    refunds=(),
) -> str:
    tables = {
        **{
            f"raw_{kind}": ([row for row in events if row["kind"] == kind], RAW_SCHEMA)
            for kind in EVENT_TYPES
        },
        "topic_messages": (messages, MESSAGE_SCHEMA),
        "quarantine_records": (records, QUARANTINE_RECORD_SCHEMA),
        "product_catalog": (catalog, CATALOG_SCHEMA),
        "ad_spend": (spend, AD_SPEND_SCHEMA),
        "raw_refund": (refunds, REFUND_SCHEMA),
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_payload(
    event_id: str,
    timestamp: str = "2026-01-19T12:00:00",
    event_type: str = "purchase",
    **fields,
) -> dict:
    """Build the payload of a valid message."""
    return {
        "event_id": event_id,
        "event_type": event_type,
        "timestamp": timestamp,
        **fields,
    }


def to_utc(timestamp: str) -> datetime:
    return at(timestamp).replace(tzinfo=UTC)


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Map the data files under a directory to their modification times, to detect which ones a job wrote."""
    files = (
        path
        for path in directory.rglob("part-*")
        if "/_" not in f"/{path.relative_to(directory)}"
    )
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def read_json_lines(directory: Path) -> list[dict]:
    """Read the data files under a directory as plain JSON Lines, independently of Spark."""
    lines = (
        line
        for name in get_data_file_mtimes(directory)
        for line in (directory / name).read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines if line]
