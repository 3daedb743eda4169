"""Test that streams produce the same tables regardless of micro-batch boundaries, interruptions and restarts."""

import base64
import json
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.expected import load_expected_sql
from shoplake.sources import snapshot, topic
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.raw import RawTables
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming import backfill, carts, events, messages
from tests.builders import (
    at,
    make_payload,
    get_data_file_mtimes,
    make_event,
    make_message,
    raw_tables,
    make_topic_df,
    to_utc,
    write_snapshot,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.running import parametrize_queries, prefetch_job_results, stopped_at

NUM_SLICES = 3

EVENT_STREAMS = {
    "stream_user_sessions": backfill.USER_SESSIONS,
    "stream_hourly_traffic": backfill.HOURLY_TRAFFIC,
    "stream_trending_products": backfill.PRODUCT_WINDOWS,
    "stream_click_to_purchase": backfill.CONVERSIONS,
    "stream_cart_abandonment": backfill.CART_ALERTS,
}
TOPIC_STREAMS = {
    "stream_sales_transactions": messages.start_live_sales,
    "stream_reject_alerts": messages.start_reject_alerts,
}
READERS = {
    "stream_user_sessions": lambda warehouse: KeyedTable(
        warehouse, events.LIVE_USER_SESSIONS
    ).read(),
    "stream_hourly_traffic": lambda warehouse: warehouse[events.HOURLY_TRAFFIC]
    .read()
    .drop("month"),
    "stream_trending_products": events.trending_products,
    "stream_click_to_purchase": lambda warehouse: warehouse[events.CONVERSIONS]
    .read()
    .drop("batch"),
    "stream_cart_abandonment": carts.standing_alerts,
    "stream_sales_transactions": lambda warehouse: KeyedTable(
        warehouse, messages.LIVE_SALES
    )
    .read()
    .drop("publish_time"),
    "stream_reject_alerts": lambda warehouse: warehouse[messages.REJECT_ALERTS]
    .read()
    .drop("month"),
}


def delete_last_commit(base_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    (commits_dir,) = base_dir.rglob("commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def append_stream_events(
    spark: SparkSession,
    source_dir: Path,
    stream: backfill.EventStream,
    new_events: list[dict],
) -> RawTables:
    """Append events to a stream's raw source tables and return the tables as streaming DataFrames."""
    for event_type in stream.event_types:
        raw_tables(spark, new_events)[event_type].write.parquet(
            f"{source_dir}/raw_{event_type}.parquet", mode="append"
        )
    return snapshot.raw_streams(spark, str(source_dir))


@pytest.fixture(scope="module")
def restarted(request, spark, snapshots, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    snapshot_dir = snapshots["awkward"]

    def backfill_and_restart(name: str) -> pa.Table:
        session = spark.newSession()
        source_dir = f"{root}/{name}/feed"
        warehouse = Warehouse(session, f"{root}/{name}/warehouse")
        if name in EVENT_STREAMS:
            stream = EVENT_STREAMS[name]
            backfill.backfill_from_events(
                stream,
                snapshot.raw_tables(session, snapshot_dir),
                warehouse,
                source_dir,
                NUM_SLICES,
            )
            restart = partial(
                stream.start, snapshot.raw_streams(session, source_dir), warehouse
            )
        else:
            start = partial(TOPIC_STREAMS[name], warehouse=warehouse)
            backfill.backfill_from_messages(
                start,
                snapshot.topic_messages(session, snapshot_dir),
                source_dir,
                NUM_SLICES,
            )
            restart = partial(
                start,
                topic.stream_folder(
                    session, snapshot.table_path(source_dir, snapshot.TOPIC_TABLE)
                ),
            )
        delete_last_commit(root / name)
        restart().awaitTermination()
        return READERS[name](warehouse).toArrow()

    yield from prefetch_job_results(request, backfill_and_restart)


@pytest.mark.parametrize("name", READERS)
def test_output_is_unaffected_by_batch_boundaries_and_replay(
    restarted, snapshots, name
):
    assert_matches_sql(restarted[(name,)].result(), name, snapshots["awkward"])


def test_ingestion_is_idempotent_on_replay_and_writes_nothing_without_new_data(
    spark, snapshots, lake, quarantine, tmp_path
):
    start = partial(messages.start_ingest, lake=lake, quarantine=quarantine)
    source_dir = f"{tmp_path}/feed"
    backfill.backfill_from_messages(
        start,
        snapshot.topic_messages(spark, snapshots["awkward"]),
        source_dir,
        NUM_SLICES,
    )
    stream_df = topic.stream_folder(
        spark, snapshot.table_path(source_dir, snapshot.TOPIC_TABLE)
    )
    delete_last_commit(tmp_path)
    start(stream_df).awaitTermination()

    for name, stored_df in (
        ("raw_tables_scan", lake.raw_tables().events()),
        ("ingest_quarantine", quarantine.records()),
    ):
        expected = run_sql(load_expected_sql(name), snapshots["awkward"])
        assert_same_rows(stored_df.select(*expected.column_names), expected)
    mtimes_before = get_data_file_mtimes(tmp_path)
    start(stream_df).awaitTermination()
    assert get_data_file_mtimes(tmp_path) == mtimes_before


@parametrize_queries("stream_ingest")
def test_stream_ingest_stores_full_payload_of_latest_message_per_event(
    result, data_dir
):
    latest_records = run_sql(
        f"""SELECT event_type, strftime(folder_date, '%Y'), strftime(folder_date, '%m'), strftime(folder_date, '%d'),
                   event_id, message_id, occurred_at
            FROM ({load_expected_sql("last_arrivals")})""",
        data_dir,
    )
    assert_same_rows(result.drop_columns("body"), latest_records)
    encoded_payloads = dict(
        collect_rows(run_sql("SELECT message_id, data FROM topic_messages", data_dir))
    )
    for message_id, body in collect_rows(result.select(["message_id", "body"])):
        assert "\n" not in body and json.loads(body) == json.loads(
            base64.b64decode(encoded_payloads[message_id])
        )


def test_interrupted_backfill_resumes_only_with_same_slice_count(
    spark, warehouse, tmp_path
):
    history = raw_tables(
        spark,
        [make_event("page_view", f"2026-01-01 {hour}:00") for hour in (10, 11, 12, 13)],
    )
    run_backfill = partial(
        backfill.backfill_from_events,
        backfill.USER_SESSIONS,
        history,
        warehouse,
        f"{tmp_path}/feed",
    )
    with stopped_at(StreamingQuery, "awaitTermination", after=True):
        run_backfill(slices=2)
    with pytest.raises(ValueError, match="other slices"):
        run_backfill(slices=4)
    run_backfill(slices=2)
    assert collect_rows(
        READERS["stream_user_sessions"](warehouse).select("total_page_views")
    ) == [(4,)]


def test_events_over_one_day_late_are_routed_to_late_events_table(
    spark, warehouse, tmp_path
):
    arrival_times = {
        "just-in-time": "2026-01-02 10:30",
        "too-late": "2026-01-02 10:30:00.000001",
    }
    views = [
        make_event("page_view", "2026-01-01 10:30", stored_at, event_id=event_id)
        for event_id, stored_at in arrival_times.items()
    ]
    raw = raw_tables(spark, views)
    backfill.backfill_from_events(
        backfill.HOURLY_TRAFFIC, raw, warehouse, f"{tmp_path}/feed", slices=1
    )
    assert collect_rows(
        warehouse[events.HOURLY_TRAFFIC].read().select("page_views")
    ) == [(1,)]
    assert collect_rows(warehouse[events.LATE_EVENTS].read().select("event_id")) == [
        ("too-late",)
    ]


def test_cart_alert_is_active_from_due_time_until_retracted_by_late_purchase(
    spark, warehouse, tmp_path
):
    def process_event(event: dict) -> None:
        carts.start_cart_alerts(
            append_stream_events(spark, tmp_path, backfill.CART_ALERTS, [event]),
            warehouse,
        ).awaitTermination()

    process_event(
        make_event("add_to_cart", "2026-01-01 23:30", user_id="u", product_id="p")
    )
    assert carts.standing_alerts(warehouse, to_utc("2026-01-02 00:29")).isEmpty()
    alert = ("u", "p", at("2026-01-01 23:30"), at("2026-01-02 00:30"))
    assert collect_rows(
        carts.standing_alerts(warehouse, to_utc("2026-01-02 00:30"))
    ) == [alert]
    process_event(
        make_event(
            "purchase",
            "2026-01-02 00:30",
            "2026-01-02 09:00",
            user_id="u",
            product_id="p",
        )
    )
    assert carts.standing_alerts(warehouse).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["stream_click_to_purchase", "stream_trending_products", "stream_cart_abandonment"],
)
def test_on_time_events_are_counted_in_any_file_order_and_old_partitions_are_pruned(
    spark, warehouse, tmp_path, name
):
    stream = EVENT_STREAMS[name]
    ids = {"event_id": "e", "session_id": "s", "user_id": "u", "product_id": "p"}
    first_type, *_, last_type = 2 * stream.event_types

    def process_events(new_events: list[dict]) -> None:
        stream.start(
            append_stream_events(spark, tmp_path, stream, new_events), warehouse
        ).awaitTermination()

    in_order_events = [
        make_event(first_type, timestamp, "2026-01-02", **ids)
        for timestamp in ("2026-01-01 10:00", "2027-01-01")
    ]
    in_order_events += [
        make_event(event_type, "2026-01-09", **ids) for event_type in stream.event_types
    ]
    out_of_order_events = [
        make_event(last_type, timestamp, "2026-01-02 09:30", **ids)
        for timestamp in ("2026-01-01 10:00", "2026-01-01 11:00")
    ]
    process_events(in_order_events)
    process_events(out_of_order_events)
    assert_matches_sql(
        READERS[name](warehouse),
        name,
        write_snapshot(tmp_path / "all", in_order_events + out_of_order_events),
    )

    old_partition_files = list(tmp_path.glob("warehouse/*/date=2026-01-01/*/part-*"))
    assert old_partition_files
    for file in old_partition_files:
        file.write_text("deliberately corrupted for the test")
    process_events(
        [
            make_event(event_type, "2026-01-09 00:30", **ids)
            for event_type in stream.event_types
        ]
    )


def test_backlog_is_ingested_in_batches_of_bounded_size(spark, lake, tmp_path):
    for i in range(3):
        make_topic_df(spark, [make_message(i, make_payload(f"e{i}"))]).write.parquet(
            f"{tmp_path}/topic", mode="append"
        )
    query = messages.start_ingest(
        topic.stream_folder(spark, f"{tmp_path}/topic", batch_bytes=1), lake
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2 and lake.events().count() == 3
