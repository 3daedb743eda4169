"""Test how many times jobs scan the lake and that edge-case rows are handled consistently. All data is synthetic."""

import pytest

from shoplake.ingestion.jobs import ingest
from shoplake.models.marts import SALES_TRANSACTIONS
from shoplake.models.reports import PEAK_TRAFFIC_HOURS
from shoplake.plans import revisions
from shoplake.plans.daily import load_marts, write_report
from shoplake.plans.incremental import collect_event_days
from tests.builders import (
    make_payload,
    make_event,
    make_df,
    make_message,
    raw_tables,
    make_topic_df,
)
from tests.compare import assert_same_rows, collect_rows
from tests.running import count_rows_read

NUM_EVENTS = 4000
BUSY_DAY_EVENTS = [
    make_event("page_view", "2026-01-05 10:00", event_id=str(i), user_id="stays")
    for i in range(NUM_EVENTS)
]
EDGE_CASE_EVENTS = [
    *2 * [make_event("page_view", "2026-01-05 11:00", event_id="twice", user_id="")],
    make_event("page_view", "2026-01-05 11:00", price=1.0),
    make_event(
        "page_view", "2026-01-05 11:00", "2026-01-06", event_id="unknown", price=2.0
    ),
    make_event("purchase", "2026-01-05 12:00", event_id="twice"),
    make_event("purchase", "2026-01-05 23:00", event_id="moves"),
    make_event("purchase", "2026-01-06 01:00", event_id="moves", day=5),
    *2 * [make_event("ad_click", "2026-01-05 09:00")],
]


def test_materializing_raw_tables_scans_lake_twice(spark, lake):
    lake.import_history(raw_tables(spark, BUSY_DAY_EVENTS + EDGE_CASE_EVENTS))
    assert (
        NUM_EVENTS
        < count_rows_read(spark, lake.raw_tables().materialized)
        < 2.1 * NUM_EVENTS
    )


@pytest.mark.parametrize(
    "events",
    [EDGE_CASE_EVENTS, EDGE_CASE_EVENTS[:2], []],
    ids=["odd", "only copies", "none"],
)
def test_materialized_raw_tables_deduplicate_before_filtering_by_day(
    spark, lake, events
):
    lake.import_history(raw_tables(spark, events))
    raw = lake.raw_tables()
    first_day = collect_event_days(raw_tables(spark, BUSY_DAY_EVENTS[:1]))["page_view"]
    assert_same_rows(raw.materialized().events(), raw.events())
    first_day_df = raw.events().where("event_id IS DISTINCT FROM 'moves'")
    assert_same_rows(raw.on_days(first_day).materialized().events(), first_day_df)


def test_collect_event_days_ignores_null_timestamps(spark):
    assert not collect_event_days(
        raw_tables(spark, [{**BUSY_DAY_EVENTS[0], "timestamp": None}])
    )


def test_peak_hours_report_reads_only_changed_partitions_after_full_build(
    spark, lake, warehouse
):
    lake.import_history(raw_tables(spark, BUSY_DAY_EVENTS + EDGE_CASE_EVENTS))
    for _ in range(2):
        write_report(PEAK_TRAFFIC_HOURS, lake.raw_tables().materialized(), warehouse)
    ingest(
        make_topic_df(
            spark,
            [make_message(1, make_payload("new", "2026-01-19T10:30", "page_view"))],
        ),
        lake,
    )
    assert (
        count_rows_read(
            spark,
            lambda: write_report(PEAK_TRAFFIC_HOURS, lake.raw_tables(), warehouse),
        )
        < NUM_EVENTS
    )
    peak_hours_df = (
        warehouse[PEAK_TRAFFIC_HOURS].read().select("hour_of_day", "total_events")
    )
    assert_same_rows(peak_hours_df, [(10, NUM_EVENTS + 1), (11, 2)])


def test_catch_up_scans_messages_once_for_load_id_and_once_for_validation(
    spark, lake, warehouse, tmp_path
):
    make_topic_df(
        spark, [make_message(i, "torn") for i in range(NUM_EVENTS)]
    ).write.parquet(f"{tmp_path}/topic")
    messages_df = spark.read.parquet(f"{tmp_path}/topic")
    assert (
        NUM_EVENTS
        < count_rows_read(
            spark, lambda: revisions.catch_up(messages_df, lake, None, warehouse)
        )
        < 2.1 * NUM_EVENTS
    )


def test_erasure_scans_unaffected_partitions_only_to_search_and_verify(
    spark, lake, quarantine, warehouse
):
    clicks = [{**row, "kind": "ad_click"} for row in BUSY_DAY_EVENTS]
    lake.import_history(
        raw_tables(
            spark, [*clicks, make_event("ad_click", "2026-01-19", user_id="leaves")]
        )
    )
    users_df = make_df(spark, [("leaves",)], "user_id string")
    assert (
        2 * NUM_EVENTS
        < count_rows_read(
            spark, lambda: revisions.erase(users_df, lake, quarantine, warehouse)
        )
        < 2.1 * NUM_EVENTS
    )
    assert lake.copies().count() == NUM_EVENTS


def test_erasure_rescans_affected_partition_once_to_rewrite_it(spark, lake):
    lake.import_history(
        raw_tables(
            spark, [*BUSY_DAY_EVENTS, {**BUSY_DAY_EVENTS[0], "user_id": "leaves"}]
        )
    )
    users_df = make_df(spark, [("leaves",)], "user_id string")
    # Two scans of the JSON, plus two of the staged rows: one to list their partitions and one to publish them.
    assert count_rows_read(spark, lambda: lake.erase(users_df)) < 4.1 * NUM_EVENTS
    assert lake.copies().count() == NUM_EVENTS


def test_erasure_handles_unusual_partitions_keeps_null_users_and_exposes_older_version(
    spark, lake, quarantine, warehouse
):
    events = [
        make_event("purchase", "2026-01-05 23:00", event_id="shared", user_id="stays"),
        *2
        * [
            make_event(
                "purchase",
                "2026-01-06 01:00",
                event_id="shared",
                user_id="leaves",
                day=5,
            )
        ],
        make_event("purchase", "2026-01-06 02:00", day=5),
        make_event("purchase", "2026-01-06 03:00", event_id="blank", user_id="", day=5),
    ]
    lake.import_history(raw_tables(spark, events))
    unknown_type_payloads = [
        make_payload("other", event_type=event_type, user_id="leaves")
        for event_type in ("refund", "a=b %2F+", "購入")
    ]
    ingest(
        make_topic_df(
            spark,
            [
                make_message(i, payload)
                for i, payload in enumerate(unknown_type_payloads)
            ],
        ),
        lake,
    )
    load_marts(lake.raw_tables(), warehouse)
    revisions.erase(
        make_df(spark, 2 * [("leaves",), (None,)], "user_id string"),
        lake,
        quarantine,
        warehouse,
    )
    expected = [("shared", "stays"), (None, None), ("blank", "")]
    assert_same_rows(lake.copies().select("event_id", "user_id"), expected)
    assert_same_rows(
        warehouse[SALES_TRANSACTIONS].read().select("transaction_id", "user_id"),
        expected,
    )


def test_compaction_scans_partition_once_each_to_search_stage_and_publish(spark, lake):
    lake.import_history(raw_tables(spark, BUSY_DAY_EVENTS + EDGE_CASE_EVENTS))
    assert 2 * NUM_EVENTS < count_rows_read(spark, lake.compact) < 3.1 * NUM_EVENTS


@pytest.mark.parametrize(
    "events",
    [EDGE_CASE_EVENTS, EDGE_CASE_EVENTS[:2], []],
    ids=["odd", "only copies", "none"],
)
def test_compaction_keeps_only_latest_event_versions(spark, lake, events):
    lake.import_history(raw_tables(spark, events))
    latest_rows = collect_rows(lake.events())
    lake.compact()
    assert_same_rows(lake.copies(), latest_rows)
