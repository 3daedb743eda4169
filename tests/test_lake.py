"""Test lake and quarantine storage: layout, overwrites, maintenance and crash recovery. All messages are synthetic."""

import json
import math
import os
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from shoplake.ingestion.jobs import ingest, merge_backlog, replay_quarantine
from shoplake.schema import EVENT_TYPES, QUARANTINE_RECORD_SCHEMA
from shoplake.sources.files import Location
from shoplake.sources.lake import Lake
from shoplake.sources.quarantine import Quarantine
from shoplake.sources.table import StoredTable
from tests.builders import (
    at,
    make_payload,
    get_data_file_mtimes,
    make_event,
    make_df,
    read_json_lines,
    make_message,
    raw_tables,
    make_topic_df,
    to_utc,
)
from tests.compare import assert_same_rows, collect_rows
from tests.running import stopped_at

JANUARY_PARTITION = "lake/event_type=purchase/year=2026/month=01"
HISTORY = [
    make_event("purchase", "2026-01-05 10:00", event_id="a", price=1.0),
    make_event("purchase", "2026-01-05 10:00", "2026-01-07", event_id="a", price=2.0),
    make_event("purchase", "2026-01-06 10:00", event_id="a", price=3.0),
    make_event("purchase", "2026-01-06 10:00", event_id="a", price=3.0),
]


def read_lake_prices(lake: Lake) -> list[float]:
    return sorted(
        price for (price,) in collect_rows(lake.raw_tables().purchases.select("price"))
    )


def read_stored_prices(directory) -> list[float]:
    return sorted(record["price"] for record in read_json_lines(directory))


@pytest.fixture
def filled_lake(spark, lake) -> Lake:
    lake.import_history(raw_tables(spark, HISTORY))
    return lake


def test_ingest_idempotently_routes_messages_to_lake_or_quarantine(
    spark, lake, quarantine, tmp_path
):
    valid_payload = make_payload("order-1", "2026-01-09T12:00:00", coupon={"code": "X"})
    missing_timestamp = {"event_type": "page_view"}
    messages_df = make_topic_df(
        spark,
        [
            make_message(1, valid_payload),
            make_message(2, missing_timestamp),
            make_message(2, missing_timestamp),
        ],
    )
    for _ in range(2):
        ingest(messages_df, lake, quarantine)
        (stored_event,) = read_json_lines(tmp_path / "lake")
        assert (
            read_json_lines(tmp_path / JANUARY_PARTITION / "day=09") == [stored_event]
            and valid_payload.items() <= stored_event.items()
        )
        records = read_json_lines(
            tmp_path / "quarantine/failed/year=2026/month=02/day=02"
        )
        assert [(record["error"], record["payload"]) for record in records] == 2 * [
            ("Missing 'timestamp' or 'event_type'", json.dumps(missing_timestamp))
        ]


def test_keeps_latest_arrival_per_event_key_across_loads(spark, lake):
    first_batch = [
        make_message(5, make_payload("a", price=2), "2026-02-02 11:00"),
        make_message(6, make_payload(None, price=8)),
        make_message(7, "torn"),
    ]
    second_batch = [
        make_message(9, make_payload("a", price=1, _stored_at=2**60)),
        make_message(8, make_payload("unknown", price=9)),
    ]
    ingest(make_topic_df(spark, first_batch), lake, load="first")
    ingest(make_topic_df(spark, second_batch), lake, load="second")
    assert read_lake_prices(lake) == [2.0, 9.0]


def test_unknown_event_types_are_stored_under_lake_root_but_excluded_from_raw_tables(
    spark, lake, tmp_path
):
    event_types = [
        "refund",
        "Purchase",
        "../../outside",
        "a=b%2F",
        "購入",
        "x" * 300,
        "upload._COPYING_",
    ]
    ingest(
        make_topic_df(
            spark,
            [
                make_message(n, make_payload("e", event_type=event_type))
                for n, event_type in enumerate(event_types)
            ],
        ),
        lake,
    )
    assert_same_rows(
        lake.events().select("folder_type"),
        [(event_type,) for event_type in event_types],
    )
    assert lake.raw_tables().events().isEmpty()
    assert [path.name for path in tmp_path.iterdir()] == ["lake"]


def test_file_per_event_layout_supports_reads_appends_and_compaction(
    spark, lake, tmp_path
):
    partition_dir = tmp_path / JANUARY_PARTITION / "day=19"
    partition_dir.mkdir(parents=True)
    for event_id, price in (("a", 1), ("b", 2)):
        (partition_dir / f"{event_id}.json").write_text(
            json.dumps(make_payload(event_id, price=price))
        )
    ingest(make_topic_df(spark, [make_message(1, make_payload("a", price=5))]), lake)
    assert read_lake_prices(lake) == [2.0, 5.0]
    lake.compact()
    assert read_stored_prices(partition_dir) == [2, 5] and not list(
        partition_dir.glob("?.json")
    )


def test_initializing_twice_leaves_one_placeholder_per_table(lake):
    for _ in range(2):
        lake.initialize()
    stored_df = (
        lake.raw_tables(every_copy=True)
        .events()
        .select("event_type", "user_id", "timestamp", "year")
    )
    assert_same_rows(
        stored_df,
        [
            (event_type, "system_init", at("2000-01-01"), 2000)
            for event_type in EVENT_TYPES
        ],
    )


def test_compacting_one_day_leaves_other_partitions_unchanged(filled_lake, tmp_path):
    other_partition_mtimes = get_data_file_mtimes(
        tmp_path / JANUARY_PARTITION / "day=06"
    )
    for _ in range(2):
        filled_lake.compact([date(2026, 1, 5)])
        assert read_stored_prices(tmp_path / JANUARY_PARTITION / "day=05") == [2.0]
    assert len(get_data_file_mtimes(tmp_path / JANUARY_PARTITION / "day=05")) == 1
    assert (
        get_data_file_mtimes(tmp_path / JANUARY_PARTITION / "day=06")
        == other_partition_mtimes
    )


def test_compaction_crash_during_partition_swap_loses_no_data(filled_lake, tmp_path):
    with stopped_at(StoredTable, "_publish"):
        filled_lake.compact()
    # Simulate the worst-case crash: the old partition is deleted but its replacement is not yet published.
    shutil.rmtree(tmp_path / JANUARY_PARTITION / "day=05")
    assert read_lake_prices(filled_lake) == [2.0, 3.0]
    filled_lake.compact()
    assert read_stored_prices(tmp_path / "lake") == [2.0, 3.0]


def test_backlog_merge_upserts_events_idempotently_after_crash(
    spark, filled_lake, tmp_path
):
    other_partition_mtimes = get_data_file_mtimes(
        tmp_path / JANUARY_PARTITION / "day=06"
    )
    backlog_df = make_topic_df(
        spark,
        [
            make_message(n, make_payload(event_id, "2026-01-05", price=n))
            for n, event_id in ((7, "a"), (8, "b"))
        ],
    )
    with stopped_at(StoredTable, "_publish"):
        merge_backlog(backlog_df, filled_lake)
    for _ in range(2):
        merge_backlog(backlog_df, filled_lake)
        assert read_stored_prices(tmp_path / JANUARY_PARTITION / "day=05") == [7, 8]
    assert (
        get_data_file_mtimes(tmp_path / JANUARY_PARTITION / "day=06")
        == other_partition_mtimes
    )


def test_ingest_can_be_retried_after_crash_between_quarantine_and_lake_writes(
    spark, lake, quarantine, tmp_path
):
    messages_df = make_topic_df(
        spark, [make_message(1, make_payload("a", price=1)), make_message(2, "torn")]
    )
    with stopped_at(Lake, "add"):
        ingest(messages_df, lake, quarantine)
    ingest(messages_df, lake, quarantine)
    assert (
        len(read_json_lines(tmp_path / "lake"))
        == len(read_json_lines(tmp_path / "quarantine"))
        == 1
    )


def test_expiry_drops_records_at_or_before_retention_cutoff(
    spark, quarantine, tmp_path
):
    timestamps = [
        "2026-01-10",
        "2026-01-19 06:00",
        "2026-01-19 06:00:00.000001",
        "2026-01-25",
        "2026-03-01",
    ]
    records = [
        (record_id, at(timestamp), "error", "payload")
        for record_id, timestamp in enumerate(timestamps)
    ]
    quarantine.add(make_df(spark, records, QUARANTINE_RECORD_SCHEMA), load="old")
    retained_partition = tmp_path / "quarantine/failed/year=2026/month=01/day=25"
    original_mtimes = get_data_file_mtimes(retained_partition)
    quarantine.expire(to_utc("2026-02-02 06:00"), timedelta(days=14))
    assert sorted(
        record["record_id"] for record in read_json_lines(tmp_path / "quarantine")
    ) == [2, 3, 4]
    assert get_data_file_mtimes(retained_partition) == original_mtimes

    mtimes_after_expiry = get_data_file_mtimes(tmp_path / "quarantine")
    quarantine.expire(to_utc("2026-02-02 06:00"), timedelta(days=14))
    assert get_data_file_mtimes(tmp_path / "quarantine") == mtimes_after_expiry


def test_replay_restores_recoverable_records_after_crash(
    spark, lake, quarantine, tmp_path
):
    payloads = [
        json.dumps(make_payload("sound")),
        '{"event_id": "timeless", "event_type": "purchase"}',
        "torn",
    ]
    records = [
        (record_id, at("2026-01-20 08:00"), "error", payload)
        for record_id, payload in enumerate(payloads)
    ]
    quarantine.add(make_df(spark, records, QUARANTINE_RECORD_SCHEMA), load="old")
    with stopped_at(Quarantine, "drop"):
        replay_quarantine(quarantine, lake)
    outcomes_df = replay_quarantine(quarantine, lake).select("record_id", "outcome")
    assert_same_rows(outcomes_df, [(0, "recovered"), (1, "repaired"), (2, "still_bad")])
    assert_same_rows(
        lake.copies().select("event_id", "timestamp"),
        [("sound", at("2026-01-19 12:00")), ("timeless", at("2026-01-20 08:00"))],
    )
    assert [
        record["payload"] for record in read_json_lines(tmp_path / "quarantine")
    ] == ["torn"]

    mtimes_after_replay = get_data_file_mtimes(tmp_path)
    replay_quarantine(quarantine, lake)
    assert get_data_file_mtimes(tmp_path) == mtimes_after_replay


@pytest.mark.parametrize("load", ["", "..", "a/b"])
def test_load_name_validation_prevents_path_traversal(spark, lake, load):
    with pytest.raises(ValueError):
        ingest(
            make_topic_df(spark, [make_message(1, make_payload("a"))]), lake, load=load
        )


def test_all_readers_agree_on_unquoted_ids_before_and_after_compaction(spark, lake):
    ids = [
        "1.10",
        "1.1",
        "1e3",
        "20260119.1234567890123",
        "20260119.1234567890124",
        '{"a": [1, 2]}',
    ]
    payloads = [
        json.dumps(make_payload("ID", user_id="ID", price="12.5")).replace(
            '"ID"', value
        )
        for value in ids
    ]
    ingest(
        make_topic_df(
            spark,
            [
                make_message(message_id, payload)
                for message_id, payload in enumerate(payloads)
            ],
        ),
        lake,
    )
    expected = [
        (value, value, None)
        for value in ("1.1", "1000.0", "2.0260119123456787E7", '{"a":[1,2]}')
    ]
    for _ in range(2):
        for events_df in (lake.events(), lake.raw_tables().purchases):
            assert_same_rows(events_df.select("event_id", "user_id", "price"), expected)
        lake.compact()


def test_string_price_is_parsed_as_double_only_in_imported_history(
    spark, lake, quarantine
):
    record = (
        1,
        at("2026-01-20"),
        "error",
        json.dumps(make_payload("replayed", price="NaN", _imported=True)),
    )
    quarantine.add(make_df(spark, [record], QUARANTINE_RECORD_SCHEMA), load="old")
    replay_quarantine(quarantine, lake)
    lake.import_history(
        raw_tables(
            spark,
            [make_event("purchase", "2026-01-19", event_id="imported", price=math.nan)],
        )
    )
    for events_df in (lake.events(), lake.raw_tables().purchases):
        assert_same_rows(
            events_df.select("event_id", "price"),
            [("replayed", None), ("imported", math.nan)],
        )


def test_new_input_is_appended_without_deduplicating_quarantined_records(
    spark, lake, quarantine, tmp_path
):
    ingest(
        make_topic_df(
            spark, [make_message(1, make_payload("a")), make_message(2, "torn")]
        ),
        lake,
        quarantine,
    )
    original_mtimes = get_data_file_mtimes(tmp_path)
    ingest(
        make_topic_df(
            spark, [make_message(3, make_payload("b")), make_message(2, "torn")]
        ),
        lake,
        quarantine,
    )
    assert original_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    assert (
        len(read_json_lines(tmp_path / "lake"))
        == len(read_json_lines(tmp_path / "quarantine"))
        == 2
    )


@pytest.mark.parametrize("named_folders", [1, 10])
def test_compaction_rewrites_only_partitions_with_duplicates(
    spark, filled_lake, tmp_path, monkeypatch, named_folders
):
    monkeypatch.setattr("shoplake.sources.table.MAX_NAMED_FOLDERS", named_folders)
    filled_lake.import_history(
        raw_tables(
            spark, [make_event("purchase", "2026-01-07", event_id="a", price=4.0)]
        )
    )
    clean_partition_mtimes = get_data_file_mtimes(
        tmp_path / JANUARY_PARTITION / "day=07"
    )
    filled_lake.compact()
    assert read_stored_prices(tmp_path / "lake") == [2.0, 3.0, 4.0]
    assert (
        get_data_file_mtimes(tmp_path / JANUARY_PARTITION / "day=07")
        == clean_partition_mtimes
    )


def test_compaction_detects_late_data_without_scanning_other_partitions(
    spark, filled_lake, tmp_path
):
    filled_lake.compact()
    # Corrupt the file but preserve its size and mtime, so any read would fail checksum validation.
    (data_file,) = (tmp_path / JANUARY_PARTITION / "day=06").glob("part-*")
    original_stat = data_file.stat()
    data_file.write_bytes(b"?" * original_stat.st_size)
    os.utime(data_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    ingest(
        make_topic_df(
            spark, [make_message(1, make_payload("a", "2026-01-05", price=9))]
        ),
        filled_lake,
    )
    filled_lake.compact()
    assert read_stored_prices(tmp_path / JANUARY_PARTITION / "day=05") == [9]


@pytest.mark.parametrize("own", [True, False])
def test_expiry_drops_partitions_without_scanning_and_removes_only_owned_directories(
    spark, tmp_path, own
):
    root = Location(spark, str(tmp_path))
    quarantine_dir = Path((root.unused_subfolder() if own else root / "given").path)
    quarantine = Quarantine(spark, str(quarantine_dir))
    records = [
        (1, at("2025-12-30"), "error", "old"),
        (2, at("2026-01-25"), "error", "young"),
    ]
    quarantine.add(make_df(spark, records, QUARANTINE_RECORD_SCHEMA), load="old")
    (expired_file,) = quarantine_dir.glob("failed/year=2025/*/*/part-*")
    expired_file.write_text("deliberately corrupted for the test")
    quarantine.expire(to_utc("2026-02-02"))
    assert [record["payload"] for record in read_json_lines(quarantine_dir)] == [
        "young"
    ]
    assert (quarantine_dir / "failed/year=2025").exists() != own
    with pytest.raises(PermissionError):
        root.remove()
