"""Test that rewrites and reads shuffle only rows with duplicate keys. All events and messages are synthetic."""

from dataclasses import replace
from datetime import date
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shoplake.ingestion.jobs import ingest, run_nightly_maintenance, merge_backlog
from shoplake.models.cleaning import CLEAN_EVENTS, clean_raw_events
from shoplake.operators.ranking import greatest_per_key
from shoplake.operators.repeats import merge_duplicates
from shoplake.plans.hourly import hourly_page_views
from shoplake.plans.incremental import collect_event_days
from shoplake.schema import CATALOG_SCHEMA
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.lake import Lake
from tests.builders import (
    make_payload,
    get_data_file_mtimes,
    make_event,
    make_df,
    make_message,
    raw_tables,
    make_topic_df,
    to_utc,
)
from tests.compare import assert_same_rows

NUM_EVENTS = 6000
EVENT_IDS = [sha256(str(i).encode()).hexdigest() for i in range(NUM_EVENTS)]
HISTORY = [
    *(
        make_event(
            "page_view", "2026-01-05 10:00", event_id=event_id, user_id="u", price=1.0
        )
        for event_id in EVENT_IDS
    ),
    make_event(
        "page_view",
        "2026-01-05 11:00",
        "2026-01-07",
        event_id=EVENT_IDS[0],
        user_id="u",
        price=2.0,
    ),
]
PRICES = {**dict.fromkeys(EVENT_IDS, 1.0), EVENT_IDS[0]: 2.0}
CORRECTION = make_message(
    1, make_payload(EVENT_IDS[1], "2026-01-05", "page_view", price=9)
)


@pytest.fixture
def ranked(monkeypatch) -> list[int]:
    """Record the input row count of each `greatest_per_key` call made by the lake."""
    row_counts = []

    def greatest_per_key_spy(df, keys, by):
        row_counts.append(df.count())
        return greatest_per_key(df, keys, by)

    monkeypatch.setattr("shoplake.sources.lake.greatest_per_key", greatest_per_key_spy)
    return row_counts


def get_lake_file_mtimes(lake: Lake) -> dict[str, int]:
    return get_data_file_mtimes(Path(urlparse(lake.location.path).path))


@pytest.mark.parametrize("words", [1, 2**20])
def test_merge_duplicates_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("shoplake.operators.repeats.BITMAP_WORDS", words)
    keys = [*range(300), *range(40), None, None]
    df = make_df(spark, [(key, 1) for key in keys], "key bigint, copies bigint")
    merged_df = merge_duplicates(
        df,
        ["key"],
        lambda candidates_df: candidates_df.groupBy("key").agg(
            F.sum("copies").alias("copies")
        ),
    )
    assert_same_rows(merged_df, [(key, keys.count(key)) for key in set(keys)])


def test_nightly_maintenance_ranks_only_duplicates_and_writes_compressed_json(
    spark, quarantine, ranked
):
    lake = Lake.fresh(spark)
    lake.import_history(raw_tables(spark, HISTORY))
    run_nightly_maintenance(
        make_topic_df(spark, [CORRECTION]), lake, quarantine, to_utc("2026-02-05")
    )
    stored_df = spark.read.json(lake.folder_of("page_view").path)
    assert_same_rows(
        stored_df.select("event_id", "price"),
        list({**PRICES, EVENT_IDS[1]: 9.0}.items()),
    )
    assert ranked == [4]
    assert [Path(name).suffix for name in get_lake_file_mtimes(lake)] == [".gz", ".gz"]

    lake.erase(make_df(spark, [("u",)], "user_id string"))
    assert_same_rows(lake.copies().select("event_id"), [(EVENT_IDS[1],)])


def test_erasure_removes_emptied_compressed_partition(spark):
    lake = Lake.fresh(spark)
    lake.import_history(raw_tables(spark, HISTORY[:1]))
    lake.erase(make_df(spark, [("u",)], "user_id string"))
    assert not get_lake_file_mtimes(lake)


def test_lake_imports_and_reads_rank_only_duplicates(spark, lake, warehouse, ranked):
    history = raw_tables(spark, HISTORY)
    lake.import_history(history, keep_greatest=["stored_at"])
    lake.import_history(raw_tables(spark, HISTORY[:1]))
    for raw in (
        lake.raw_tables().materialized(),
        lake.raw_tables().on_days(collect_event_days(history)["page_view"]),
    ):
        assert_same_rows(
            raw.page_views.select("event_id", "price"), list(PRICES.items())
        )
    assert_same_rows(
        hourly_page_views(lake, warehouse).select("views"), [(NUM_EVENTS - 1,), (1,)]
    )
    assert max(ranked) == 2


def test_compacting_partition_with_special_characters_ranks_only_duplicates_and_is_idempotent(
    spark, lake, ranked
):
    payloads = [
        make_payload(event_id, "2026-01-05", "a=b %2F+", price=1)
        for event_id in EVENT_IDS
    ]
    payloads.append({**payloads[0], "price": 2})
    ingest(
        make_topic_df(
            spark, [make_message(i, payload) for i, payload in enumerate(payloads)]
        ),
        lake,
    )
    lake.compact([date(2026, 1, 5)])
    assert_same_rows(lake.copies().select("event_id", "price"), list(PRICES.items()))
    assert ranked == [2]

    compacted_mtimes = get_lake_file_mtimes(lake)
    lake.compact([date(2026, 1, 5)])
    assert len(compacted_mtimes) == 2 and get_lake_file_mtimes(lake) == compacted_mtimes


def test_clean_events_table_merges_only_duplicate_keys(spark, warehouse):
    merged_row_counts = []

    def merge_spy(df):
        merged_row_counts.append(df.count())
        return CLEAN_EVENTS.fold(df)

    table = KeyedTable(warehouse, replace(CLEAN_EVENTS, fold=merge_spy))
    corrected_event = make_event("page_view", "2026-01-09", event_id=EVENT_IDS[0])
    for load_id, events in {"first": HISTORY, "second": [corrected_event]}.items():
        table.upsert(
            clean_raw_events(
                raw_tables(spark, events), make_df(spark, [], CATALOG_SCHEMA)
            ),
            load_id,
        )
    table.compact()
    expected = [
        (EVENT_IDS[0], date(2026, 1, 9), 3),
        *((event_id, date(2026, 1, 5), 1) for event_id in EVENT_IDS[1:]),
    ]
    assert_same_rows(table.read().select("event_id", "date_key", "copies"), expected)
    assert max(merged_row_counts) == 2


def test_merge_backlog_ranks_only_incoming_and_duplicate_events(spark, lake, ranked):
    lake.import_history(raw_tables(spark, HISTORY))
    merge_backlog(
        make_topic_df(
            spark,
            [
                CORRECTION,
                make_message(
                    2, make_payload("new", "2026-01-05", "page_view", price=5)
                ),
            ],
        ),
        lake,
    )
    assert_same_rows(
        lake.copies().select("event_id", "price"),
        list({**PRICES, EVENT_IDS[1]: 9.0, "new": 5.0}.items()),
    )
    assert ranked == [5] and len(get_lake_file_mtimes(lake)) == 2
