"""Test catch-up loads, user erasure and table registration with handwritten events and messages."""

import json
from datetime import date
from uuid import uuid4

import pytest

from shoplake.ingestion.jobs import ingest
from shoplake.models.marts import SALES_TRANSACTIONS, USER_SESSIONS
from shoplake.models.reports import CUSTOMER_LTV
from shoplake.plans import revisions
from shoplake.plans.daily import run_daily
from shoplake.plans.names import register_tables
from shoplake.sources.lake import Lake
from tests.builders import (
    make_payload,
    get_data_file_mtimes,
    make_df,
    make_message,
    make_topic_df,
)
from tests.compare import assert_same_rows, collect_rows
from tests.running import stopped_at


@pytest.fixture(autouse=True)
def loaded(spark, lake, quarantine, warehouse) -> None:
    payloads = [
        make_payload("old", "2026-01-10T12:00", user_id="stays", price=1),
        make_payload("moves", "2026-01-19T23:30-05:00", user_id="leaves", price=2),
        "{'user_id': 'leaves'",
        json.dumps({"user_id": "leaves not"}),
    ]
    ingest(
        make_topic_df(
            spark, [make_message(i, payload) for i, payload in enumerate(payloads)]
        ),
        lake,
        quarantine,
    )
    run_daily(lake.raw_tables(), warehouse, layers=["marts"])


def get_unaffected_partition_mtimes(tmp_path) -> dict:
    return {
        name: mtime
        for name, mtime in get_data_file_mtimes(tmp_path).items()
        if "day=10" in name or "2026-01-10" in name
    }


def test_catch_up_removes_corrected_event_from_old_day_despite_crash_after_ingest(
    spark, lake, warehouse, tmp_path
):
    mtimes_before = get_unaffected_partition_mtimes(tmp_path)
    correction_df = make_topic_df(
        spark,
        [
            make_message(
                9, make_payload("moves", "2026-01-19T10:00", user_id="new", price=5)
            )
        ],
    )
    with stopped_at(Lake, "add", after=True):
        revisions.catch_up(correction_df, lake, None, warehouse)
    lake.compact()
    revisions.catch_up(correction_df, lake, None, warehouse)
    sessions_df = warehouse[USER_SESSIONS].read().select("session_date", "user_id")
    assert_same_rows(
        sessions_df, [(date(2026, 1, 10), "stays"), (date(2026, 1, 19), "new")]
    )
    assert_same_rows(
        warehouse[SALES_TRANSACTIONS].read().select("revenue"), [(1.0,), (5.0,)]
    )
    assert_same_rows(
        warehouse[CUSTOMER_LTV].read().select("user_id"), [("stays",), ("new",)]
    )
    assert (
        len(mtimes_before) == 3
        and get_unaffected_partition_mtimes(tmp_path) == mtimes_before
    )


def test_interrupted_erasure_completes_on_retry_and_preserves_other_users(
    spark, lake, quarantine, warehouse, tmp_path
):
    mtimes_before = get_unaffected_partition_mtimes(tmp_path)
    users_df = make_df(spark, 2 * [("leaves",), (None,)], "user_id string")
    with stopped_at(Lake, "erase", after=True):
        revisions.erase(users_df, lake, quarantine, warehouse)
    revisions.erase(users_df, lake, quarantine, warehouse)
    matching_dirs = [
        name.split("/")[0]
        for name in get_data_file_mtimes(tmp_path)
        if b"leaves" in (tmp_path / name).read_bytes()
    ]
    assert matching_dirs == ["quarantine"]
    assert collect_rows(quarantine.records().select("payload")) == [
        ('{"user_id": "leaves not"}',)
    ]
    assert collect_rows(warehouse[CUSTOMER_LTV].read().select("user_id")) == [
        ("stays",)
    ]
    assert get_unaffected_partition_mtimes(tmp_path) == mtimes_before


def test_registered_tables_expose_new_partitions_to_other_sessions_and_keep_files_on_drop(
    spark, lake, warehouse, tmp_path
):
    database = f"test_{uuid4().hex}"
    reader_session = spark.newSession()
    table_names = [
        f"{database}.{name}"
        for name in ("raw_purchase", "stg_purchase", "fct_sales_transactions")
    ]
    register_tables(database, lake, warehouse)
    assert [reader_session.table(name).count() for name in table_names] == [2, 2, 2]

    ingest(
        make_topic_df(
            spark, [make_message(9, make_payload("next", "2026-01-21 00:30"))]
        ),
        lake,
    )
    run_daily(lake.raw_tables(), warehouse, layers=["marts"])
    register_tables(database, lake, warehouse)
    for name in table_names:
        reader_session.catalog.refreshTable(name)
    assert [reader_session.table(name).count() for name in table_names] == [3, 3, 3]
    assert sorted(
        row.date_key.day for row in reader_session.table(table_names[1]).collect()
    ) == [10, 20, 21]

    mtimes_before = get_data_file_mtimes(tmp_path)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert get_data_file_mtimes(tmp_path) == mtimes_before
