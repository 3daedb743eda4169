"""Test incremental loads, upserts and the daily job using handwritten sample events."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shoplake.ingestion.jobs import ingest
from shoplake.models.dimensions import CURRENT_SALES, SALES_WITHOUT_ID, USER_PROFILES
from shoplake.models.marts import MARTS, SALES_TRANSACTIONS, USER_SESSIONS
from shoplake.models.reports import CUSTOMER_LTV, REPORTS
from shoplake.plans.daily import repair_marts, run_daily
from shoplake.plans.incremental import (
    LoadMode,
    collect_event_days,
    load_mart,
    repair_days,
)
from shoplake.plans.upserts import merge_sales, merge_users
from shoplake.quality.gate import GATE_RESULTS, STRICT_CHECKS, QualityGateError
from shoplake.sources.batches import Batch, split_into_batches
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.table import StoredTable
from tests.builders import (
    at,
    make_payload,
    get_data_file_mtimes,
    make_event,
    make_message,
    raw_tables,
    make_topic_df,
    to_utc,
)
from tests.compare import assert_same_rows, collect_rows
from tests.running import stopped_at


def make_purchase(event_time: str, stored_time: str | None = None, **fields) -> dict:
    return make_event(
        "purchase",
        event_time,
        stored_time,
        **{"event_id": event_time, "user_id": "u", "price": 10.0, **fields}
    )


INITIAL_PURCHASES = [
    make_purchase("2026-01-01 10:00"),
    make_purchase("2026-01-03 10:00"),
    make_purchase("2026-01-05 10:00"),
]
NEWER_PURCHASES = [
    make_purchase("2026-01-05 18:00"),
    make_purchase("2026-01-06 10:00"),
    make_purchase("2026-01-07 10:00"),
]
LATE_PURCHASES = [
    make_purchase("2026-01-01 11:00", "2026-01-08"),
    make_purchase("2026-01-03 11:00", "2026-01-08"),
]


def read_purchases_by_day(warehouse) -> list[tuple[int, int]]:
    sessions_df = (
        warehouse[USER_SESSIONS].read().select("session_date", "total_purchases")
    )
    return sorted(
        (session_date.day, purchases)
        for session_date, purchases in collect_rows(sessions_df)
    )


def load(spark, warehouse, mart, *snapshots, **options):
    for events in snapshots:
        load_mart(mart, raw_tables(spark, events), warehouse, **options)


def test_incremental_load_refreshes_latest_partition_and_preserves_earlier_ones(
    spark, warehouse, tmp_path
):
    load(spark, warehouse, USER_SESSIONS, INITIAL_PURCHASES)
    earlier_partition = tmp_path / "warehouse/fct_user_sessions/session_date=2026-01-03"
    original_mtimes = get_data_file_mtimes(earlier_partition)
    load(
        spark,
        warehouse,
        USER_SESSIONS,
        *2 * [INITIAL_PURCHASES + NEWER_PURCHASES + LATE_PURCHASES]
    )
    assert read_purchases_by_day(warehouse) == [(1, 1), (3, 1), (5, 2), (6, 1), (7, 1)]
    assert (
        original_mtimes and get_data_file_mtimes(earlier_partition) == original_mtimes
    )


def test_late_days_limits_lookback_window(spark, warehouse):
    load(
        spark,
        warehouse,
        USER_SESSIONS,
        INITIAL_PURCHASES,
        INITIAL_PURCHASES + LATE_PURCHASES,
        late_days=2,
    )
    assert read_purchases_by_day(warehouse) == [(1, 1), (3, 2), (5, 1)]


def test_insert_only_load_duplicates_latest_day(spark, warehouse):
    load(
        spark,
        warehouse,
        USER_SESSIONS,
        INITIAL_PURCHASES,
        INITIAL_PURCHASES + NEWER_PURCHASES,
        mode=LoadMode.INSERT_ONLY,
    )
    assert read_purchases_by_day(warehouse) == [
        (1, 1),
        (3, 1),
        (5, 1),
        (5, 2),
        (6, 1),
        (7, 1),
    ]


def test_full_load_overwrites_existing_data(spark, warehouse):
    load(
        spark,
        warehouse,
        USER_SESSIONS,
        INITIAL_PURCHASES,
        NEWER_PURCHASES,
        mode=LoadMode.FULL,
    )
    assert read_purchases_by_day(warehouse) == [(5, 1), (6, 1), (7, 1)]


@pytest.mark.parametrize(
    "mart", [USER_SESSIONS, SALES_TRANSACTIONS], ids=lambda mart: mart.name
)
def test_empty_table_triggers_full_load(spark, warehouse, mart):
    load(spark, warehouse, mart, [], INITIAL_PURCHASES)
    assert warehouse[mart].read().count() == len(INITIAL_PURCHASES)


def test_partition_is_cleared_when_its_source_events_are_removed(spark, warehouse):
    load(spark, warehouse, USER_SESSIONS, INITIAL_PURCHASES, INITIAL_PURCHASES[:2])
    assert read_purchases_by_day(warehouse) == [(1, 1), (3, 1)]
    load(spark, warehouse, USER_SESSIONS, INITIAL_PURCHASES[:2] + LATE_PURCHASES)
    assert read_purchases_by_day(warehouse) == [(1, 1), (3, 2)]


def test_partial_load_blocks_reports_and_is_completed_on_retry(
    spark, warehouse, tmp_path
):
    load(spark, warehouse, USER_SESSIONS, INITIAL_PURCHASES)
    with stopped_at(StoredTable, "replace_days", after=True):
        load(spark, warehouse, USER_SESSIONS, INITIAL_PURCHASES + NEWER_PURCHASES)
    shutil.rmtree(tmp_path / "warehouse/fct_user_sessions/session_date=2026-01-06")
    with pytest.raises(RuntimeError, match="fct_user_sessions did not finish"):
        run_daily(raw_tables(spark, INITIAL_PURCHASES), warehouse, layers=["reports"])
    load(spark, warehouse, USER_SESSIONS, INITIAL_PURCHASES + NEWER_PURCHASES)
    assert read_purchases_by_day(warehouse) == [(1, 1), (3, 1), (5, 2), (6, 1), (7, 1)]


def test_sales_above_high_watermark_are_appended_exactly_once_after_crash(
    spark, warehouse, tmp_path
):
    load(spark, warehouse, SALES_TRANSACTIONS, INITIAL_PURCHASES)
    original_mtimes = get_data_file_mtimes(tmp_path)
    all_purchases = [
        *INITIAL_PURCHASES,
        *NEWER_PURCHASES,
        NEWER_PURCHASES[0],
        *LATE_PURCHASES,
        make_purchase("2026-01-05 10:00", event_id="tied"),
    ]
    with stopped_at(StoredTable, "append", after=True):
        load(
            spark,
            warehouse,
            SALES_TRANSACTIONS,
            INITIAL_PURCHASES + NEWER_PURCHASES[::2],
        )
    load(spark, warehouse, SALES_TRANSACTIONS, all_purchases, all_purchases)
    expected = [
        (row["event_id"],)
        for row in (*INITIAL_PURCHASES, *NEWER_PURCHASES, NEWER_PURCHASES[0])
    ]
    assert_same_rows(
        warehouse[SALES_TRANSACTIONS].read().select("transaction_id"), expected
    )
    assert original_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_orphaned_task_output_is_never_published(spark, warehouse, tmp_path):
    load(spark, warehouse, SALES_TRANSACTIONS, INITIAL_PURCHASES)
    orphaned_task_dir = (
        tmp_path
        / "warehouse/fct_sales_transactions/_temporary/0/task_202601080000_0001_m_000000"
    )
    SALES_TRANSACTIONS.build(raw_tables(spark, NEWER_PURCHASES)).write.parquet(
        str(orphaned_task_dir)
    )
    load(spark, warehouse, SALES_TRANSACTIONS, INITIAL_PURCHASES + NEWER_PURCHASES)
    assert warehouse[SALES_TRANSACTIONS].read().count() == len(
        INITIAL_PURCHASES + NEWER_PURCHASES
    )


def test_repair_rebuilds_only_partitions_with_new_rows(spark, warehouse, tmp_path):
    load(spark, warehouse, USER_SESSIONS, INITIAL_PURCHASES)
    unaffected_partition = (
        tmp_path / "warehouse/fct_user_sessions/session_date=2026-01-03"
    )
    original_mtimes = get_data_file_mtimes(unaffected_partition)
    raw = raw_tables(spark, INITIAL_PURCHASES + LATE_PURCHASES[:1])
    repaired_days = repair_days(
        USER_SESSIONS,
        raw,
        warehouse,
        collect_event_days(Batch(since=to_utc("2026-01-06")).of(raw)),
    )
    assert repaired_days == [(date(2026, 1, 1) - date(1970, 1, 1)).days]
    assert read_purchases_by_day(warehouse) == [(1, 2), (3, 1), (5, 1)]
    assert get_data_file_mtimes(unaffected_partition) == original_mtimes


def test_malformed_timestamp_in_lake_does_not_block_later_loads(
    lake, warehouse, tmp_path
):
    partition_dir = tmp_path / "lake/event_type=purchase/year=2026/month=01/day=19"
    partition_dir.mkdir(parents=True)
    (partition_dir / "foreign.json").write_text(
        '{"event_id": "a", "timestamp": "noon"}\n{"timestamp": "2026-01-19"}'
    )
    for _ in range(2):
        load_mart(USER_SESSIONS, lake.raw_tables(), warehouse)
    assert_same_rows(
        warehouse[USER_SESSIONS].read().select("session_date"),
        [(None,), (date(2026, 1, 19),)],
    )


def test_sales_merge_applies_corrections_regardless_of_batch_order(spark, warehouse):
    versions = [
        make_purchase("2026-01-01"),
        make_purchase("2026-01-01", "2026-01-09", price=7.0),
        make_purchase("2026-01-02", event_id=None),
    ]
    early_batch, late_batch = split_into_batches([to_utc("2026-01-05")])
    for batch in (late_batch, early_batch, early_batch):
        merge_sales(raw_tables(spark, versions), warehouse, batch)
    current_sales_df = (
        KeyedTable(warehouse, CURRENT_SALES)
        .read()
        .select("revenue", "first_stored_at", "updated_at")
    )
    assert collect_rows(current_sales_df) == [(7.0, at("2026-01-01"), at("2026-01-09"))]
    assert collect_rows(
        warehouse[SALES_WITHOUT_ID].read().select("transaction_time")
    ) == [(at("2026-01-02"),)]


@pytest.mark.parametrize("step", ["begin_load", "_save", "finish_load"])
def test_profile_batch_is_applied_exactly_once_after_crash(spark, warehouse, step):
    raw = raw_tables(
        spark,
        [
            make_purchase("2026-01-03", device="tablet"),
            make_purchase("2026-01-02", "2026-01-09", device="mobile"),
        ],
    )
    early_batch, late_batch = split_into_batches([to_utc("2026-01-05")])
    merge_users(raw, warehouse, early_batch)
    with stopped_at(StoredTable, step, after=True):
        merge_users(raw, warehouse, late_batch)

    def read_profiles() -> list[tuple]:
        return collect_rows(
            KeyedTable(warehouse, USER_PROFILES)
            .read()
            .select("order_count", "revenue", "last_device")
        )

    assert read_profiles() == [
        (2, 20.0, "tablet") if step == "finish_load" else (1, 10.0, "tablet")
    ]
    for batch in (late_batch, early_batch, late_batch):
        merge_users(raw, warehouse, batch)
    assert read_profiles() == [(2, 20.0, "tablet")]
    with pytest.raises(ValueError, match="already in dim_user"):
        merge_users(raw, warehouse, Batch(since=to_utc("2026-01-08")))


def test_merge_preserves_existing_files_and_compaction_preserves_rows(
    spark, warehouse, tmp_path
):
    raw, (early_batch, late_batch) = raw_tables(
        spark, INITIAL_PURCHASES
    ), split_into_batches([to_utc("2026-01-05")])
    profiles = KeyedTable(warehouse, USER_PROFILES)
    table_dir = tmp_path / "warehouse/dim_user"
    merge_users(raw, warehouse, early_batch)
    original_mtimes = get_data_file_mtimes(table_dir)
    merge_users(raw, warehouse, late_batch)
    assert (
        original_mtimes
        and original_mtimes.items() < get_data_file_mtimes(table_dir).items()
    )

    with stopped_at(StoredTable, "_publish"):
        profiles.compact()
    assert collect_rows(profiles.read().select("order_count")) == [(3,)]
    profiles.compact()
    merge_users(raw, warehouse, late_batch)
    assert collect_rows(pq.read_table(table_dir, columns=["order_count"])) == [(3,)]


@pytest.mark.parametrize("compacted", [False, True])
def test_redelivered_event_is_counted_once_in_profiles(
    spark, lake, warehouse, compacted
):
    for batch, publish_time in zip(
        split_into_batches([to_utc("2026-01-20")]), ("2026-01-19 13:00", "2026-01-21")
    ):
        ingest(
            make_topic_df(
                spark,
                [
                    make_message(
                        1, make_payload("a", user_id="u", price=10), publish_time
                    )
                ],
            ),
            lake,
            load=batch.name,
        )
        if compacted:
            lake.compact()
        merge_users(lake.raw_tables(), warehouse, batch)
    assert collect_rows(
        KeyedTable(warehouse, USER_PROFILES).read().select("order_count", "revenue")
    ) == [(1, 10.0)]


@pytest.mark.parametrize(
    "model",
    [USER_SESSIONS, SALES_TRANSACTIONS, CUSTOMER_LTV],
    ids=lambda model: model.name,
)
def test_failed_rebuild_preserves_existing_rows_and_can_be_retried(
    spark, warehouse, tmp_path, model
):
    def build_model(events: list[dict]):
        raw = raw_tables(spark, events)
        return model.build(USER_SESSIONS.build(raw) if model is CUSTOMER_LTV else raw)

    warehouse.store(model, build_model(INITIAL_PURCHASES))
    old_files = set(tmp_path.rglob("part-*"))
    failing_df = spark.range(1).select(
        *(
            raise_error("made up").cast(field.dataType)
            for field in build_model(NEWER_PURCHASES).schema
        )
    )
    with pytest.raises(PySparkException, match="made up"):
        warehouse.store(model, build_model(NEWER_PURCHASES).union(failing_df))
    assert_same_rows(warehouse[model].read(), build_model(INITIAL_PURCHASES))
    assert set(tmp_path.rglob("part-*")) == old_files
    assert_same_rows(
        warehouse.store(model, build_model(NEWER_PURCHASES)),
        build_model(NEWER_PURCHASES),
    )


def test_daily_load_and_quality_gate_do_not_scan_old_partitions(
    spark, warehouse, tmp_path
):
    run_daily(raw_tables(spark, INITIAL_PURCHASES), warehouse, layers=["marts"])
    old_files = list(tmp_path.glob("warehouse/fct_*/*=2026-01-0[13]/part-*"))
    assert len(old_files) == 4
    for file in old_files:
        file.write_text("deliberately corrupted for the test")
    run_daily(
        raw_tables(spark, INITIAL_PURCHASES + NEWER_PURCHASES),
        warehouse,
        layers=["marts"],
    )


def test_quality_gate_keeps_failing_until_partition_is_repaired(spark, warehouse):
    raw = raw_tables(spark, INITIAL_PURCHASES + NEWER_PURCHASES + LATE_PURCHASES)
    run_daily(raw_tables(spark, INITIAL_PURCHASES), warehouse, layers=["marts"])
    for mode in (LoadMode.INSERT_ONLY, LoadMode.REPLACE):
        with pytest.raises(QualityGateError, match="sessions_grain: 2"):
            run_daily(raw, warehouse, ["marts"], mode)
    repair_marts(
        raw,
        warehouse,
        collect_event_days(raw_tables(spark, [*LATE_PURCHASES, NEWER_PURCHASES[0]])),
    )
    run_daily(raw, warehouse, layers=["marts"])
    assert warehouse[SALES_TRANSACTIONS].read().count() == len(
        INITIAL_PURCHASES + NEWER_PURCHASES + LATE_PURCHASES
    )


def test_daily_job_runs_selected_layers_and_skips_reports_on_quality_gate_failure(
    spark, warehouse, tmp_path
):
    def get_model_file_mtimes(models) -> list[dict]:
        return [
            get_data_file_mtimes(tmp_path / "warehouse" / model.name)
            for model in models
        ]

    run_daily(raw_tables(spark, INITIAL_PURCHASES), warehouse, layers=["marts"])
    mart_mtimes = get_model_file_mtimes(MARTS)
    assert not any(get_model_file_mtimes(REPORTS))

    run_daily(
        raw_tables(spark, INITIAL_PURCHASES + NEWER_PURCHASES),
        warehouse,
        layers=["reports"],
        checks=STRICT_CHECKS,
    )
    report_mtimes = get_model_file_mtimes(REPORTS)
    assert get_model_file_mtimes(MARTS) == mart_mtimes
    assert collect_rows(warehouse[CUSTOMER_LTV].read().select("lifetime_revenue")) == [
        (30.0,)
    ]

    with pytest.raises(QualityGateError) as exc_info:
        run_daily(
            raw_tables(
                spark, INITIAL_PURCHASES + 2 * [make_purchase("2026-01-06", price=None)]
            ),
            warehouse,
            checks=STRICT_CHECKS,
        )
    assert exc_info.value.failures == {"sales_id_unique": 2, "sales_revenue_present": 2}
    assert warehouse[GATE_RESULTS].read().count() == len(STRICT_CHECKS)
    assert warehouse[SALES_TRANSACTIONS].read().count() == 5
    assert get_model_file_mtimes(REPORTS) == report_mtimes


@pytest.mark.parametrize(
    "options",
    [
        {"layers": ["staging"]},
        {"late_days": -1},
        {"late_days": 1, "mode": LoadMode.INSERT_ONLY},
    ],
)
def test_rejects_invalid_options_before_writing(spark, warehouse, tmp_path, options):
    with pytest.raises(ValueError):
        run_daily(raw_tables(spark, INITIAL_PURCHASES), warehouse, **options)
    assert not list(tmp_path.iterdir())
