"""Test optimizations for large and skewed data: scan pruning, limit pushdown, hot-key splitting and shared storage."""

import os
import re
from datetime import date
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from shoplake.analytics.sketches import estimate_audience_overlap
from shoplake.functions.times import epoch_micros
from shoplake.ingestion.validation import to_raw_tables
from shoplake.models import marts
from shoplake.operators.joins import lookup_join, salted_join, hot_key_lookup_join
from shoplake.operators.ranking import greatest_per_key
from shoplake.operators.skew import build_hot_key_filter
from shoplake.plans.hourly import HOURLY_VIEWS_BY_FOLDER, hourly_page_views
from shoplake.session import preferring
from shoplake.sources import snapshot
from shoplake.sources.scratch import (
    CHECKPOINT_SETTING,
    drop_intermediate_tables,
    materialize,
    get_checkpoint_dir,
)
from shoplake.sources.warehouse import TableSpec, Warehouse
from tests.builders import at, get_data_file_mtimes, make_event, raw_tables, to_utc
from tests.compare import collect_rows

NUM_ROWS = 120_000


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame with a third of its rows on key 0, in a session with size thresholds scaled down to match."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return session.range(NUM_ROWS, numPartitions=16).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_lookup_join_between_aggregations_splits_hot_key(skewed):
    joined_df = lookup_join(
        skewed, skewed.groupBy("key").agg(F.max("value").alias("top")), ["key"]
    )
    by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    key_stats = by_key.agg(
        size(collect_set("task")), count_if(col("value") <= col("top"))
    ).collect()
    assert sum(row_count for _, _, row_count in key_stats) == NUM_ROWS
    assert min(key_stats)[1] >= 8


def test_hot_key_filter_matches_only_hot_key(skewed):
    assert skewed.where(build_hot_key_filter(skewed, "key")).select(
        "key"
    ).distinct().collect() == [(0,)]


def test_hot_key_lookup_join_does_not_shuffle_hot_key_rows(skewed):
    keys_df = skewed.select("key")
    joined_df = hot_key_lookup_join(
        keys_df, keys_df.groupBy("key").count(), ["key"]
    ).withColumn("task", spark_partition_id())
    key_stats = (
        joined_df.groupBy("key")
        .agg(size(collect_set("task")), count("count"))
        .collect()
    )
    assert sum(row_count for _, _, row_count in key_stats) == NUM_ROWS
    assert min(key_stats) == (0, 16, keys_df.where(col("key") == 0).count())


def test_salted_join_distributes_hot_key_across_tasks(skewed):
    skewed.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
    right_df = skewed.sparkSession.range(2000).select((col("id") % 1000).alias("key"))
    joined_df = salted_join(skewed, right_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    key_stats = (
        joined_df.groupBy("key").agg(size(collect_set("task")), count("*")).collect()
    )
    assert sum(row_count for _, _, row_count in key_stats) == 2 * NUM_ROWS
    assert min(key_stats)[1] >= 30 and max(key_stats)[1] == 1


def test_ad_source_pairs_are_unique_and_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    clicks = [
        make_event("ad_click", "2026-01-19", user_id="u", ad_source=source)
        for source in "abcdefghi"
    ]
    pairs_df = estimate_audience_overlap(
        raw_tables(session, clicks), sources_per_block=2
    )
    rows = pairs_df.select("source_a", "source_b", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == list(combinations("abcdefghi", 2))
    assert len({partition_id for _, _, partition_id in rows}) > 3


def test_hot_partition_is_written_by_many_tasks_and_small_partition_by_one(
    skewed, tmp_path
):
    spec = TableSpec(
        name="table", schema="value bigint, key bigint", partition_by=("key",)
    )
    Warehouse(skewed.sparkSession, str(tmp_path)).store(
        spec, skewed.where(col("key") <= 1)
    )
    assert len(get_data_file_mtimes(tmp_path / "table/key=0")) >= 8
    assert len(get_data_file_mtimes(tmp_path / "table/key=1")) == 1


def test_greatest_per_key_deduplicates_before_shuffle(skewed, capsys):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(greatest_per_key(skewed, ["key"], ["value"]), capsys),
    )


def test_event_type_filter_does_not_repeat_message_decoding(spark, snapshots, capsys):
    purchases_df = to_raw_tables(
        snapshot.topic_messages(spark, snapshots["small"])
    ).purchases
    assert get_query_plan(purchases_df, capsys).count("unbase64") == 1


@pytest.mark.parametrize("mart", marts.MARTS, ids=lambda mart: mart.name)
def test_incremental_load_scans_each_table_once_with_predicate_pushdown_and_column_pruning(
    spark, snapshots, capsys, mart
):
    recent_tables = snapshot.raw_tables(spark, snapshots["small"]).since(
        epoch_micros(date(2026, 1, 19))
    )
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)",
        get_query_plan(mart.build(recent_tables), capsys),
    )
    assert len(scans) == len(mart.event_types)
    for pushed_filters, read_schema in scans:
        assert "GreaterThanOrEqual(timestamp" in pushed_filters
        assert "session_id" not in read_schema and "stored_at" not in read_schema


def test_incremental_load_prunes_older_lake_partitions(spark, lake, tmp_path):
    west_of_utc_event = {
        **make_event("purchase", "2026-01-19 02:00", event_id="written-a-day-earlier"),
        "day": 18,
    }
    lake.import_history(
        raw_tables(
            spark,
            [make_event("purchase", "2026-01-17", event_id="old"), west_of_utc_event],
        )
    )
    recent_df = lake.raw_tables().since(epoch_micros(date(2026, 1, 19))).purchases
    for file in (
        tmp_path / "lake/event_type=purchase/year=2026/month=01/day=17"
    ).iterdir():
        file.unlink()
    assert [row.event_id for row in recent_df.collect()] == ["written-a-day-earlier"]


def test_only_newly_written_lake_files_are_scanned_for_late_events(
    spark, lake, tmp_path
):
    lake.import_history(
        raw_tables(spark, [make_event("purchase", "2026-01-17", event_id="old")])
    )
    for name in get_data_file_mtimes(tmp_path):
        os.utime(tmp_path / name, (0, 0))
    lake.import_history(
        raw_tables(spark, [make_event("purchase", "2026-01-17", event_id="late")])
    )
    assert [
        row.event_id
        for row in lake.written_since(to_utc("1980-01-01")).purchases.collect()
    ] == ["late"]


def test_hourly_page_views_are_recomputed_only_for_changed_partitions(
    spark, lake, warehouse
):
    def collect_hourly_views() -> list[tuple]:
        return sorted(
            collect_rows(
                hourly_page_views(lake, warehouse).select("occurred_at", "views")
            )
        )

    assert collect_hourly_views() == []
    lake.import_history(
        raw_tables(
            spark, [make_event("page_view", f"2026-01-{day} 08:30") for day in (17, 18)]
        )
    )
    assert collect_hourly_views() == [
        (at("2026-01-17 08:00"), 1),
        (at("2026-01-18 08:00"), 1),
    ]
    correction = make_event("page_view", "2026-01-18 09:30")
    lake.import_history(
        raw_tables(spark, [correction, {**correction, "event_id": "another"}])
    )
    assert collect_hourly_views() == [
        (at("2026-01-17 08:00"), 1),
        (at("2026-01-18 09:00"), 2),
    ]
    assert sorted(
        collect_rows(warehouse[HOURLY_VIEWS_BY_FOLDER].read().select("day"))
    ) == [(17,), (18,), (18,)]


def test_intermediate_tables_use_checkpoint_dir_and_cleanup_keeps_other_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in materialize(session.range(3), "numbers").inputFiles()
    )
    (tmp_path / "part-of-something-else").touch()
    drop_intermediate_tables()
    assert list(get_data_file_mtimes(tmp_path)) == ["part-of-something-else"]


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_preferred_settings_do_not_override_session_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(session, {unset_key: "5", "spark.sql.shuffle.partitions": "5"}):
        with preferring(session, {unset_key: "5"}):
            assert session.conf.get("spark.sql.shuffle.partitions") == "8"
        assert session.conf.get(unset_key) == "5"
    assert session.conf.get(unset_key, None) is None
