"""Incremental hourly page view counts that avoid a daily full scan of the lake.

The peak hours report includes every view, however late it arrives. Duplicates of an event share a partition,
so each partition can be aggregated independently, and its counts remain valid until one of its files changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shoplake.functions.times import HOUR, period_start
from shoplake.schema import DATE_PARTITION_COLUMNS, PAGE_VIEW
from shoplake.sources.lake import Lake, ParsedLake
from shoplake.sources.scratch import materialize
from shoplake.sources.table import filter_by_partitions
from shoplake.sources.warehouse import TableSpec, Warehouse

# Counts for every fingerprint seen for a partition; rows with stale fingerprints are never used again.
HOURLY_VIEWS_BY_FOLDER = TableSpec(
    name="page_views_by_folder_and_hour",
    schema="year int, month int, day int, fingerprint bigint, occurred_at timestamp, views bigint",
)


def hourly_page_views(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return ``views`` per lake partition and hour (starting at ``occurred_at``), reading only changed partitions."""
    # Take the fingerprints before reading, so a file that arrives in between makes the next run recount its partition.
    fingerprints = lake.fingerprints(PAGE_VIEW)
    if fingerprints is None:
        return _count_by_hour(lake.raw_tables().page_views)

    table = warehouse[HOURLY_VIEWS_BY_FOLDER]
    changed_partitions = fingerprints.join(
        table.read(), fingerprints.columns, "left_anti"
    )
    views = lake.latest_in(
        [PAGE_VIEW],
        lambda df: filter_by_partitions(df, changed_partitions, DATE_PARTITION_COLUMNS),
    )[PAGE_VIEW]
    new_counts = _count_by_hour(views).join(fingerprints, list(DATE_PARTITION_COLUMNS))
    # Write a single file so the append is atomic; there are only a few dozen rows per partition.
    table.append(new_counts.repartition(1))
    return table.read().join(fingerprints, fingerprints.columns, "left_semi")


def record_hourly_page_views(
    parsed_lake: ParsedLake, warehouse: Warehouse
) -> DataFrame:
    """Store and return hourly counts for an already parsed lake, so :func:`hourly_page_views` need not rescan it."""
    table = warehouse[HOURLY_VIEWS_BY_FOLDER]
    fingerprints = parsed_lake.view_folders
    counts = materialize(_count_by_hour(parsed_lake.page_views), "hourly-page-views")
    changed_partitions = fingerprints.join(
        table.read(), fingerprints.columns, "left_anti"
    )
    table.append(
        counts.join(changed_partitions, list(DATE_PARTITION_COLUMNS)).repartition(1)
    )
    return counts


def _count_by_hour(views: DataFrame) -> DataFrame:
    hour = period_start("timestamp", HOUR).alias("occurred_at")
    return views.groupBy(*DATE_PARTITION_COLUMNS, hour).agg(count("*").alias("views"))
