"""Skew-resistant window operations over each key's time-ordered rows.

A window partitioned by user sorts all of a bot's events in one task. Here the rows of a hot key are split
into short time buckets that are processed independently. A second window then combines the buckets; it reads
one or two rows per bucket, so its size depends on the time range rather than the event volume. All other keys
use a single window. ``is_hot_key`` selects the hot keys; see :mod:`shoplake.operators.skew`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, lag, lead, when

from shoplake.functions.columns import alias_columns, explode_rows
from shoplake.functions.times import MINUTE, period_index

TIME_BUCKET = 5 * MINUTE


def with_running_aggregates(
    df: DataFrame,
    key: str,
    time_column: str,
    is_hot_key: Column,
    agg_fn: Callable[[str], Column],
    measures: Mapping[str, Column],
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add a running aggregate per key for each of ``measures``. Rows with hot keys are read twice.

    ``agg_fn`` must be able to combine its own partial results, like ``F.sum`` and ``F.max``. Rows are ordered
    by ``time_column``, then by ``ties``, and the frame includes the current row. Collapse duplicate rows first,
    since they fall into the same time bucket.
    """
    bucketed = df.withColumns(
        {"_slot": when(is_hot_key, period_index(time_column, TIME_BUCKET)), **measures}
    )
    prior_buckets_window = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each bucket with a row holding the aggregate of all preceding buckets.
    seed_rows = (
        bucketed.where(is_hot_key)
        .groupBy(key, "_slot")
        .agg(*(agg_fn(name).alias(name) for name in measures))
        .withColumns(
            {name: agg_fn(name).over(prior_buckets_window) for name in measures}
        )
    )
    bucket_window = Window.partitionBy(key, "_slot").orderBy(
        asc_nulls_first(time_column), *ties
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: agg_fn(name).over(running_window) for name in measures})
        .where(col(time_column).isNotNull())
        .drop("_slot")
    )


def compute_transitions(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    is_hot_key: Column,
    item_column: str,
) -> DataFrame:
    """Return the transitions between each key's consecutive non-null items, as ``keys``, ``origin`` and ``target``.

    Items are ordered by ``time_column``, then by value, and self-transitions are dropped. Each key's first
    transition has a null origin and its last has a null target.
    """
    df = df.select(*keys, time_column, item_column)
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(time_column, item_column)
    hot_rows = (
        df.where(is_hot_key)
        .distinct()
        .withColumn("_slot", period_index(time_column, TIME_BUCKET))
        .withColumns(
            {
                "_before": lag(item_column).over(bucket_window),
                "_after": lead(item_column).over(bucket_window),
            }
        )
    )
    is_bucket_start = col("_before").isNull()
    is_bucket_end = col("_after").isNull()
    within_buckets = hot_rows.where(~is_bucket_start).select(
        *keys, *alias_columns({"origin": "_before", "target": item_column})
    )

    # Each row of a non-hot key is treated as its own bucket.
    boundary_rows = hot_rows.where(is_bucket_start | is_bucket_end).unionByName(
        df.where(~is_hot_key), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*keys).orderBy(time_column, item_column)
    incoming = {
        "_is_step": is_bucket_start,
        "origin": "_previous",
        "target": item_column,
    }
    outgoing = {
        "_is_step": col("_next").isNull(),
        "origin": item_column,
        "target": "_next",
    }
    across_buckets = (
        boundary_rows.withColumns(
            {
                "_previous": lag(item_column).over(key_window),
                "_next": lead(item_column).over(key_window),
            }
        )
        .select(*keys, explode_rows(incoming, outgoing))
        .where("_is_step")
        .drop("_is_step")
    )
    return within_buckets.unionByName(across_buckets).where(
        ~col("origin").eqNullSafe(col("target"))
    )
