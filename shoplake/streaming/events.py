"""Streaming jobs over the raw tables: daily user activity, hourly traffic, trending products and conversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, sequence, window
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.measures import (
    count_events_of_type,
    is_event_type,
    purchase_revenue,
)
from shoplake.functions.times import (
    HOUR,
    period_start,
    shift_timestamp,
    utc_month,
    utc_week,
)
from shoplake.models.marts import USER_SESSIONS, combine_user_days, aggregate_user_days
from shoplake.models.staging import (
    CAMPAIGN,
    campaign_with_defaults,
    stage_user_activity,
)
from shoplake.operators.joins import salted_join
from shoplake.operators.ranking import top_per_group
from shoplake.schema import (
    AD_CLICK,
    ADD_TO_CART,
    EVENT_FIELDS,
    PAGE_VIEW,
    PURCHASE,
    RAW_SCHEMA,
    ddl,
)
from shoplake.sources.keyed import KeyedSpec, KeyedTable
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize, release
from shoplake.sources.warehouse import TableSpec, Warehouse
from shoplake.streaming.lateness import (
    EventLog,
    event_hour,
    explode_adjacent_hours,
    is_too_late,
)
from shoplake.streaming.runner import start_foreach_batch

LIVE_USER_SESSIONS = KeyedSpec(
    name="live_user_sessions",
    schema=USER_SESSIONS.schema,
    partition_by=("session_date",),
    fold=combine_user_days,
)
HOURLY_TRAFFIC = TableSpec(
    name="hourly_traffic",
    schema="""hour_start timestamp, location string, page_views bigint, cart_adds bigint, purchases bigint,
        ad_clicks bigint, revenue double, month date""",
    partition_by=("month",),
)
LATE_EVENTS = TableSpec(
    name="late_events", schema=f"{RAW_SCHEMA}, batch bigint", partition_by=("batch",)
)
PRODUCT_WINDOWS = TableSpec(
    name="product_window_views",
    schema="window_start timestamp, product_id string, view_count bigint, week date",
    partition_by=("week",),
)
CONVERSIONS = TableSpec(
    name="click_conversions",
    schema="""session_id string, click_id string, clicked_at timestamp, ad_source string, campaign_id string,
        transaction_id string, purchased_at timestamp, revenue double, batch bigint""",
    partition_by=("batch",),
)

_HOURLY_COUNTS = {
    "page_views": PAGE_VIEW,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
    "ad_clicks": AD_CLICK,
}


def start_user_sessions(
    raw: RawTables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates daily per-user aggregates from all events, regardless of lateness.

    Streaming state could never be evicted, so each micro-batch is aggregated and stored alongside earlier ones.
    """
    table = KeyedTable(warehouse, LIVE_USER_SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            aggregate_user_days(batch_df), f"batch-{batch_id}", exactly_once=True
        )

    return start_foreach_batch(
        stage_user_activity(raw), process_batch, table.notes, every
    )


def _aggregate_hourly_traffic(events: DataFrame) -> DataFrame:
    counts = (
        count_events_of_type(event_type).alias(name)
        for name, event_type in _HOURLY_COUNTS.items()
    )
    return (
        events.groupBy(period_start("timestamp", HOUR).alias("hour_start"), "location")
        .agg(*counts, purchase_revenue().alias("revenue"))
        .withColumn("month", utc_month("hour_start"))
    )


def _merge_hourly_traffic(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in (*_HOURLY_COUNTS, "revenue"))
    return parts.groupBy("month", "hour_start", "location").agg(*sums)


def start_hourly_traffic(
    raw: RawTables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates event counts and revenue by hour and location.

    Events that arrive too late go to a separate table. Lateness depends only on each row's event time and
    ingestion time, so the stored hourly aggregates are the only state.
    """
    traffic_table = warehouse[HOURLY_TRAFFIC]
    late_events_table = warehouse[LATE_EVENTS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_events_table.replace_partitions(
            batch_df.where(is_too_late()).withColumn("batch", lit(batch_id))
        )
        traffic_table.merge(
            _aggregate_hourly_traffic(batch_df.where(~is_too_late())),
            _merge_hourly_traffic,
            f"batch-{batch_id}",
        )

    return start_foreach_batch(raw.events(), process_batch, traffic_table.notes, every)


def _merge_window_counts(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy("window_start", "product_id")
        .agg(F.sum("view_count").alias("view_count"))
        .withColumn("week", utc_week("window_start"))
    )


def start_product_windows(
    raw: RawTables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts deduplicated views per product in 24-hour windows sliding every 6 hours."""
    table = warehouse[PRODUCT_WINDOWS]
    dedup_key = ["event_id", "product_id", "timestamp"]
    event_log = EventLog(
        warehouse,
        "seen_views",
        "event_id string, product_id string, timestamp timestamp",
    )
    on_time_df = (
        raw.page_views.where(~is_too_late())
        .dropna(subset=dedup_key)
        .select(*dedup_key, event_hour())
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            batch_df.distinct().join(
                event_log.before(batch_id, batch_df, dedup_key), dedup_key, "left_anti"
            ),
            "new-views",
        )
        event_log.add(new_df, batch_id)
        window_start = window("timestamp", "24 hours", "6 hours")["start"]
        views = new_df.select(
            window_start.alias("window_start"), "product_id", lit(1).alias("view_count")
        )
        table.merge(
            _merge_window_counts(views), _merge_window_counts, f"batch-{batch_id}"
        )
        release(new_df)

    return start_foreach_batch(on_time_df, process_batch, table.notes, every)


def trending_products(warehouse: Warehouse, top: int = 5) -> DataFrame:
    """Return the most viewed products in each window, based on the counts stored so far."""
    counts = warehouse[PRODUCT_WINDOWS].read()
    ranked = top_per_group(
        counts, ["window_start"], [desc("view_count"), "product_id"], top, "trend_rank"
    )
    return ranked.select("window_start", "trend_rank", "product_id", "view_count")


def start_conversions(
    raw: RawTables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that joins ad clicks to same-session purchases in the following hour, in any arrival order.

    Each micro-batch joins new clicks to new and prior purchases, and new purchases to prior clicks.
    Duplicate events are collapsed into a count first, so each distinct event is joined only once.
    """
    table = warehouse[CONVERSIONS]
    columns = ("event_type", "session_id", "event_id", "timestamp", *CAMPAIGN, "price")
    event_log = EventLog(
        warehouse,
        "visit_events",
        ddl({name: EVENT_FIELDS[name] for name in columns} | {"count": "bigint"}),
    )
    on_time_df = raw.events(AD_CLICK, PURCHASE).where(
        col("session_id").isNotNull() & ~is_too_late()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            batch_df.groupBy(*batch_df.columns).count(), "visit-events"
        )
        prior_df = materialize(
            event_log.before(batch_id, explode_adjacent_hours(new_df), ["session_id"]),
            "earlier-visit-events",
        )
        conversions = _join_clicks_to_purchases(
            new_df, new_df.unionByName(prior_df)
        ).unionByName(_join_clicks_to_purchases(prior_df, new_df))
        table.replace_partitions(conversions.withColumn("batch", lit(batch_id)))
        event_log.add(new_df, batch_id)
        release(new_df, prior_df)

    return start_foreach_batch(
        on_time_df.select(*columns, event_hour()), process_batch, table.notes, every
    )


def _join_clicks_to_purchases(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join the ad clicks in ``clicks`` to the purchases in ``purchases``. Both inputs are events with a ``count``.

    The hour is part of the join key, and each purchase is exploded into its own hour and the previous one. This
    limits long-running bot sessions to joining events that are close in time. Skewed hours are also salted.
    """
    clicks = clicks.where(is_event_type(AD_CLICK)).select(
        "session_id",
        "hour",
        col("event_id").alias("click_id"),
        col("timestamp").alias("clicked_at"),
        *campaign_with_defaults(),
        col("count").alias("click_copies"),
    )
    purchases = purchases.where(is_event_type(PURCHASE)).select(
        "session_id",
        explode(array("hour", shift_timestamp("hour", -HOUR))).alias("hour"),
        col("event_id").alias("transaction_id"),
        col("timestamp").alias("purchased_at"),
        col("price").alias("revenue"),
        col("count").alias("purchase_copies"),
    )
    pairs = salted_join(clicks, purchases, ["session_id", "hour"])
    pairs = pairs.where(
        col("purchased_at").between(
            col("clicked_at"), shift_timestamp("clicked_at", HOUR)
        )
    )
    for count_col in ("click_copies", "purchase_copies"):
        pairs = pairs.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
            count_col
        )
    return pairs
