"""Abandoned-cart alerts for cart adds that are not followed by a purchase within an hour.

A stream-stream outer join would delay every alert until the watermark passed, a day too late for a
reminder. Instead, an add without a purchase is written immediately as an alert that becomes active at
its due time. The alert is withdrawn when the purchase arrives, even if that is after the due time.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.measures import is_event_type
from shoplake.functions.times import HOUR, timestamp_literal, shift_timestamp
from shoplake.operators.joins import lookup_join
from shoplake.schema import ADD_TO_CART, PURCHASE
from shoplake.sources.keyed import KeyedSpec, KeyedTable
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize, release
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming.lateness import (
    EventLog,
    event_hour,
    explode_adjacent_hours,
    is_too_late,
)
from shoplake.streaming.runner import start_foreach_batch

_CART_ITEM_KEY = ["user_id", "product_id"]
_LOG_SCHEMA = (
    "user_id string, product_id string, timestamp timestamp, event_type string"
)

CART_ALERTS = KeyedSpec(
    name="cart_alerts",
    schema="user_id string, product_id string, added_at timestamp, withdrawn boolean",
    fold=lambda alerts: alerts.groupBy(*_CART_ITEM_KEY, "added_at").agg(
        bool_or("withdrawn").alias("withdrawn")
    ),
)


def flag_purchased_adds(events: DataFrame) -> DataFrame:
    """Return the cart adds in ``events``, flagged as ``withdrawn`` if a matching purchase follows within an hour.

    It is enough to check the last purchase in the same clock hour as the add and the first purchase in the
    next hour, which avoids a many-to-many join between adds and purchases.
    """
    event_time = col("timestamp")
    hour = col("hour")
    in_hour = event_time < shift_timestamp(hour, HOUR)
    purchases = (
        events.where(is_event_type(PURCHASE))
        .withColumn("hour", explode(array(hour, shift_timestamp(hour, -HOUR))))
        .groupBy(*_CART_ITEM_KEY, hour)
        .agg(
            F.max(when(in_hour, event_time)).alias("last"),
            F.min(when(~in_hour, event_time)).alias("next"),
        )
    )
    is_purchased = (col("last") >= event_time) | (
        col("next") <= shift_timestamp(event_time, HOUR)
    )
    return lookup_join(
        events.where(is_event_type(ADD_TO_CART)),
        purchases,
        [*_CART_ITEM_KEY, "hour"],
        "left",
    ).select(
        *_CART_ITEM_KEY,
        event_time.alias("added_at"),
        coalesce(is_purchased, lit(False)).alias("withdrawn"),
    )


def start_cart_alerts(
    raw: RawTables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the alerts table from cart adds and purchases.

    Each micro-batch evaluates only its own user and product keys, together with their previously logged
    events from the same and adjacent hours.
    """
    alerts = KeyedTable(warehouse, CART_ALERTS)
    event_log = EventLog(warehouse, "cart_events", _LOG_SCHEMA)
    on_time_df = (
        raw.events(ADD_TO_CART, PURCHASE)
        .where(~is_too_late())
        .dropna(subset=_CART_ITEM_KEY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df.distinct(), "cart-events")
        prior_df = event_log.before(
            batch_id, explode_adjacent_hours(new_df), _CART_ITEM_KEY
        )
        alerts.upsert(
            flag_purchased_adds(new_df.unionByName(prior_df)), f"batch-{batch_id}"
        )
        event_log.add(new_df, batch_id)
        release(new_df)

    return start_foreach_batch(
        on_time_df.select(*_CART_ITEM_KEY, "timestamp", "event_type", event_hour()),
        process_batch,
        alerts.notes,
        every,
    )


def standing_alerts(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Return the open alerts due by ``as_of``. If it is omitted, the input is assumed complete and all are due."""
    open_adds = KeyedTable(warehouse, CART_ALERTS).read().where(~col("withdrawn"))
    alerts = open_adds.select(
        *_CART_ITEM_KEY, "added_at", shift_timestamp("added_at", HOUR).alias("due_at")
    )
    return (
        alerts
        if as_of is None
        else alerts.where(col("due_at") <= timestamp_literal(as_of))
    )
