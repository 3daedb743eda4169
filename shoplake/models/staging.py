"""Staging models: each raw table projected to the columns that the marts use, with event time and UTC date."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from shoplake.functions.times import DAY, duration_micros
from shoplake.schema import (
    AD_CLICK,
    ADD_TO_CART,
    EVENT_TYPES,
    ORGANIC_CAMPAIGN,
    PAGE_VIEW,
    PURCHASE,
    UNKNOWN_SOURCE,
)
from shoplake.sources.raw import RawTables

VIEW_NAMES = {
    PAGE_VIEW: "stg_page_views",
    ADD_TO_CART: "stg_add_to_cart",
    PURCHASE: "stg_purchase",
    AD_CLICK: "stg_ad_clicks",
}
CAMPAIGN = ("ad_source", "campaign_id")

_IDS = ("event_id", "session_id", "user_id")
_PRODUCT = ("product_id", "product_name", "category", "price")
_UTC_DAY = f"(unix_micros(timestamp) - pmod(unix_micros(timestamp), {duration_micros(DAY)})) div {duration_micros(DAY)}"
_TIME = (
    "timestamp AS occurred_at",
    f"date_from_unix_date(CAST({_UTC_DAY} AS int)) AS date_key",
)
_CAMPAIGN_WITH_DEFAULTS = (
    f"coalesce(ad_source, '{UNKNOWN_SOURCE}') AS ad_source",
    f"coalesce(campaign_id, '{ORGANIC_CAMPAIGN}') AS campaign_id",
)


def campaign_with_defaults() -> list[Column]:
    """Return the ad source and campaign columns with defaults for nulls. Empty strings are preserved."""
    return list(map(expr, _CAMPAIGN_WITH_DEFAULTS))


def staged_columns(event_type: str) -> tuple[str, ...]:
    """Return a staging model's columns as SQL expressions over its raw table, so persistent views can reuse them."""
    if event_type == AD_CLICK:
        return *_IDS, *_TIME, "device", "location", *_CAMPAIGN_WITH_DEFAULTS
    return *_IDS, *_PRODUCT, "location", "device", *_TIME


def stage_events(raw: RawTables, event_type: str) -> DataFrame:
    """Return one staged row per raw row. The only cleaning is filling in null ad sources and campaigns."""
    return raw[event_type].selectExpr(*staged_columns(event_type))


def union_staged_events(
    raw: RawTables, event_types: tuple[str, ...], *columns: str
) -> DataFrame:
    """Union ``columns`` from several staging models, adding ``event_type`` and ``revenue``.

    Revenue is the price for purchases, even if it is null, and 0 for all other events.
    """
    staged_dfs = []
    for event_type in event_types:
        revenue = col("price") if event_type == PURCHASE else lit(0.0)
        type_column = lit(event_type).alias("event_type")
        staged_dfs.append(
            stage_events(raw, event_type).select(
                *columns, type_column, revenue.alias("revenue")
            )
        )
    return reduce(DataFrame.unionByName, staged_dfs)


def stage_user_activity(raw: RawTables) -> DataFrame:
    """Return the user, event time, date, event type and revenue for events of all types."""
    return union_staged_events(raw, EVENT_TYPES, "user_id", "occurred_at", "date_key")


def create_view(raw: RawTables, event_type: str) -> DataFrame:
    """Register a staging model as a temporary view and return it. No data is materialized."""
    staged = stage_events(raw, event_type)
    staged.createOrReplaceTempView(VIEW_NAMES[event_type])
    return staged.sparkSession.table(VIEW_NAMES[event_type])


def create_views(raw: RawTables) -> None:
    """Register all four staging models as temporary views."""
    for event_type in VIEW_NAMES:
        create_view(raw, event_type)
