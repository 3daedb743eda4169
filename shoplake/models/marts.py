"""The four fact tables. Partial aggregation before the shuffle keeps hot users and products from causing skew."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, nullifzero, zeroifnull

from shoplake.functions.columns import sum_columns
from shoplake.functions.measures import count_events_of_type, sum_or_zero
from shoplake.functions.times import seconds_between
from shoplake.models.staging import (
    CAMPAIGN,
    stage_events,
    union_staged_events,
    stage_user_activity,
)
from shoplake.schema import (
    AD_CLICK,
    ADD_TO_CART,
    EVENT_TYPES,
    PAGE_VIEW,
    PRODUCT_EVENT_TYPES,
    PURCHASE,
)
from shoplake.sources.raw import RawTables
from shoplake.sources.warehouse import TableSpec

# Join key for matching cart adds and purchases to page views.
PRODUCT_DAY = ("date_key", "location", "product_id")

_SESSION_COUNTS = {
    "total_page_views": PAGE_VIEW,
    "total_cart_adds": ADD_TO_CART,
    "total_purchases": PURCHASE,
    "total_ad_clicks": AD_CLICK,
}


def user_sessions(raw: RawTables) -> DataFrame:
    """Aggregate activity per user and UTC day. A "session" here is a user-day; ``session_id`` is not used."""
    return aggregate_user_days(stage_user_activity(raw))


def aggregate_user_days(activity: DataFrame) -> DataFrame:
    """Aggregate staged user activity by UTC date and user. Events with a null ``user_id`` count as one user."""
    totals = activity.groupBy(col("date_key").alias("session_date"), "user_id").agg(
        F.min("occurred_at").alias("session_start_at"),
        F.max("occurred_at").alias("session_end_at"),
        *(
            count_events_of_type(event_type).alias(name)
            for name, event_type in _SESSION_COUNTS.items()
        ),
        F.sum("revenue").alias("total_session_revenue"),
    )
    return _add_user_day_metrics(totals)


def combine_user_days(parts: DataFrame) -> DataFrame:
    """Merge partial results of :func:`aggregate_user_days` computed from disjoint events of the same user-day."""
    totals = parts.groupBy("session_date", "user_id").agg(
        F.min("session_start_at").alias("session_start_at"),
        F.max("session_end_at").alias("session_end_at"),
        *(
            F.sum(name).alias(name)
            for name in (*_SESSION_COUNTS, "total_session_revenue")
        ),
    )
    return _add_user_day_metrics(totals)


def _add_user_day_metrics(totals: DataFrame) -> DataFrame:
    is_buyer = col("total_purchases") > 0
    return totals.select(
        "session_date",
        "user_id",
        "session_start_at",
        "session_end_at",
        seconds_between("session_start_at", "session_end_at").alias(
            "session_duration_seconds"
        ),
        *_SESSION_COUNTS,
        "total_session_revenue",
        is_buyer.alias("is_buyer"),
        (col("total_ad_clicks") > 0).alias("is_ad_traffic"),
        ((sum_columns(_SESSION_COUNTS) == 1) & ~is_buyer).alias("is_bounce"),
    )


def daily_product_performance(raw: RawTables) -> DataFrame:
    """Aggregate views, cart adds, purchases and revenue by day, location and viewed product.

    Views are the left side of the join. Sales with no view on the same day and in the same location are
    dropped, and a product viewed under two names has its sales counted under both; the revenue
    reconciliation measures both effects. The conversion rate is null, not 0, when there are no purchases.
    """
    views = (
        stage_events(raw, PAGE_VIEW)
        .groupBy(*PRODUCT_PERFORMANCE.key)
        .agg(count("*").alias("total_views"))
    )
    conversions = (
        union_staged_events(raw, (ADD_TO_CART, PURCHASE), *PRODUCT_DAY)
        .groupBy(*PRODUCT_DAY)
        .agg(
            count_events_of_type(ADD_TO_CART).alias("adds"),
            count_events_of_type(PURCHASE).alias("sales"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    return views.join(conversions, list(PRODUCT_DAY), "left").select(
        *views.columns,
        zeroifnull("adds").alias("total_adds"),
        zeroifnull("sales").alias("total_purchases"),
        zeroifnull("revenue").alias("daily_revenue"),
        (nullifzero("sales") / col("total_views")).alias("view_to_purchase_rate"),
    )


def sales_transactions(raw: RawTables) -> DataFrame:
    """Return one transaction per purchase event, including duplicates and nulls."""
    return stage_events(raw, PURCHASE).select(
        col("event_id").alias("transaction_id"),
        "user_id",
        col("occurred_at").alias("transaction_time"),
        "product_name",
        col("price").alias("revenue"),
        "location",
    )


def ad_campaigns(raw: RawTables) -> DataFrame:
    """Compute exact distinct counts of clicks and users by day, source, campaign and location.

    Spark shuffles distinct counts by the counted ID, so a dominant campaign does not cause skew.
    """
    return (
        stage_events(raw, AD_CLICK)
        .groupBy(col("date_key").alias("click_date"), *CAMPAIGN, "location")
        .agg(
            count_distinct("event_id").alias("total_clicks"),
            count_distinct("user_id").alias("unique_users_reached"),
        )
    )


@dataclass(frozen=True, kw_only=True)
class Mart(TableSpec):
    """Specification of a fact table: its build function, source event types and key.

    ``time_column`` provides the load watermark, and the sum of ``control_column`` is the table's checksum.
    """

    build: Callable[[RawTables], DataFrame]
    event_types: tuple[str, ...]
    key: tuple[str, ...]
    time_column: str
    control_column: str

    @property
    def is_daily(self) -> bool:
        """Whether the table has daily rather than event grain, so that a load must recompute whole days."""
        return self.dated_by is None


USER_SESSIONS = Mart(
    name="fct_user_sessions",
    schema="""session_date date, user_id string, session_start_at timestamp, session_end_at timestamp,
        session_duration_seconds bigint, total_page_views bigint, total_cart_adds bigint,
        total_purchases bigint, total_ad_clicks bigint, total_session_revenue double,
        is_buyer boolean, is_ad_traffic boolean, is_bounce boolean""",
    partition_by=("session_date",),
    build=user_sessions,
    event_types=EVENT_TYPES,
    key=("session_date", "user_id"),
    time_column="session_date",
    control_column="total_session_revenue",
)
PRODUCT_PERFORMANCE = Mart(
    name="fct_daily_product_performance",
    schema="""date_key date, location string, product_id string, product_name string, category string,
        total_views bigint, total_adds bigint, total_purchases bigint, daily_revenue double,
        view_to_purchase_rate double""",
    partition_by=("date_key",),
    build=daily_product_performance,
    event_types=PRODUCT_EVENT_TYPES,
    key=(*PRODUCT_DAY, "product_name", "category"),
    time_column="date_key",
    control_column="daily_revenue",
)
SALES_TRANSACTIONS = Mart(
    name="fct_sales_transactions",
    schema="""transaction_id string, user_id string, transaction_time timestamp, product_name string,
        revenue double, location string""",
    partition_by=("transaction_date",),
    dated_by="transaction_time",
    build=sales_transactions,
    event_types=(PURCHASE,),
    key=("transaction_id",),
    time_column="transaction_time",
    control_column="revenue",
)
AD_CAMPAIGNS = Mart(
    name="fct_ad_campaigns",
    schema="""click_date date, ad_source string, campaign_id string, location string,
        total_clicks bigint, unique_users_reached bigint""",
    partition_by=("click_date",),
    build=ad_campaigns,
    event_types=(AD_CLICK,),
    key=("click_date", *CAMPAIGN, "location"),
    time_column="click_date",
    control_column="total_clicks",
)
MARTS = (USER_SESSIONS, PRODUCT_PERFORMANCE, SALES_TRANSACTIONS, AD_CAMPAIGNS)
