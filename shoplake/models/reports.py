"""The five business reports, each rebuilt in full from one mart or from the staged page views."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    avg,
    col,
    count,
    dayofweek,
    desc,
    element_at,
    lit,
    rank,
    try_divide,
    when,
)

from shoplake.functions.columns import ColumnOrName
from shoplake.functions.measures import round_for_comparison, share_of
from shoplake.functions.times import utc_date, utc_hour
from shoplake.models.marts import PRODUCT_PERFORMANCE, USER_SESSIONS, Mart
from shoplake.sources.warehouse import TableSpec

# Exclusive lifetime revenue thresholds for the VIP and Regular segments, and the row limit of the LTV report.
VIP_REVENUE = 500
REGULAR_REVENUE = 100
TOP_CUSTOMERS = 1000

_WEEKDAYS = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def customer_segment(revenue: ColumnOrName) -> Column:
    """Map lifetime revenue to a customer segment. Null revenue falls in the lowest segment."""
    amount = round_for_comparison(revenue)
    return (
        when(amount > VIP_REVENUE, "VIP")
        .when(amount > REGULAR_REVENUE, "Regular")
        .otherwise("One-Time")
    )


def user_engagement(sessions: DataFrame) -> DataFrame:
    """Compute the daily bounce rate and average session duration in seconds for buyers, non-buyers and all users."""
    is_buyer = col("is_buyer")
    duration = col("session_duration_seconds")
    return sessions.groupBy("session_date").agg(
        share_of("is_bounce").alias("bounce_rate"),
        avg(when(is_buyer, duration)).alias("avg_time_buyers"),
        avg(when(~is_buyer, duration)).alias("avg_time_browsers"),
        avg(duration).alias("avg_time_overall"),
    )


def top_products(performance: DataFrame) -> DataFrame:
    """Compute units sold, revenue and average price per product name and category."""
    return (
        performance.groupBy("product_name", "category")
        .agg(
            F.sum("total_purchases").alias("units_sold"),
            F.sum("daily_revenue").alias("total_revenue"),
        )
        .withColumn("avg_price_point", try_divide("total_revenue", "units_sold"))
    )


def regional_performance(performance: DataFrame) -> DataFrame:
    """Compute page views, revenue and revenue per view for each location."""
    return (
        performance.groupBy("location")
        .agg(
            F.sum("total_views").alias("traffic"),
            F.sum("daily_revenue").alias("total_revenue"),
        )
        .withColumn("revenue_per_view", try_divide("total_revenue", "traffic"))
    )


def _lifetime_revenue_order() -> list[Column]:
    return [round_for_comparison("lifetime_revenue").desc(), asc("user_id")]


def customer_ltv(sessions: DataFrame, top: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the ``top`` buyers by lifetime revenue. ``first_seen_date`` is the date of the first purchase."""
    return (
        sessions.where("is_buyer")
        .groupBy("user_id")
        .agg(
            F.min("session_date").alias("first_seen_date"),
            F.sum("total_purchases").alias("lifetime_orders"),
            F.sum("total_session_revenue").alias("lifetime_revenue"),
        )
        .orderBy(_lifetime_revenue_order())
        .limit(top)
        .withColumn(
            "avg_order_value", try_divide("lifetime_revenue", "lifetime_orders")
        )
        .withColumn("customer_segment", customer_segment("lifetime_revenue"))
    )


def peak_traffic_hours(page_views: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and rank page views by UTC weekday and hour. The unpartitioned window has at most 168 hours to rank.

    Each row counts as one view, unless ``weight`` names a column of view counts to sum.
    """
    weekday = dayofweek(utc_date("occurred_at"))
    hour = utc_hour("occurred_at")
    return (
        page_views.groupBy(weekday.alias("weekday"), hour.alias("hour_of_day"))
        .agg((F.sum(weight) if weight else count("*")).alias("total_events"))
        .select(
            element_at(lit(_WEEKDAYS), col("weekday")).alias("day_name"),
            "hour_of_day",
            "total_events",
            rank().over(Window.orderBy(desc("total_events"))).alias("traffic_rank"),
        )
    )


@dataclass(frozen=True, kw_only=True)
class Report(TableSpec):
    """Specification of a report table. ``source`` is its upstream mart, or None for the staged page views.

    Row order is not preserved in storage, so readers sort by ``order``. The sum of ``control_column`` is
    the table's checksum.
    """

    build: Callable[..., DataFrame]
    source: Mart | None
    order: Callable[[], list[Column]]
    control_column: str


USER_ENGAGEMENT = Report(
    name="rpt_user_engagement",
    schema="""session_date date, bounce_rate double, avg_time_buyers double, avg_time_browsers double,
        avg_time_overall double""",
    build=user_engagement,
    source=USER_SESSIONS,
    order=lambda: [desc("session_date")],
    control_column="bounce_rate",
)
TOP_PRODUCTS = Report(
    name="rpt_top_products",
    schema="product_name string, category string, units_sold bigint, total_revenue double, avg_price_point double",
    build=top_products,
    source=PRODUCT_PERFORMANCE,
    order=lambda: [desc("total_revenue")],
    control_column="total_revenue",
)
REGIONAL_PERFORMANCE = Report(
    name="rpt_regional_performance",
    schema="location string, traffic bigint, total_revenue double, revenue_per_view double",
    build=regional_performance,
    source=PRODUCT_PERFORMANCE,
    order=lambda: [desc("total_revenue")],
    control_column="traffic",
)
CUSTOMER_LTV = Report(
    name="rpt_customer_ltv",
    schema="""user_id string, first_seen_date date, lifetime_orders bigint, lifetime_revenue double,
        avg_order_value double, customer_segment string""",
    build=customer_ltv,
    source=USER_SESSIONS,
    order=_lifetime_revenue_order,
    control_column="lifetime_revenue",
)
PEAK_TRAFFIC_HOURS = Report(
    name="rpt_peak_traffic_hours",
    schema="day_name string, hour_of_day int, total_events bigint, traffic_rank int",
    build=peak_traffic_hours,
    source=None,
    order=lambda: [array_position(lit(_WEEKDAYS), col("day_name")), asc("hour_of_day")],
    control_column="total_events",
)
REPORTS = (
    USER_ENGAGEMENT,
    TOP_PRODUCTS,
    REGIONAL_PERFORMANCE,
    CUSTOMER_LTV,
    PEAK_TRAFFIC_HOURS,
)
