"""Audits that explain discrepancies between the lake, the marts and booked revenue."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from shoplake.functions.columns import alias_columns
from shoplake.functions.measures import purchase_revenue, sum_or_zero, sum_if
from shoplake.functions.times import DAY, seconds_between, shift_timestamp, utc_date
from shoplake.models.marts import (
    AD_CAMPAIGNS,
    PRODUCT_DAY,
    PRODUCT_PERFORMANCE,
    SALES_TRANSACTIONS,
    USER_SESSIONS,
    Mart,
)
from shoplake.models.staging import stage_events
from shoplake.operators.quantiles import exact_quantiles
from shoplake.schema import (
    AD_CLICK,
    DATE_PARTITION_COLUMNS,
    EVENT_TYPES,
    PAGE_VIEW,
    PURCHASE,
)
from shoplake.sources.folders import date_parts
from shoplake.sources.lake import dedup_id
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

# The event types that produce rows in each mart and therefore advance its incremental load watermark.
_WATERMARK_EVENT_TYPES = {
    USER_SESSIONS: EVENT_TYPES,
    PRODUCT_PERFORMANCE: (PAGE_VIEW,),
    AD_CAMPAIGNS: (AD_CLICK,),
    SALES_TRANSACTIONS: (PURCHASE,),
}
_DELAY_QUANTILES = {
    "p50_seconds": Fraction(1, 2),
    "p95_seconds": Fraction(95, 100),
    "p99_seconds": Fraction(99, 100),
    "max_seconds": Fraction(1),
}


def audit_partitions(raw: RawTables) -> DataFrame:
    """Report freshness and counts of total, duplicate, misdated, late and early rows per lake partition."""
    stored_at = col("stored_at")
    is_misdated = struct(*alias_columns(date_parts(utc_date("timestamp")))) != struct(
        *DATE_PARTITION_COLUMNS
    )
    return (
        raw.events()
        .groupBy("event_type", *DATE_PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            (count("*") - count_distinct(dedup_id())).alias("surplus_rows"),
            count_if(is_misdated).alias("off_date_rows"),
            count_if(stored_at > shift_timestamp("timestamp", DAY)).alias("late_rows"),
            count_if(stored_at < col("timestamp")).alias("early_rows"),
            F.max(stored_at).alias("last_stored_at"),
        )
    )


def arrival_delays(raw: RawTables) -> DataFrame:
    """Compute exact quantiles of ingestion latency, in seconds, per arrival date.

    Use them to spot outages and to choose ``late_days`` for incremental loads.
    """
    delays = raw.events().select(
        utc_date("stored_at").alias("arrival_date"),
        seconds_between("timestamp", "stored_at").alias("delay"),
    )
    return exact_quantiles(delays, ["arrival_date"], "delay", _DELAY_QUANTILES)


def _watermarks_by_arrival_date(arrivals: DataFrame) -> DataFrame:
    """Return each mart's watermark at the start of each ``arrival_date``, in a column named after the mart.

    The window is unpartitioned, but covers only one row per day of lake history.
    """
    max_event_times = {
        mart.name: F.max(when(col("event_type").isin(*event_types), col("newest")))
        for mart, event_types in _WATERMARK_EVENT_TYPES.items()
    }
    prior_days_window = Window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        arrivals.groupBy("arrival_date")
        .agg(*alias_columns(max_event_times))
        .withColumns(
            {name: F.max(name).over(prior_days_window) for name in max_event_times}
        )
    )


def find_events_missed_by_nightly_loads(raw: RawTables) -> DataFrame:
    """Report the event counts and revenue that incremental loads at UTC midnight would miss for each mart.

    Daily marts miss entire dates, so counts by arrival date and event date are sufficient. Only the
    sales mart uses a timestamp watermark, which requires a second scan of the purchases.
    """
    date_columns = {
        "arrival_date": utc_date("stored_at"),
        "event_date": utc_date("timestamp"),
    }
    arrivals = materialize(
        raw.events()
        .groupBy(*alias_columns(date_columns), "event_type")
        .agg(
            count("*").alias("rows"),
            purchase_revenue().alias("revenue"),
            F.max("timestamp").alias("newest"),
        ),
        "arrivals",
    )
    watermarks = _watermarks_by_arrival_date(arrivals)

    def name_if_missed(mart: Mart) -> Column:
        is_before_watermark = col("event_date") < utc_date(mart.name)
        return when(
            col("event_type").isin(*mart.event_types) & is_before_watermark, mart.name
        )

    daily_marts = array_compact(
        array(
            *(name_if_missed(mart) for mart in _WATERMARK_EVENT_TYPES if mart.is_daily)
        )
    )
    missed_daily_counts = arrivals.join(watermarks, "arrival_date").select(
        explode(daily_marts).alias("table_name"), "event_date", "rows", "revenue"
    )
    missed_sales = (
        raw.purchases.withColumns(date_columns)
        .join(watermarks, "arrival_date")
        .where(col("timestamp") <= col(SALES_TRANSACTIONS.name))
        .select(lit(SALES_TRANSACTIONS.name), "event_date", lit(1), "price")
    )
    return (
        missed_daily_counts.union(missed_sales)
        .groupBy("table_name", "event_date")
        .agg(
            F.sum("rows").alias("missed_rows"),
            sum_or_zero("revenue").alias("missed_revenue"),
        )
    )


def reconcile_revenue(raw: RawTables) -> DataFrame:
    """Reconcile each day's sales revenue with the revenue in the daily product table.

    That table omits a purchase if its product has no matching page view that day, and otherwise counts
    it once for each name and category the product was viewed under.
    """
    viewed_products = (
        stage_events(raw, PAGE_VIEW).select(*PRODUCT_PERFORMANCE.key).distinct()
    )
    listings = viewed_products.groupBy(*PRODUCT_DAY).agg(count("*").alias("listings"))
    sales = (
        stage_events(raw, PURCHASE)
        .groupBy(*PRODUCT_DAY)
        .agg(count("*").alias("orders"), sum_or_zero("price").alias("revenue"))
    )
    listing_count = col("listings")
    revenue = col("revenue")
    is_unmatched = listing_count.isNull()
    has_fanout = listing_count > 1
    return (
        sales.join(listings, list(PRODUCT_DAY), "left")
        .groupBy("date_key")
        .agg(
            F.sum("orders").alias("purchases"),
            sum_if(is_unmatched, "orders").alias("unmatched_purchases"),
            sum_if(has_fanout, "orders").alias("multiplied_purchases"),
            sum_or_zero(revenue).alias("sales_revenue"),
            sum_or_zero(listing_count * revenue).alias("product_revenue"),
            sum_if(is_unmatched, revenue).alias("lost_revenue"),
            sum_if(has_fanout, (listing_count - 1) * revenue).alias("extra_revenue"),
        )
    )
