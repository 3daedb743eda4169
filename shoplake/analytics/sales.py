"""Sales metrics for dashboards, computed directly from all raw purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    isnotnull,
    isnull,
    unix_date,
    when,
)

from shoplake.functions.measures import round_for_comparison, sum_or_zero
from shoplake.functions.times import utc_date, utc_week
from shoplake.operators.joins import lookup_join
from shoplake.operators.ranking import greatest_per_key, top_per_group
from shoplake.sources.raw import RawTables

_CUBE_DIMENSIONS = ("sale_week", "category", "location", "device")


def _get_purchases_with_week(raw: RawTables) -> DataFrame:
    return raw.purchases.withColumn("sale_week", utc_week("timestamp"))


def compute_revenue_trend(raw: RawTables) -> DataFrame:
    """Compute daily revenue with its 7-day moving average, running total and 7-day lag.

    The window functions run after aggregation, so they process only one row per calendar day.
    """

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("revenue").over(
            Window.orderBy("day_number").rangeBetween(start_offset, end_offset)
        )

    return (
        raw.purchases.groupBy(utc_date("timestamp").alias("sale_date"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
            sum_or_zero("price").alias("revenue"),
        )
        .withColumn("day_number", unix_date("sale_date"))
        .withColumns(
            {
                "revenue_7d_mean": sum_revenue_between(-6, 0) / 7,
                "running_revenue": sum_revenue_between(Window.unboundedPreceding, 0),
                "revenue_week_before": sum_revenue_between(-7, -7),
            }
        )
        .drop("day_number")
    )


def cube(raw: RawTables) -> DataFrame:
    """Aggregate orders, exact distinct buyers and revenue over all 16 groupings of week, category, location and device.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with week as the most significant bit. Purchases
    are pre-aggregated per buyer to avoid replicating a high-volume buyer's rows 16 times.
    """
    return (
        _get_purchases_with_week(raw)
        .groupBy(*_CUBE_DIMENSIONS, "user_id")
        .agg(count("*").alias("orders"), F.sum("price").alias("revenue"))
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("orders").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select("rolled_up", *_CUBE_DIMENSIONS, "order_count", "buyers", "revenue")
    )


def rank_regional_best_sellers(raw: RawTables, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per week and location, with their share of the group's units sold."""
    group_keys = ["sale_week", "location"]
    sales = (
        _get_purchases_with_week(raw)
        .where(col("product_id").isNotNull())
        .groupBy(*group_keys, "product_id")
        .agg(count("*").alias("units_sold"), sum_or_zero("price").alias("revenue"))
    )
    top_products = top_per_group(
        sales,
        group_keys,
        [round_for_comparison("revenue").desc(), "product_id"],
        top_n,
        "sales_rank",
    )
    group_totals = sales.groupBy(*group_keys).agg(
        F.sum("units_sold").alias("all_units")
    )
    unit_share = (col("units_sold") / col("all_units")).alias("unit_share")
    return lookup_join(top_products, group_totals, group_keys).select(
        *group_keys, "sales_rank", "product_id", "units_sold", "revenue", unit_share
    )


def compute_net_revenue(raw: RawTables, refunds: DataFrame) -> DataFrame:
    """Compute revenue net of refunds by sale date, plus total and unmatched refunds by payment date.

    Purchases and refunds are deduplicated by id, keeping the latest stored record. Refunds are aggregated per
    purchase before the join, so a placeholder id such as 'unknown' yields one row per day however often it occurs.
    """
    purchases = raw.purchases.select("event_id", "stored_at", "timestamp", "price")
    has_id = isnotnull("event_id")
    deduped_purchases = greatest_per_key(
        purchases.where(has_id), ["event_id"], ["stored_at", "timestamp", "price"]
    )
    sales = deduped_purchases.select(
        "event_id", utc_date("timestamp").alias("sold_on"), "price"
    )
    daily_refunds = (
        greatest_per_key(
            refunds,
            ["refund_id"],
            ["stored_at", "timestamp", "amount", "purchase_event_id"],
        )
        .groupBy(
            col("purchase_event_id").alias("event_id"),
            utc_date("timestamp").alias("paid_on"),
        )
        .agg(sum_or_zero("amount").alias("amount"))
    )
    refunds_per_purchase = daily_refunds.groupBy("event_id").agg(
        F.sum("amount").alias("refunded")
    )
    sales_without_id = purchases.where(~has_id).select(
        utc_date("timestamp").alias("sold_on"), "price"
    )
    refund_payments = daily_refunds.join(sales, "event_id", "left").select(
        "paid_on", "amount", when(isnull("sold_on"), col("amount")).alias("unmatched")
    )
    gross = round_for_comparison(sum_or_zero("price"))
    refunded = round_for_comparison(sum_or_zero("refunded"))
    return (
        sales.join(refunds_per_purchase, "event_id", "left")
        .unionByName(sales_without_id, allowMissingColumns=True)
        .unionByName(refund_payments, allowMissingColumns=True)
        .groupBy(coalesce("sold_on", "paid_on").alias("date_key"))
        .agg(
            count("sold_on").alias("order_count"),
            count("refunded").alias("refunded_orders"),
            gross.alias("gross_revenue"),
            refunded.alias("refunded_amount"),
            (gross - refunded).alias("net_revenue"),
            round_for_comparison(sum_or_zero("amount")).alias("refunds_paid"),
            round_for_comparison(sum_or_zero("unmatched")).alias("unmatched_amount"),
        )
    )
