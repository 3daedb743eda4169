"""Build each model independently from a snapshot. Tables are written to a fresh warehouse and read back."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.models import dimensions, marts, reports, staging
from shoplake.schema import AD_CLICK, ADD_TO_CART, PAGE_VIEW, PURCHASE
from shoplake.sources import snapshot
from shoplake.sources.warehouse import Warehouse


def _build_and_store_mart(
    mart: marts.Mart, spark: SparkSession, data_dir: str
) -> DataFrame:
    return Warehouse.fresh(spark).store(
        mart, mart.build(snapshot.raw_tables(spark, data_dir))
    )


def _build_and_store_report(
    report: reports.Report, spark: SparkSession, data_dir: str
) -> DataFrame:
    raw = snapshot.raw_tables(spark, data_dir)
    source = (
        report.source.build(raw)
        if report.source
        else staging.stage_events(raw, PAGE_VIEW)
    )
    return (
        Warehouse.fresh(spark)
        .store(report, report.build(source))
        .orderBy(report.order())
    )


def stg_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of page views."""
    return staging.create_view(snapshot.raw_tables(spark, data_dir), PAGE_VIEW)


def stg_add_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of cart adds."""
    return staging.create_view(snapshot.raw_tables(spark, data_dir), ADD_TO_CART)


def stg_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of purchases."""
    return staging.create_view(snapshot.raw_tables(spark, data_dir), PURCHASE)


def stg_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of ad clicks."""
    return staging.create_view(snapshot.raw_tables(spark, data_dir), AD_CLICK)


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four staging views into one activity log with user, event type, time and revenue."""
    return staging.stage_user_activity(snapshot.raw_tables(spark, data_dir))


def fct_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity per day."""
    return _build_and_store_mart(marts.USER_SESSIONS, spark, data_dir)


def fct_daily_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, cart adds, purchases and revenue per day, location and product."""
    return _build_and_store_mart(marts.PRODUCT_PERFORMANCE, spark, data_dir)


def fct_sales_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one transaction per purchase event."""
    return _build_and_store_mart(marts.SALES_TRANSACTIONS, spark, data_dir)


def fct_ad_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks and users reached per day, source, campaign and location."""
    return _build_and_store_mart(marts.AD_CAMPAIGNS, spark, data_dir)


def rpt_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounce rate and average session duration per day, newest first."""
    return _build_and_store_report(reports.USER_ENGAGEMENT, spark, data_dir)


def rpt_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per product name and category, highest revenue first."""
    return _build_and_store_report(reports.TOP_PRODUCTS, spark, data_dir)


def rpt_regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and revenue per location, highest revenue first."""
    return _build_and_store_report(reports.REGIONAL_PERFORMANCE, spark, data_dir)


def rpt_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 buyers by lifetime revenue."""
    return _build_and_store_report(reports.CUSTOMER_LTV, spark, data_dir)


def rpt_peak_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views by weekday and hour, starting with Sunday."""
    return _build_and_store_report(reports.PEAK_TRAFFIC_HOURS, spark, data_dir)


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events enriched with product catalog attributes."""
    return dimensions.enrich_with_catalog(
        snapshot.raw_tables(spark, data_dir), snapshot.product_catalog(spark, data_dir)
    )


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD type 2 history of each product's name, category and price."""
    history = dimensions.build_product_history(snapshot.raw_tables(spark, data_dir))
    return Warehouse.fresh(spark).store(dimensions.PRODUCT_HISTORY, history)
