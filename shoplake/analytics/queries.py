"""Entry points for running the analytics queries against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics import (
    attribution,
    customers,
    products,
    sales,
    sketches,
    traffic,
    visits,
)
from shoplake.models.marts import user_sessions
from shoplake.sources.snapshot import ad_spend, raw_tables, refunds
from shoplake.sources.warehouse import Warehouse


def visit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build visit facts by session id, including the funnel stage each visit reached."""
    return visits.build_visit_facts(raw_tables(spark, data_dir))


def journey_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of visits by outcome: ad click only, browsing, cart abandonment or purchase."""
    return visits.journey_mix(visits.build_visit_facts(raw_tables(spark, data_dir)))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per product at each step of the ordered view, add-to-cart and purchase funnel."""
    return visits.compute_product_funnel(raw_tables(spark, data_dir))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    return visits.sessionize_by_inactivity(raw_tables(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were added to a cart and not purchased afterwards."""
    return visits.find_open_carts(raw_tables(spark, data_dir))


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event type sequences that users follow within a day."""
    return visits.count_daily_paths(raw_tables(spark, data_dir))


def buyer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's lifetime metrics and segment."""
    return customers.compute_buyer_metrics(raw_tables(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to first purchase by cohort week and whether the user was acquired through an ad."""
    return customers.compute_time_to_first_purchase(raw_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by week for each weekly cohort."""
    return customers.compute_weekly_retention(raw_tables(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, 7-day and 28-day active users."""
    return customers.count_active_users(raw_tables(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) scores."""
    return customers.compute_rfm_scores(raw_tables(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user id to an identity resolved through shared sessions."""
    return customers.resolve_identities(raw_tables(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its moving average and running total."""
    return sales.compute_revenue_trend(raw_tables(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net revenue, refunds paid and unmatched refunds."""
    return sales.compute_net_revenue(
        raw_tables(spark, data_dir), refunds(spark, data_dir)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by week, category, location and device, with all subtotals."""
    return sales.cube(raw_tables(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each week and location."""
    return sales.rank_regional_best_sellers(raw_tables(spark, data_dir))


def ad_vs_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ad-driven and organic traffic by day."""
    return attribution.compare_ad_and_non_ad_traffic(
        user_sessions(raw_tables(spark, data_dir))
    )


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click within a 7-day lookback window."""
    return attribution.attribute_last_click(raw_tables(spark, data_dir))


def campaign_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's clicks and its orders and revenue under last-click attribution."""
    return attribution.campaign_returns(raw_tables(spark, data_dir))


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's ROI from last-click revenue and ad spend."""
    return attribution.compute_return_on_ad_spend(
        raw_tables(spark, data_dir), ad_spend(spark, data_dir)
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's credit under linear attribution with a 7-day lookback window."""
    return attribution.attribute_linear(raw_tables(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad source's removal effect on first-purchase probability."""
    return attribution.attribute_markov(raw_tables(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten co-viewed products, ranked by shared viewers."""
    return products.find_co_viewed_products(raw_tables(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products from add-to-cart and purchase events."""
    return products.find_frequent_itemsets(raw_tables(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank from user transitions between product pages."""
    return products.compute_product_pagerank(raw_tables(spark, data_dir))


def suspect_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-days with page view bursts that suggest bot traffic."""
    return traffic.detect_bursts(raw_tables(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views and flag spikes and drops relative to the baseline."""
    return traffic.detect_hourly_anomalies(raw_tables(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of ad sources."""
    return sketches.estimate_audience_overlap(raw_tables(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily time spent."""
    return sketches.estimate_time_spent_quantiles(
        user_sessions(raw_tables(spark, data_dir))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, sessions and products that account for at least 1% of all page views."""
    return sketches.find_heavy_hitters(raw_tables(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily reach summaries per campaign and use them to estimate daily, weekly and overall reach."""
    summaries = sketches.build_daily_reach_summaries(raw_tables(spark, data_dir))
    return sketches.estimate_reach(
        Warehouse.fresh(spark).store(sketches.REACH_SUMMARIES, summaries)
    )
