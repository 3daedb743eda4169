"""Machine learning queries run on a snapshot. Predictive models are trained before a time split and evaluated after it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.learning import (
    bots,
    clusters,
    propensity,
    recommendations,
    traffic,
    value,
)
from shoplake.sources.snapshot import product_catalog, raw_tables

TRAIN_TEST_SPLIT_TIME = datetime(2026, 1, 19, tzinfo=UTC)
FORECAST_START = datetime(2026, 1, 26, tzinfo=UTC)


def purchase_propensity(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_SPLIT_TIME
) -> DataFrame:
    """Predict the purchase probability of each session whose first cart add is at or after the split."""
    return propensity.score_carts(
        raw_tables(spark, data_dir), product_catalog(spark, data_dir), split
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_SPLIT_TIME
) -> DataFrame:
    """Recommend ten unseen catalog products for each user."""
    return recommendations.recommend(
        raw_tables(spark, data_dir), product_catalog(spark, data_dir), split
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_SPLIT_TIME
) -> DataFrame:
    """Predict each known user's purchase probability and revenue for the 14 days starting at the split."""
    return value.forecast_value(raw_tables(spark, data_dir), split)


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast one week of hourly page views per location."""
    return traffic.forecast_week(raw_tables(spark, data_dir), start)


def shopper_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity."""
    return clusters.segment_users(raw_tables(spark, data_dir))


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how bot-like each user's event rate, product breadth and active hours are."""
    return bots.score_users(raw_tables(spark, data_dir))
