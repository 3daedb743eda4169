"""Unsupervised bot detection using per-user anomaly scores.

Most users are human, so the population provides a baseline for each feature. Baselines are estimated from
quantiles, which are robust to bots regardless of how much traffic they generate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    ln,
    percentile_approx,
)

from shoplake.functions.columns import sum_columns
from shoplake.functions.times import DAY, MINUTE, period_index, utc_hour
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

# Features by group. Higher values are always more bot-like.
FEATURE_GROUPS = {
    "pace": ("peak_events_per_minute", "events_per_active_minute"),
    "breadth": ("peak_products_per_day", "products_per_active_day"),
    "timing": ("active_hours_per_day", "hours_of_day_seen"),
}
# Overall deviation that maps to a score of 0.5. Users at or above it are flagged as suspected bots.
BOT_DEVIATION_THRESHOLD = 5.0

_Z_OF_95TH_PERCENTILE = 1.645
# Without this floor, a near-constant feature would turn tiny differences into huge z-scores.
_MIN_LOG_SPREAD = 0.35


def build_user_features(raw: RawTables) -> DataFrame:
    """Build features for each known user, aggregating per day first. Duplicate events count once."""
    user_day_keys = ["user_id", "day"]
    events = (
        raw.events()
        .where(col("user_id").isNotNull())
        .withColumn("day", period_index("timestamp", DAY))
    )
    hour_bit = F.pow(2, utc_hour("timestamp")).cast("int")
    daily_activity = (
        events.groupBy(
            *user_day_keys,
            period_index("timestamp", MINUTE),
            hour_bit.alias("hour_bit"),
        )
        .agg(count_distinct("timestamp").alias("events"))
        .groupBy(*user_day_keys)
        .agg(
            F.sum("events").alias("events"),
            F.max("events").alias("peak"),
            count("*").alias("minutes"),
            bit_or("hour_bit").alias("hour_bits"),
        )
    )
    daily_product_counts = events.groupBy(*user_day_keys).agg(
        count_distinct("product_id").alias("products")
    )
    return (
        daily_activity.join(daily_product_counts, user_day_keys)
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            F.max("peak").alias("peak_events_per_minute"),
            (F.sum("events") / F.sum("minutes")).alias("events_per_active_minute"),
            F.max("products").alias("peak_products_per_day"),
            avg("products").alias("products_per_active_day"),
            avg(bit_count("hour_bits")).alias("active_hours_per_day"),
            bit_count(bit_or("hour_bits")).alias("hours_of_day_seen"),
        )
    )


def score_users(raw: RawTables) -> DataFrame:
    """Return each user's features, deviation from the baseline per feature group, and a ``bot_score`` from 0 to 1.

    A group's deviation is the mean robust z-score of its log-transformed features. Z-scores are
    clipped at zero, so activity below the median does not raise the score.
    """
    user_features = materialize(build_user_features(raw), "user-traits")
    log_features = {
        name: ln(greatest(name, lit(1)))
        for features in FEATURE_GROUPS.values()
        for name in features
    }
    quantiles = user_features.agg(
        *(
            percentile_approx(column, [0.5, 0.95]).alias(name)
            for name, column in log_features.items()
        )
    ).first()

    def clipped_z_score(feature: str) -> Column:
        median, p95 = quantiles[feature] or (0.0, 0.0)
        robust_std = max((p95 - median) / _Z_OF_95TH_PERCENTILE, _MIN_LOG_SPREAD)
        return greatest((log_features[feature] - median) / robust_std, lit(0))

    deviations = {
        f"{group}_deviation": sum_columns(map(clipped_z_score, features))
        / len(features)
        for group, features in FEATURE_GROUPS.items()
    }
    sum_of_squares = sum_columns(col(name) ** 2 for name in deviations)
    return (
        user_features.withColumns(deviations)
        .withColumn(
            "bot_score", 1 - F.pow(0.5, sum_of_squares / BOT_DEVIATION_THRESHOLD**2)
        )
        .withColumn("is_suspect", col("bot_score") >= 0.5)
    )
