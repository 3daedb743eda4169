"""Predict each known user's purchase probability and revenue over a forecast horizon.

The model is trained on user features as of one horizon before the split, with labels from the period
that follows. It is then applied to the same features computed as of the split.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    least,
    lit,
    log1p,
    sign,
    try_divide,
    when,
    zeroifnull,
)

from shoplake.functions.measures import (
    count_events_of_type,
    is_event_type,
    purchase_revenue,
    sum_if,
)
from shoplake.functions.times import DAY, timestamp_literal, period_index
from shoplake.learning.classifier import fit_classifier
from shoplake.schema import ADD_TO_CART, PURCHASE
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

# Time constant for the exponential decay of activity, which keeps features comparable as history grows.
_DECAY_DAYS = 28
# Number of orders at which a user's average order value has the same weight as the global average.
_PRIOR_ORDERS = 3


def forecast_value(
    raw: RawTables, split: datetime, horizon_days: int = 14
) -> DataFrame:
    """Return predictions and actuals over the horizon for each user seen before ``split``.

    Predicted revenue is purchase probability times expected spend: the user's average order value, shrunk
    towards the global average, times an order count that grows with their recent orders. The result is
    calibrated on the horizon before the split.
    """
    snapshots = materialize(
        build_user_snapshots(raw, split, horizon_days), "user-states"
    )
    train_df = snapshots.where(col("days_back") > 0)
    test_df = snapshots.where(col("days_back") == 0)
    predict = fit_classifier(train_df, col("actual_orders") > 0, _feature_columns())

    orders = col("recent_orders")
    spend = col("recent_spent")
    (global_order_value,) = test_df.agg(
        zeroifnull(try_divide(F.sum(spend), F.sum(orders)))
    ).first()
    order_value = (spend + _PRIOR_ORDERS * global_order_value) / (
        orders + _PRIOR_ORDERS
    )
    expected_revenue = (
        col("buy_probability") * order_value * (1 + orders * horizon_days / _DECAY_DAYS)
    )
    (calibration,) = (
        predict(train_df, "buy_probability")
        .agg(try_divide(F.sum("actual_spent"), F.sum(expected_revenue)))
        .first()
    )
    return predict(test_df, "buy_probability").select(
        "user_id",
        "past_revenue",
        "actual_orders",
        "actual_revenue",
        "buy_probability",
        (expected_revenue * (calibration or 1)).alias("predicted_revenue"),
    )


def _feature_columns() -> dict[str, Column]:
    capped_tenure_days = least("days_since_first", lit(_DECAY_DAYS))
    return {
        "active_days": log1p("active_days"),
        "cart_days": log1p("cart_days"),
        "order_days": log1p("order_days"),
        "recency": log1p("days_since_last"),
        "returned": col("days_since_first") > col("days_since_last"),
        "habit": col("active_days") / (capped_tenure_days + 7),
    }


def _aggregate_daily_activity(
    raw: RawTables, split: datetime, horizon_days: int
) -> DataFrame:
    """Aggregate activity per user and ``day`` offset from the split. ``spent`` sums only positive, finite prices."""
    is_valid_purchase = (
        is_event_type(PURCHASE) & (col("price") > 0) & (col("price") < float("inf"))
    )
    return (
        raw.events()
        .where(
            col("user_id").isNotNull()
            & (col("timestamp") < timestamp_literal(split + horizon_days * DAY))
        )
        .groupBy("user_id", period_index("timestamp", DAY, origin=split).alias("day"))
        .agg(
            count_events_of_type(ADD_TO_CART).alias("carts"),
            count_events_of_type(PURCHASE).alias("orders"),
            purchase_revenue().alias("revenue"),
            sum_if(is_valid_purchase, "price").alias("spent"),
        )
    )


def build_user_snapshots(
    raw: RawTables, split: datetime, horizon_days: int
) -> DataFrame:
    """Build user features as of ``days_back`` (0 or the horizon) before the split, with actuals for the next horizon."""
    age_days = col("age")
    is_before_snapshot = age_days > 0

    def decayed_sum(amount: Column) -> Column:
        return sum_if(is_before_snapshot, amount * exp(-age_days / _DECAY_DAYS))

    return (
        _aggregate_daily_activity(raw, split, horizon_days)
        .withColumn("days_back", explode(lit([0, horizon_days])))
        .withColumn("age", -col("day") - col("days_back"))
        .where(age_days > -horizon_days)
        .groupBy("user_id", "days_back")
        .agg(
            F.min(when(is_before_snapshot, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            decayed_sum(lit(1)).alias("active_days"),
            decayed_sum(sign("carts")).alias("cart_days"),
            decayed_sum(sign("orders")).alias("order_days"),
            decayed_sum(col("orders")).alias("recent_orders"),
            decayed_sum(col("spent")).alias("recent_spent"),
            sum_if(is_before_snapshot, "revenue").alias("past_revenue"),
            *(
                sum_if(~is_before_snapshot, name).alias(f"actual_{name}")
                for name in ("orders", "revenue", "spent")
            ),
        )
        .where(col("days_since_last").isNotNull())
    )
