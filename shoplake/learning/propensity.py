"""Purchase propensity: predict at a session's first cart add whether the session will convert."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from shoplake.functions.measures import is_event_type
from shoplake.functions.times import timestamp_literal
from shoplake.learning.classifier import fit_classifier
from shoplake.operators.joins import lookup_join, hot_key_lookup_join
from shoplake.operators.skew import build_hot_key_filter
from shoplake.operators.timeline import with_running_aggregates
from shoplake.schema import AD_CLICK, PAGE_VIEW, PURCHASE, UNKNOWN_SOURCE
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize


def score_carts(raw: RawTables, catalog: DataFrame, split: datetime) -> DataFrame:
    """Train on sessions whose first cart add precedes ``split`` and predict a ``score`` for the rest."""
    examples = materialize(build_cart_examples(raw, catalog), "cart-cases")
    is_train = col("decided_at") < timestamp_literal(split)
    predict = fit_classifier(
        examples.where(is_train), col("purchased"), _feature_columns()
    )
    return predict(examples.where(~is_train), "score").select(
        "session_id", "decided_at", "purchased", "score"
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Counts are capped so that bots do not outweigh loyal customers."""
    orders = col("earlier_orders")
    carts = col("earlier_carts")
    discount = 1 - try_divide("price", "list_price")
    return {
        "device": col("device"),
        "ad_source": col("ad_source"),
        "views": least("views", lit(8)).cast("string"),
        "price": log1p(coalesce("list_price", "price")),
        "discount": least(greatest(discount, lit(0)), lit(0.5)),
        "earlier_orders": log1p(least(orders, lit(20))),
        "earlier_carts": log1p(least(carts, lit(20))),
        "earlier_conversion": least((orders + 1) / (carts + 2), lit(1)) - 0.5,
    }


def build_cart_examples(raw: RawTables, catalog: DataFrame) -> DataFrame:
    """Build one example per session with a cart add: features as of the first add, and the ``purchased`` label.

    To prevent label leakage, user history is point-in-time and excludes the session's own purchases,
    even those timestamped before the cart add because of clock skew.
    """
    first_add = F.min(
        struct(
            col("timestamp").alias("decided_at"),
            "user_id",
            "device",
            "product_id",
            "price",
        )
    )
    first_cart_adds = materialize(
        raw.cart_adds.where(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(first_add.alias("first"))
        .select("session_id", "first.*"),
        "cart-decisions",
    )
    session_features = first_cart_adds.join(
        _build_visit_features(raw, first_cart_adds), "session_id", "left"
    )
    return (
        lookup_join(
            session_features,
            _build_user_history(raw, first_cart_adds),
            ["user_id", "decided_at"],
            "left",
        )
        .join(
            catalog.select("product_id", col("price").alias("list_price")),
            "product_id",
            "left",
        )
        .fillna(
            {
                "purchased": False,
                "views": 0,
                "own_orders": 0,
                "orders_so_far": 0,
                "carts_so_far": 1,
            }
        )
        .select(
            "session_id",
            "decided_at",
            "purchased",
            "device",
            "ad_source",
            "price",
            "list_price",
            "views",
            (col("carts_so_far") - 1).alias("earlier_carts"),
            (col("orders_so_far") - col("own_orders")).alias("earlier_orders"),
        )
    )


def _build_visit_features(raw: RawTables, first_cart_adds: DataFrame) -> DataFrame:
    """Compute each session's purchase label, plus its views, ad source and user's orders up to the first cart add."""
    is_within_cutoff = col("timestamp") <= col("decided_at")
    session_cutoffs = first_cart_adds.select(
        "session_id", "decided_at", col("user_id").alias("decider")
    )
    ad_source = when(
        is_within_cutoff & is_event_type(AD_CLICK),
        coalesce("ad_source", lit(UNKNOWN_SOURCE)),
    )
    events = raw.events(AD_CLICK, PAGE_VIEW, PURCHASE).withColumn(
        "buyer", when(is_event_type(PURCHASE), col("user_id"))
    )
    return (
        hot_key_lookup_join(events, session_cutoffs, ["session_id"])
        .groupBy("session_id")
        .agg(
            bool_or(is_event_type(PURCHASE)).alias("purchased"),
            count_if(is_within_cutoff & is_event_type(PAGE_VIEW)).alias("views"),
            F.min(ad_source).alias("ad_source"),
            count_if(is_within_cutoff & (col("buyer") == col("decider"))).alias(
                "own_orders"
            ),
        )
    )


def _build_user_history(raw: RawTables, first_cart_adds: DataFrame) -> DataFrame:
    """Compute each user's running cart and order counts as of each session's first cart add."""
    carts = first_cart_adds.select("user_id", "decided_at", lit(True).alias("is_cart"))
    events = carts.union(
        raw.purchases.select("user_id", "timestamp", lit(False))
    ).where(col("user_id").isNotNull())
    event_counts = events.groupBy("user_id", "decided_at").agg(
        count_if("is_cart").alias("carts"), count_if(~col("is_cart")).alias("orders")
    )
    totals = {"carts_so_far": col("carts"), "orders_so_far": col("orders")}
    history = with_running_aggregates(
        event_counts,
        "user_id",
        "decided_at",
        build_hot_key_filter(events, "user_id"),
        F.sum,
        totals,
    )
    return history.where(col("carts") > 0)
