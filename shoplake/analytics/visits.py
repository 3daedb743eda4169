"""Visit-level analytics: funnels, sessionization, event paths and open carts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lag,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    unix_micros,
    when,
)

from shoplake.functions.measures import (
    count_events_of_type,
    is_event_type,
    latest_non_null,
    purchase_revenue,
    share_of,
)
from shoplake.functions.times import (
    DAY,
    MINUTE,
    duration_micros,
    period_index,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from shoplake.operators.joins import hot_key_lookup_join
from shoplake.operators.skew import build_hot_key_filter
from shoplake.schema import AD_CLICK, ADD_TO_CART, EVENT_TYPES, PAGE_VIEW, PURCHASE
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

# Maps the furthest funnel step a visit reached to its journey type, ordered from the last step to the first.
JOURNEY_TYPES = {
    PURCHASE: "purchase",
    ADD_TO_CART: "cart_abandon",
    PAGE_VIEW: "browse",
    AD_CLICK: "ad_click_only",
}


def build_visit_facts(raw: RawTables) -> DataFrame:
    """Build one row per ``session_id``, without splitting visits at midnight.

    Uses the latest non-null ``user_id``, because guests can sign in during a visit.
    """
    started_at = F.min("timestamp")
    ended_at = F.max("timestamp")
    journey_type = coalesce(
        *(
            when(count_events_of_type(step) > 0, journey)
            for step, journey in JOURNEY_TYPES.items()
        )
    )
    return (
        raw.events()
        .where(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            latest_non_null("user_id", "timestamp")["value"].alias("user_id"),
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            seconds_between(started_at, ended_at).alias("duration_seconds"),
            (utc_date(started_at) != utc_date(ended_at)).alias("spans_midnight"),
            count("*").alias("event_count"),
            purchase_revenue().alias("revenue"),
            (count_events_of_type(AD_CLICK) > 0).alias("from_ad"),
            journey_type.alias("journey_type"),
        )
    )


def journey_mix(visit_facts: DataFrame) -> DataFrame:
    """Compute the shares of each journey type, ad-driven visits and overnight visits per start date.

    Takes the output of :func:`build_visit_facts`. The mix is normally stable, so a sudden shift suggests
    that the front end stopped sending an event type.
    """
    return visit_facts.groupBy(utc_date("started_at").alias("visit_date")).agg(
        count("*").alias("visits"),
        *(
            share_of(col("journey_type") == journey).alias(f"{journey}_share")
            for journey in JOURNEY_TYPES.values()
        ),
        share_of("from_ad").alias("from_ad_share"),
        share_of("spans_midnight").alias("overnight_share"),
    )


def compute_product_funnel(raw: RawTables) -> DataFrame:
    """Count the visits that viewed each product, then added it to the cart, then bought it.

    Each step is aggregated to one timestamp per visit and product, which avoids sorting a visit's events.
    """
    join_keys = ["session_id", "product_id"]
    keyed_events = raw.where(
        col("session_id").isNotNull() & col("product_id").isNotNull()
    )
    first_views = keyed_events.page_views.groupBy(*join_keys).agg(
        F.min("timestamp").alias("viewed_at")
    )
    first_cart_adds = (
        hot_key_lookup_join(keyed_events.cart_adds, first_views, join_keys)
        .groupBy(*join_keys)
        .agg(
            F.min(when(col("timestamp") >= col("viewed_at"), col("timestamp"))).alias(
                "carted_at"
            )
        )
    )
    last_purchases = keyed_events.purchases.groupBy(*join_keys).agg(
        F.max("timestamp").alias("bought_at")
    )
    return (
        first_views.unionByName(
            first_cart_adds.join(last_purchases, join_keys, "left"),
            allowMissingColumns=True,
        )
        .groupBy("product_id")
        .agg(
            count("viewed_at").alias("viewed_visits"),
            count("carted_at").alias("carted_visits"),
            count_if(col("bought_at") >= col("carted_at")).alias("bought_visits"),
        )
        .withColumn("cart_rate", try_divide("carted_visits", "viewed_visits"))
        .withColumn("buy_rate", try_divide("bought_visits", "carted_visits"))
    )


def sessionize_by_inactivity(
    raw: RawTables, gap_duration: timedelta = 30 * MINUTE
) -> DataFrame:
    """Split each user's events into sessions at inactivity gaps longer than ``gap_duration``.

    Events are pre-aggregated into time buckets of that length, which cannot contain such a gap. The
    window that detects the gaps then processes at most a few dozen rows per user per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    return (
        raw.events()
        .where(col("user_id").isNotNull())
        .groupBy("user_id", period_index("timestamp", gap_duration).alias("slot"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("event_count"),
            count_events_of_type(PURCHASE).alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
        .withColumn(
            "follows_a_rest",
            col("started_at")
            > shift_timestamp(lag("ended_at").over(user_window), gap_duration),
        )
        .withColumn(
            "session_number",
            (count_if("follows_a_rest").over(user_window) + 1).cast("int"),
        )
        .groupBy("user_id", "session_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("event_count", "purchases", "revenue")
            ),
        )
    )


def find_open_carts(raw: RawTables) -> DataFrame:
    """Return the products that each user added to the cart and has not bought since."""
    join_keys = ["user_id", "product_id"]
    keyed_events = raw.where(col("user_id").isNotNull() & col("product_id").isNotNull())
    last_purchases = keyed_events.purchases.groupBy(*join_keys).agg(
        F.max("timestamp").alias("bought_at")
    )
    return (
        hot_key_lookup_join(keyed_events.cart_adds, last_purchases, join_keys, "left")
        .where(col("bought_at").isNull() | (col("timestamp") > col("bought_at")))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("open_adds"),
            F.min("timestamp").alias("first_added_at"),
            F.max("timestamp").alias("last_added_at"),
            F.max(struct("timestamp", "price"))["price"].alias("last_price"),
            (count("bought_at") > 0).alias("bought_before"),
        )
    )


def _collapse_runs(digits: Column) -> Column:
    return regexp_replace(digits, r"(.)\1++", "$1")


def count_daily_paths(raw: RawTables) -> DataFrame:
    """Count user-days per sequence of event types, collapsing consecutive repeats.

    Paths are encoded as one digit per step. Hot users' paths are collapsed per minute first to limit skew,
    so the task that assembles a day receives little more than the final path.
    """
    events = raw.events().where(col("user_id").isNotNull())
    minute_bucket = when(
        build_hot_key_filter(events, "user_id"), period_index("timestamp", MINUTE)
    )
    type_digit = coalesce(
        *(
            when(is_event_type(event_type), index)
            for index, event_type in enumerate(EVENT_TYPES)
        )
    )
    # The key sorts by time, then by funnel order. Its last digit encodes the event type.
    sort_key = (
        pmod(unix_micros("timestamp"), lit(duration_micros(DAY))) * 10 + type_digit
    )
    minute_digits = transform(
        sort_array(collect_set(sort_key)), lambda key: (key % 10).cast("string")
    )
    day_digits = sort_array(collect_list(struct("minute", "steps")))["steps"]
    path_counts = materialize(
        events.groupBy(
            "user_id",
            period_index("timestamp", DAY).alias("day"),
            minute_bucket.alias("minute"),
        )
        .agg(_collapse_runs(array_join(minute_digits, "")).alias("steps"))
        .groupBy("user_id", "day")
        .agg(_collapse_runs(array_join(day_digits, "")).alias("steps"))
        .groupBy("steps")
        .agg(count("*").alias("user_days")),
        "paths",
    )
    decoded_path = col("steps")
    for index, event_type in enumerate(EVENT_TYPES):
        decoded_path = replace(decoded_path, lit(str(index)), lit(f">{event_type}"))
    return path_counts.select(
        substr(decoded_path, lit(2)).alias("path"),
        length("steps").alias("step_count"),
        "user_days",
        (col("user_days") / path_counts.agg(F.sum("user_days")).scalar()).alias(
            "share"
        ),
    )
