"""Ad attribution models. All of them avoid a many-to-many join between a user's clicks and purchases."""

from datetime import timedelta
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shoplake.functions.columns import explode_rows
from shoplake.functions.measures import round_for_comparison, share_of, sum_or_zero
from shoplake.functions.times import MICROSECOND, WEEK, period_index, shift_timestamp
from shoplake.models.staging import CAMPAIGN, campaign_with_defaults, stage_events
from shoplake.operators.chains import compute_removal_effects
from shoplake.operators.joins import hot_key_lookup_join
from shoplake.operators.skew import build_hot_key_filter
from shoplake.operators.timeline import with_running_aggregates, compute_transitions
from shoplake.schema import AD_CLICK, PURCHASE
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

# Running totals use decimals so that subtracting one from another is exact.
_CREDIT_DECIMAL_TYPE = "decimal(33, 15)"


def _get_known_user_events(raw: RawTables, event_type: str) -> DataFrame:
    return stage_events(raw, event_type).where(col("user_id").isNotNull())


def _is_hot_user(raw: RawTables) -> Column:
    return build_hot_key_filter(
        raw.events(AD_CLICK, PURCHASE).where(col("user_id").isNotNull()), "user_id"
    )


def _count_clicks_per_campaign(raw: RawTables) -> DataFrame:
    return (
        stage_events(raw, AD_CLICK)
        .groupBy(*CAMPAIGN)
        .agg(count_distinct("event_id").alias("total_clicks"))
    )


def compare_ad_and_non_ad_traffic(sessions: DataFrame) -> DataFrame:
    """Compute daily conversion rate, bounce rate and revenue for user-days with and without an ad click."""
    return (
        sessions.groupBy("session_date", "is_ad_traffic")
        .agg(
            count("*").alias("user_days"),
            share_of("is_buyer").alias("buyer_rate"),
            share_of("is_bounce").alias("bounce_rate"),
            sum_or_zero("total_session_revenue").alias("revenue"),
        )
        .withColumn("revenue_per_user_day", col("revenue") / col("user_days"))
    )


def attribute_last_click(raw: RawTables, lookback: timedelta = WEEK) -> DataFrame:
    """Return every purchase with the buyer's latest ad click in the ``lookback`` window, if any.

    This as-of join unions clicks and purchases into one timeline and forward-fills the latest click.
    Ties between clicks with the same timestamp are broken by smallest source and campaign.
    """
    join_keys = ["user_id", "occurred_at"]
    click = struct(col("occurred_at").alias("clicked_at"), *CAMPAIGN)
    timeline = (
        _get_known_user_events(raw, AD_CLICK)
        .select(*join_keys, click.alias("click"))
        .unionByName(
            _get_known_user_events(raw, PURCHASE).select(*join_keys),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(
            F.min("click").alias("click"),
            bool_or(isnull("click")).alias("has_purchase"),
        )
    )
    attributed_clicks = (
        with_running_aggregates(
            timeline,
            "user_id",
            "occurred_at",
            _is_hot_user(raw),
            F.max,
            {"latest": col("click")},
        )
        .where(
            col("has_purchase")
            & (col("occurred_at") <= shift_timestamp("latest.clicked_at", lookback))
        )
        .select(*join_keys, "latest.*")
    )
    return hot_key_lookup_join(
        stage_events(raw, PURCHASE), attributed_clicks, join_keys, "left"
    ).select(
        col("event_id").alias("transaction_id"),
        "user_id",
        col("occurred_at").alias("transaction_time"),
        col("price").alias("revenue"),
        "clicked_at",
        *CAMPAIGN,
    )


def campaign_returns(raw: RawTables, lookback: timedelta = WEEK) -> DataFrame:
    """Compute each campaign's orders, revenue and revenue per click using :func:`attribute_last_click`."""
    attributed_sales = (
        attribute_last_click(raw, lookback)
        .groupBy(*CAMPAIGN)
        .agg(count("*").alias("orders"), sum_or_zero("revenue").alias("won"))
    )
    return (
        _count_clicks_per_campaign(raw)
        .join(attributed_sales, list(CAMPAIGN), "left")
        .select(
            *CAMPAIGN,
            "total_clicks",
            zeroifnull("orders").alias("orders"),
            zeroifnull("won").alias("revenue"),
        )
        .withColumn("revenue_per_click", try_divide("revenue", "total_clicks"))
    )


def compute_return_on_ad_spend(
    raw: RawTables, spend: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Compare revenue from :func:`attribute_last_click` with cost for each campaign that has clicks or spend."""
    cost = col("total_cost")
    profit = col("attributed_revenue") - col("total_cost")
    campaign_costs = spend.groupBy(*campaign_with_defaults()).agg(
        F.sum("cost").alias("cost")
    )
    return (
        campaign_returns(raw, lookback)
        .join(campaign_costs, list(CAMPAIGN), "full")
        .select(
            *CAMPAIGN,
            zeroifnull("total_clicks").alias("total_clicks"),
            zeroifnull("orders").alias("attributed_orders"),
            round_for_comparison(zeroifnull("revenue")).alias("attributed_revenue"),
            round_for_comparison(zeroifnull("cost")).alias("total_cost"),
        )
        .withColumns(
            {
                "profit": profit,
                "roi": when(cost > 0, profit / cost),
                "cost_per_order": try_divide(cost, "attributed_orders"),
            }
        )
    )


def attribute_linear(raw: RawTables, lookback: timedelta = WEEK) -> DataFrame:
    """Compute campaign credit by splitting each purchase equally among the campaigns clicked within ``lookback``.

    A running sum over each user's timeline counts the active campaigns at every purchase. A second one
    accumulates the credit per active campaign, so a campaign's credit is the running total at the end
    of its interval minus the total at the start.
    """
    delta = col("change")
    active_campaigns = col("campaigns")
    is_hot = _is_hot_user(raw)

    def with_running_sums(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
        # At equal timestamps, interval starts and ends sort before purchases.
        return with_running_aggregates(
            df,
            "user_id",
            "occurred_at",
            is_hot,
            F.sum,
            measures,
            ties=[delta.asc_nulls_last()],
        )

    purchases = (
        _get_known_user_events(raw, PURCHASE)
        .groupBy("user_id", "occurred_at")
        .agg(count("*").alias("orders"), sum_or_zero("price").alias("revenue"))
    )
    timeline = _build_campaign_intervals(raw, lookback).unionByName(
        purchases, allowMissingColumns=True
    )
    timeline_with_counts = with_running_sums(timeline, {"campaigns": delta}).where(
        delta.isNotNull() | (active_campaigns > 0)
    )

    revenue_share = try_divide("revenue", active_campaigns).try_cast(
        _CREDIT_DECIMAL_TYPE
    )
    # Shares that overflow the decimal type are treated as infinite. NaN sets both flags, giving inf - inf = NaN.
    overflow = when(revenue_share.isNull(), col("revenue"))
    credit_measures = {
        "touched_orders": col("orders"),
        "credited_orders": try_divide("orders", active_campaigns).cast(
            _CREDIT_DECIMAL_TYPE
        ),
        "credited_revenue": revenue_share,
        "too_high": (overflow > 0).cast("int"),
        "too_low": (-overflow > 0).cast("int"),
    }
    campaign_credit = (
        with_running_sums(timeline_with_counts, credit_measures)
        .where(delta.isNotNull())
        .groupBy(*CAMPAIGN)
        .agg(
            *(
                F.sum(when(delta < 0, col(name)).otherwise(-col(name))).alias(name)
                for name in credit_measures
            )
        )
    )
    overflow_adjustment = when(col("too_high") > 0, inf).otherwise(0) - when(
        col("too_low") > 0, inf
    ).otherwise(0)
    return (
        _count_clicks_per_campaign(raw)
        .join(campaign_credit, list(CAMPAIGN), "left")
        .select(
            *CAMPAIGN,
            "total_clicks",
            zeroifnull("touched_orders").alias("touched_orders"),
            zeroifnull(col("credited_orders").cast("double")).alias("credited_orders"),
            (
                zeroifnull(col("credited_revenue").cast("double")) + overflow_adjustment
            ).alias("credited_revenue"),
        )
    )


def _build_campaign_intervals(raw: RawTables, lookback: timedelta) -> DataFrame:
    """Return the start (``change`` = 1) and end (-1) of each attribution interval per user and campaign.

    Clicks in the same ``lookback``-sized time bucket form a contiguous interval, so only the first and last
    are needed. Each interval is truncated at the start of the campaign's next one to prevent overlap.
    """
    next_start = lead("first_click").over(
        Window.partitionBy("user_id", *CAMPAIGN).orderBy("first_click")
    )
    boundaries = explode_rows(
        {"occurred_at": "first_click", "change": lit(1)},
        {"occurred_at": "over_at", "change": lit(-1)},
    )
    return (
        _get_known_user_events(raw, AD_CLICK)
        .groupBy(
            "user_id", *CAMPAIGN, period_index("occurred_at", lookback).alias("period")
        )
        .agg(
            F.min("occurred_at").alias("first_click"),
            F.max("occurred_at").alias("last_click"),
        )
        .withColumn(
            "over_at",
            least(shift_timestamp("last_click", lookback + MICROSECOND), next_start),
        )
        .select("user_id", *CAMPAIGN, boundaries)
    )


def attribute_markov(raw: RawTables) -> DataFrame:
    """Compute each ad source's removal effect: the relative drop in first-purchase probability without it.

    Users' click paths up to their first purchase are aggregated into transition counts between
    sources. These define a Markov chain whose absorbing states are conversion and non-conversion.
    """
    first_purchases = (
        _get_known_user_events(raw, PURCHASE)
        .groupBy("user_id")
        .agg(F.min("occurred_at").alias("bought_at"))
    )
    is_hot = _is_hot_user(raw)
    clicks = (
        hot_key_lookup_join(
            _get_known_user_events(raw, AD_CLICK),
            first_purchases,
            ["user_id"],
            "left",
            is_hot,
        )
        .withColumn("bought", col("bought_at").isNotNull())
        .where(~col("bought") | (col("occurred_at") <= col("bought_at")))
    )
    transitions = materialize(
        compute_transitions(
            clicks, ["user_id", "bought"], "occurred_at", is_hot, "ad_source"
        ),
        "click-paths",
    )
    is_conversion = col("bought") & col("target").isNull()
    transition_counts = transitions.groupBy(
        "origin", "target", is_conversion.alias("success")
    ).agg(count("*").alias("steps"))
    return (
        transitions.groupBy(col("target").alias("ad_source"))
        .agg(count_distinct("user_id").alias("path_count"))
        .join(
            compute_removal_effects(transition_counts).withColumnRenamed(
                "state", "ad_source"
            ),
            "ad_source",
        )
        .withColumn(
            "removal_effect", 1 - try_divide("probability_without", "base_probability")
        )
    )
