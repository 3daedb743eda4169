"""Customer analytics: lifetime value, time to first purchase, retention, active users and identity resolution."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from shoplake.functions.columns import sum_columns, alias_columns
from shoplake.functions.measures import (
    round_for_comparison,
    first_event_time,
    purchase_revenue,
    sum_or_zero,
    sum_if,
)
from shoplake.functions.times import seconds_between, utc_date, utc_week
from shoplake.models.reports import customer_segment
from shoplake.models.staging import stage_events
from shoplake.operators.components import connected_components
from shoplake.operators.joins import lookup_join
from shoplake.operators.quantiles import exact_quantiles
from shoplake.schema import AD_CLICK, PURCHASE
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

_ACTIVE_USER_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}
_QUINTILE_BOUNDARIES = {
    f"border_{quintile}": Fraction(quintile, 5) for quintile in range(1, 5)
}


def _get_known_user_events(raw: RawTables) -> DataFrame:
    return raw.events().where(col("user_id").isNotNull())


def compute_buyer_metrics(raw: RawTables) -> DataFrame:
    """Compute each buyer's lifetime metrics and segment. Purchases with a null user id are grouped as one buyer."""
    return (
        stage_events(raw, PURCHASE)
        .groupBy("user_id")
        .agg(
            F.min("date_key").alias("first_seen_date"),
            F.max("date_key").alias("last_seen_date"),
            count_distinct("date_key").alias("total_visit_days"),
            count("*").alias("lifetime_orders"),
            sum_or_zero("price").alias("lifetime_revenue"),
        )
        .withColumn("customer_segment", customer_segment("lifetime_revenue"))
    )


def compute_time_to_first_purchase(raw: RawTables) -> DataFrame:
    """Compute the exact median and 90th percentile of seconds from a user's first event to their first purchase.

    Cohorts are defined by the user's first week and whether their first event was an ad click.
    """
    cohort_keys = ["cohort_week", "via_ad"]
    first_seen_at = F.min("timestamp")
    users = materialize(
        _get_known_user_events(raw)
        .groupBy("user_id")
        .agg(
            utc_week(first_seen_at).alias("cohort_week"),
            first_event_time(AD_CLICK).eqNullSafe(first_seen_at).alias("via_ad"),
            seconds_between(first_seen_at, first_event_time(PURCHASE)).alias("wait"),
        )
        .drop("user_id"),
        "first-purchases",
    )
    cohort_sizes = users.groupBy(*cohort_keys).agg(
        count("*").alias("user_count"), count("wait").alias("buyers")
    )
    quantiles = exact_quantiles(
        users,
        cohort_keys,
        "wait",
        {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)},
    )
    return cohort_sizes.join(quantiles, cohort_keys, "left")


def compute_weekly_retention(raw: RawTables) -> DataFrame:
    """Compute weekly retention and revenue for each cohort of users first seen in the same week."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        _get_known_user_events(raw)
        .groupBy("user_id", utc_week("timestamp").alias("week"))
        .agg(purchase_revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_users",
            "retention",
            "revenue",
        )
    )


def count_active_users(raw: RawTables) -> DataFrame:
    """Count exact distinct users per day and over trailing 7-day and 28-day windows.

    Each user is counted once per window, by their most recent active day. User-days can therefore
    be pre-aggregated by date and days until the next activity, and only that small aggregate, rather
    than every user-day, is exploded across the following days.
    """
    max_window_days = lit(max(_ACTIVE_USER_WINDOW_DAYS.values()))
    user_window = Window.partitionBy("user_id").orderBy("date")
    days_since_active = col("age")
    return (
        _get_known_user_events(raw)
        .select("user_id", utc_date("timestamp").alias("date"))
        .distinct()
        .select(
            "date",
            least(
                datediff(lead("date").over(user_window), "date"), max_window_days
            ).alias("days_to_next"),
            lag("date").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("date", "days_to_next")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
        .withColumn("age", explode(sequence(lit(0), col("days_to_next") - 1)))
        .groupBy(date_add("date", days_since_active).alias("activity_date"))
        .agg(
            *(
                sum_if(days_since_active < days, "users").alias(name)
                for name, days in _ACTIVE_USER_WINDOW_DAYS.items()
            ),
            sum_if(days_since_active == 0, "new_users").alias("new_users"),
        )
        .where(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def compute_rfm_scores(raw: RawTables) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value by quintile, from 1 (worst) to 5.

    A score is 1 plus the number of exact quintile boundaries the value exceeds, so ties get the same
    score. Only the twelve boundaries are collected, which avoids ranking all buyers in a single task.
    """
    user_metrics = materialize(
        stage_events(raw, PURCHASE)
        .groupBy("user_id")
        .agg(
            F.max("date_key").alias("last_date"),
            count("*").alias("order_count"),
            sum_or_zero("price").alias("revenue"),
        ),
        "buyers",
    )
    known_buyers = user_metrics.where(col("user_id").isNotNull())
    rfm_metrics = {
        "r_score": unix_date("last_date"),
        "f_score": col("order_count"),
        "m_score": round_for_comparison("revenue"),
    }
    unpivoted = known_buyers.select(*alias_columns(rfm_metrics)).unpivot(
        [], list(rfm_metrics), "score", "merit"
    )
    boundaries = {
        name: values
        for name, *values in exact_quantiles(
            unpivoted, ["score"], "merit", _QUINTILE_BOUNDARIES
        ).collect()
    }

    def compute_score(name: str) -> Column:
        exceeded_flags = (
            (rfm_metrics[name] > boundary).cast("int")
            for boundary in boundaries.get(name, ())
        )
        return sum_columns([lit(1), *exceeded_flags]).alias(name)

    recency = datediff(user_metrics.agg(F.max("last_date")).scalar(), "last_date")
    return known_buyers.select(
        "user_id",
        recency.alias("recency_days"),
        "order_count",
        "revenue",
        *map(compute_score, rfm_metrics),
    )


def resolve_identities(raw: RawTables) -> DataFrame:
    """Resolve user ids linked by shared sessions to one identity, such as a guest and the account they sign in to.

    Each id is linked only to the smallest id in its session, so the edge count is linear rather than
    quadratic in the number of ids. Most ids have no edges and are excluded from the graph.
    """
    user_session_revenue = materialize(
        raw.events()
        .where(col("user_id") != "")
        .groupBy("user_id", "session_id")
        .agg(purchase_revenue().alias("revenue")),
        "presences",
    )
    session_users = user_session_revenue.where(col("session_id") != "")
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("smallest_id"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges = lookup_join(session_users, shared_sessions, ["session_id"]).select(
        "user_id", "smallest_id"
    )
    component_labels = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "user_id"
    )
    users = materialize(
        user_session_revenue.groupBy("user_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(component_labels, "user_id", "left"),
        "labelled-users",
    )

    linked_users = users.where(col("label").isNotNull())
    identity_totals = linked_users.groupBy("label").agg(
        F.min("user_id").alias("identity_id"),
        count("*").alias("identity_size"),
        F.sum("revenue").alias("identity_revenue"),
    )
    unlinked_users = users.where(col("label").isNull()).select(
        "user_id",
        col("user_id").alias("identity_id"),
        lit(1).alias("identity_size"),
        col("revenue").alias("identity_revenue"),
    )
    return unlinked_users.unionByName(
        lookup_join(linked_users, identity_totals, ["label"]).select(
            *unlinked_users.columns
        )
    )
