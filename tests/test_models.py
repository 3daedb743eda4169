"""Edge-case tests for mart and report business rules, using small handwritten datasets."""

from datetime import date

from shoplake.models import marts, reports, staging
from shoplake.schema import PAGE_VIEW
from tests.builders import make_event, raw_tables
from tests.compare import assert_same_rows, collect_rows

NOON = "2026-01-19 12:00"


def build_user_sessions(spark, *events):
    return marts.user_sessions(raw_tables(spark, list(events)))


def build_product_performance(spark, *events):
    return marts.daily_product_performance(raw_tables(spark, list(events)))


def test_only_null_sources_and_campaigns_get_defaults(spark):
    raw = raw_tables(
        spark,
        [
            make_event("ad_click", NOON),
            make_event("ad_click", NOON, ad_source="", campaign_id=" "),
        ],
    )
    staging.create_views(raw)
    assert_same_rows(
        spark.sql("SELECT ad_source, campaign_id FROM stg_ad_clicks"),
        [("unknown", "organic"), ("", " ")],
    )


def test_duration_is_elapsed_time_rounded_down(spark):
    sessions_df = build_user_sessions(
        spark,
        make_event("page_view", "2026-01-19 10:00:00.9"),
        make_event("page_view", "2026-01-19 10:00:02.1"),
    )
    assert collect_rows(sessions_df.select("user_id", "session_duration_seconds")) == [
        (None, 1)
    ]


def test_bounce_is_single_non_purchase_event(spark):
    single_events = [
        make_event(event_type, NOON, user_id=event_type)
        for event_type in ("ad_click", "purchase")
    ]
    sessions_df = build_user_sessions(
        spark, *single_events, *2 * [make_event("page_view", NOON, user_id="twice")]
    )
    assert_same_rows(
        sessions_df.select("user_id", "is_bounce"),
        [("ad_click", True), ("purchase", False), ("twice", False)],
    )


def test_sessions_split_at_utc_midnight(spark):
    views = [
        make_event("page_view", timestamp, session_id="s")
        for timestamp in ("2026-01-19 23:59", "2026-01-20 00:01")
    ]
    sessions_df = build_user_sessions(spark, *views).select("session_date", "is_bounce")
    assert_same_rows(
        sessions_df, [(date(2026, 1, 19), True), (date(2026, 1, 20), True)]
    )


def test_revenue_is_null_only_if_all_events_are_purchases_with_null_price(spark):
    purchases = [
        make_event("purchase", NOON, user_id=user) for user in ("blind", "browsed")
    ]
    sessions_df = build_user_sessions(
        spark, *purchases, make_event("page_view", NOON, user_id="browsed", price=9.0)
    )
    assert_same_rows(
        sessions_df.select("user_id", "total_session_revenue"),
        [("blind", None), ("browsed", 0.0)],
    )


def test_sales_join_to_views_only_on_matching_non_null_location(spark):
    views = [
        make_event("page_view", NOON, product_id="p", location=location)
        for location in ("US", None)
    ]
    sales = [
        make_event("purchase", NOON, product_id="p", location=location, price=5.0)
        for location in ("UK", None)
    ]
    performance_df = build_product_performance(spark, *views, *sales).select(
        "location", "daily_revenue", "view_to_purchase_rate"
    )
    assert_same_rows(performance_df, [("US", 0.0, None), (None, 0.0, None)])


def test_renamed_product_reports_sales_under_both_names(spark):
    join_keys = {"product_id": "p", "location": "US"}
    views = [
        make_event("page_view", NOON, product_name=name, **join_keys)
        for name in ("old", "new")
    ]
    performance_df = build_product_performance(
        spark,
        *views,
        make_event("add_to_cart", NOON, **join_keys),
        *2 * [make_event("purchase", NOON, **join_keys)]
    )
    columns = ("product_name", "total_adds", "view_to_purchase_rate")
    assert_same_rows(
        performance_df.select(*columns), [("old", 1, 2.0), ("new", 1, 2.0)]
    )


def test_campaigns_count_distinct_clicks_and_users_per_day(spark):
    clicks = [
        make_event("ad_click", timestamp, event_id="e", user_id="u")
        for timestamp in (NOON, NOON, "2026-01-20")
    ]
    campaigns_df = marts.ad_campaigns(
        raw_tables(spark, [*clicks, make_event("ad_click", "2026-01-21")])
    )
    assert_same_rows(
        campaigns_df.select("total_clicks", "unique_users_reached"),
        [(1, 1), (1, 1), (0, 0)],
    )


def test_customers_are_ranked_by_revenue_and_segmented_by_exclusive_thresholds(spark):
    spend_by_user = {
        "a": 500.01,
        "b": 500.0,
        "c": 100.01,
        "d": 100.0,
        "e": 100.0,
        "f": None,
        "g": None,
    }
    purchases = [
        make_event("purchase", NOON, user_id=user, price=price)
        for user, price in spend_by_user.items()
    ]
    earlier_view = make_event("page_view", "2026-01-01", user_id="a")
    top_customers_df = reports.customer_ltv(
        build_user_sessions(spark, *purchases, earlier_view), top=6
    )
    segments = ["VIP", "Regular", "Regular", "One-Time", "One-Time", "One-Time"]
    expected = [
        (user, date(2026, 1, 19), segment) for user, segment in zip("abcdef", segments)
    ]
    assert (
        collect_rows(
            top_customers_df.select("user_id", "first_seen_date", "customer_segment")
        )
        == expected
    )


def test_tied_peak_hours_share_rank_and_sunday_sorts_first(spark):
    timestamps = (
        2 * ["2026-01-19 03:00"] + 2 * ["2026-01-24 23:59"] + ["2026-01-18 07:00"]
    )
    views_df = staging.stage_events(
        raw_tables(
            spark, [make_event("page_view", timestamp) for timestamp in timestamps]
        ),
        PAGE_VIEW,
    )
    peak_hours_df = reports.peak_traffic_hours(views_df).orderBy(
        reports.PEAK_TRAFFIC_HOURS.order()
    )
    assert collect_rows(peak_hours_df) == [
        ("Sunday", 7, 1, 3),
        ("Monday", 3, 2, 1),
        ("Saturday", 23, 2, 1),
    ]
