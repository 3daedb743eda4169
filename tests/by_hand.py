"""Synthetic boundary cases with hand-computed expected results for each data quality and analytics query."""

from datetime import date, datetime, timedelta
from typing import NamedTuple

from shoplake.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND, WEEK
from tests.builders import make_payload, make_event, make_message

# Reference date and time; event timestamps are offsets from NOON.
MONDAY = date(2026, 1, 5)
NOON = datetime(2026, 1, 5, 12)
ZERO_OFFSET = timedelta(0)


class QueryCase(NamedTuple):
    """A query's input tables, keyed by ``write_snapshot`` parameter name, and its expected rows."""

    tables: dict[str, list]
    expected: list[tuple]


def make_case(*events: dict, expect: list[tuple], **tables: list) -> QueryCase:
    return QueryCase({"events": list(events), **tables}, expect)


def _make_event_factory(kind: str):
    def build_event(
        offset: timedelta = ZERO_OFFSET,
        delay: timedelta = ZERO_OFFSET,
        user="u",
        visit="s",
        product="p",
        **fields
    ) -> dict:
        ids = {
            "user_id": user,
            "session_id": visit,
            "product_id": None if kind == "ad_click" else product,
        }
        return make_event(kind, NOON + offset, NOON + offset + delay, **ids, **fields)

    return build_event


click, view, add, buy = map(
    _make_event_factory, ("ad_click", "page_view", "add_to_cart", "purchase")
)

_COMMON_COLUMNS = (
    "event_id",
    "event_type",
    "session_id",
    "user_id",
    "timestamp",
    "device",
    "location",
)
_PRODUCT_EVENT_COLUMNS = (
    *_COMMON_COLUMNS,
    "product_id",
    "product_name",
    "category",
    "price",
)

QUALITY_CASES = {
    "dq_domain": make_case(
        view(device="Mobile", location="US"),
        view(-HOUR, device="Mobile", location=""),
        buy(event_type="page_view", device="tablet"),
        expect=[
            ("raw_page_view", *violation, NOON - HOUR)
            for violation in (("device", "Mobile", 2), ("location", "", 1))
        ],
    ),
    "dq_completeness": make_case(
        click(event_id="", device=" ", location="US"),
        click(device="mobile", location="US"),
        expect=[
            ("raw_ad_click", "event_id", 2, 1, 1, 1.0),
            *(("raw_ad_click", column, 2, 0, 0, 0.0) for column in _COMMON_COLUMNS[1:]),
            *(
                (table, column, 0, 0, 0, None)
                for table in ("raw_page_view", "raw_add_to_cart", "raw_purchase")
                for column in _PRODUCT_EVENT_COLUMNS
            ),
        ],
    ),
    "dq_funnel": make_case(
        *(
            buy(visit="whole"),
            view(DAY, visit="whole"),
            add(DAY, visit="whole", user="other"),
        ),
        *(view(), buy(HOUR), buy(MINUTE), buy(visit=None)),
        expect=[("s", 1, 0, 2, NOON + MINUTE)],
    ),
    "dq_session_consistency": make_case(
        *(
            view(),
            buy(user=None, product=None),
            view(visit="mixed"),
            buy(visit="mixed", product=""),
        ),
        *(view(visit=None), view(visit=None, user="other")),
        expect=[("mixed", 1, 2, 2)],
    ),
    "dq_ad_metadata": make_case(
        click(ad_source="unknown", campaign_id=" "),
        click(ad_source="", campaign_id="organic"),
        *2 * [click()],
        expect=[(MONDAY, 4, 3, 2, 3, 0.75)],
    ),
    "dq_reject_rate": make_case(
        messages=[
            make_message(0, {}, NOON),
            *99 * [make_message(1, make_payload("a"), NOON)],
            make_message(2, "", NOON + DAY),
        ],
        expect=[(MONDAY, 100, 1, 1, 0.01, False), (MONDAY + DAY, 1, 1, 0, 1.0, True)],
    ),
    "dq_prices": make_case(
        *(buy(price=price) for price in (0.0, 0.5, 1.0, 100.0, 100.5, None)),
        view(price=500.0),
        catalog=[("p", "Lamp", "Home", 10.0)],
        expect=[
            (MONDAY, "p", *violation)
            for violation in (
                ("not_positive", 1, 0.0),
                ("too_low", 1, 0.5),
                ("too_high", 2, 100.5),
            )
        ],
    ),
    "route_counts": make_case(
        messages=[
            *2 * [make_message(1, make_payload(None))],
            make_message(2, make_payload("unknown")),
            make_message(3, make_payload("a", event_type="Purchase")),
            make_message(4, "torn"),
        ],
        expect=[
            ("table", "purchase", 3, 2, 1),
            ("unrouted", "Purchase", 1, 1, 1),
            ("quarantine", None, 1, 1, 0),
        ],
    ),
    "schema_drift": make_case(
        messages=[
            make_message(1, make_payload(None, price="9", Price=9), NOON),
            make_message(2, {"price": []}, NOON),
        ],
        expect=[
            (*field, 1, NOON, NOON)
            for field in (
                ("event_id", "null", "ok"),
                ("event_type", "string", "ok"),
                ("timestamp", "string", "ok"),
                ("price", "string", "wrong_type"),
                ("Price", "number", "unknown_field"),
            )
        ],
    ),
    "quarantine_triage": make_case(
        records=[
            (3, NOON, "torn: a: b", "😀😀"),
            (2, NOON, "torn", "x"),
            (1, NOON + HOUR, "torn:", "x"),
        ],
        expect=[(MONDAY, "torn", 3, 2, 2, 2)],
    ),
    "lake_partition_audit": make_case(
        *(buy(delay=DAY), buy(delay=DAY + MICROSECOND, event_id="unknown")),
        buy(12 * HOUR, delay=-MICROSECOND, event_id="a", day=5),
        expect=[("purchase", 2026, 1, 5, 3, 1, 1, 1, 1, NOON + DAY + MICROSECOND)],
    ),
    "arrival_delays": make_case(
        *(view(delay=seconds * SECOND + SECOND / 2) for seconds in range(1, 21)),
        expect=[(MONDAY, 10, 19, 20, 20)],
    ),
    "late_events_missed": make_case(
        *(
            buy(),
            buy(delay=DAY, price=2.0),
            buy(-DAY, delay=2 * DAY, price=3.0),
            click(-DAY, delay=2 * DAY),
        ),
        expect=[
            ("fct_sales_transactions", MONDAY, 1, 2.0),
            ("fct_sales_transactions", MONDAY - DAY, 1, 3.0),
            ("fct_user_sessions", MONDAY - DAY, 2, 3.0),
        ],
    ),
    "revenue_reconciliation": make_case(
        *(view(location="US", product_name=name) for name in ("Lamp", "Lamp", None)),
        *(buy(location="US", price=10.0), view(), buy(price=3.0)),
        expect=[(MONDAY, 2, 1, 1, 13.0, 20.0, 3.0, 10.0)],
    ),
}

_CLICKS = (click(-WEEK, event_id="1", ad_source="z"), click(-WEEK, event_id="2"))
_ORDERS = (
    buy(event_id="in time", price=8.0),
    buy(MICROSECOND, event_id="too late", price=1.0),
)

ANALYTICS_CASES = {
    "visit_facts": make_case(
        *(
            view(user="guest"),
            add(HOUR, user="a"),
            add(HOUR, user="b"),
            view(12 * HOUR + SECOND / 2, user=None),
        ),
        expect=[
            (
                "s",
                "b",
                NOON,
                NOON + 12 * HOUR + SECOND / 2,
                43200,
                True,
                4,
                0.0,
                False,
                "cart_abandon",
            )
        ],
    ),
    "journey_mix": make_case(
        *(
            click(visit="1"),
            click(visit="2"),
            buy(DAY, visit="2"),
            view(visit="3"),
            view(visit="4"),
            add(visit=None),
        ),
        expect=[(MONDAY, 4, 0.25, 0.0, 0.5, 0.25, 0.5, 0.25)],
    ),
    "ordered_funnel": make_case(
        *(view(), add(), buy()),
        *(
            view(visit="add first"),
            add(-MICROSECOND, visit="add first"),
            buy(HOUR, visit="add first"),
        ),
        view(product="q"),
        expect=[("p", 2, 1, 1, 0.5, 1.0), ("q", 1, 0, 0, 0.0, None)],
    ),
    "gap_sessions": make_case(
        *(view(), buy(30 * MINUTE, price=4.0), view(HOUR + MICROSECOND)),
        expect=[
            ("u", 1, NOON, NOON + 30 * MINUTE, 2, 1, 4.0),
            ("u", 2, *2 * [NOON + HOUR + MICROSECOND], 1, 0, 0.0),
        ],
    ),
    "abandoned_carts": make_case(
        *(
            add(),
            buy(),
            add(MICROSECOND, price=9.0),
            add(HOUR, price=2.0),
            add(HOUR, price=3.0),
        ),
        expect=[("u", "p", 3, NOON + MICROSECOND, NOON + HOUR, 3.0, True)],
    ),
    "journey_paths": make_case(
        *(view(), click(), view(MINUTE), click(HOUR), buy(12 * HOUR)),
        expect=[("ad_click>page_view>ad_click", 3, 1, 0.5), ("purchase", 1, 1, 0.5)],
    ),
    "buyer_aggregates": make_case(
        *(buy(price=499.9), buy(DAY, price=0.1), buy(user=None, price=100.0)),
        expect=[
            ("u", MONDAY, MONDAY + DAY, 2, 2, 500.0, "Regular"),
            (None, MONDAY, MONDAY, 1, 1, 100.0, "One-Time"),
        ],
    ),
    "time_to_first_purchase": make_case(
        *(
            click(user="a"),
            buy(10 * SECOND, user="a"),
            click(user="b"),
            buy(20.9 * SECOND, user="b"),
        ),
        *(view(user="c"), click(MICROSECOND, user="c")),
        expect=[(MONDAY, True, 2, 2, 10, 20), (MONDAY, False, 1, 0, None, None)],
    ),
    "cohort_retention": make_case(
        *(
            view(-12 * HOUR),
            buy(2 * WEEK, price=5.0),
            view(user="b"),
            view(-12 * HOUR - MICROSECOND, user="c"),
        ),
        expect=[
            (MONDAY, 0, 2, 2, 1.0, 0.0),
            (MONDAY, 2, 2, 1, 0.5, 5.0),
            (MONDAY - WEEK, 0, 1, 1, 1.0, 0.0),
        ],
    ),
    "rolling_active_users": make_case(
        *(
            view(days * DAY, user=user)
            for days, user in ((0, "a"), (6, "b"), (7, "c"), (27, "b"), (28, "b"))
        ),
        expect=[
            (MONDAY, 1, 1, 1, 1, 1.0),
            (MONDAY + 6 * DAY, 1, 2, 2, 1, 1 / 2),
            (MONDAY + 7 * DAY, 1, 2, 3, 1, 1 / 3),
            (MONDAY + 27 * DAY, 1, 1, 3, 0, 1 / 3),
            (MONDAY + 28 * DAY, 1, 1, 2, 0, 1 / 2),
        ],
    ),
    "rfm_scores": make_case(
        *(
            buy(user="a", price=0.1),
            buy(user="a", price=0.2),
            buy(DAY, user="b", price=0.3),
            buy(2 * DAY, user=None),
        ),
        expect=[("a", 2, 2, 0.3, 1, 3, 1), ("b", 1, 1, 0.3, 3, 1, 1)],
    ),
    "identity_stitching": make_case(
        *(
            view(user="c", visit="1"),
            view(user="b", visit="1"),
            view(user="b", visit="2"),
        ),
        *(
            buy(user="a", visit="2", price=7.0),
            view(user="c", visit=""),
            view(user="d", visit=""),
            view(user=""),
        ),
        expect=[
            ("a", "a", 3, 7.0),
            ("b", "a", 3, 7.0),
            ("c", "a", 3, 7.0),
            ("d", "d", 1, 0.0),
        ],
    ),
    "daily_revenue_trend": make_case(
        *(buy(price=7.0), buy(6 * DAY, user=None, price=14.0), buy(WEEK)),
        expect=[
            (MONDAY, 1, 1, 7.0, 1.0, 7.0, None),
            (MONDAY + 6 * DAY, 1, 0, 14.0, 3.0, 21.0, None),
            (MONDAY + WEEK, 1, 1, 0.0, 2.0, 21.0, 7.0),
        ],
    ),
    "net_revenue": make_case(
        *(
            buy(event_id="a", price=99.0),
            buy(delay=HOUR, event_id="a", price=10.0),
            *2 * [buy(price=1.0)],
        ),
        refunds=[
            (1, "b", NOON, 9.0, NOON),
            (1, "a", NOON + DAY, 4.0, NOON + DAY),
            (2, None, NOON + DAY, 2.0, NOON),
        ],
        expect=[
            (MONDAY, 3, 1, 12.0, 4.0, 8.0, 0.0, 0.0),
            (MONDAY + DAY, 0, 0, 0.0, 0.0, 0.0, 6.0, 2.0),
        ],
    ),
    "sales_cube": make_case(
        *(buy(price=2.0), buy(user=None)),
        expect=[
            (
                grouping_id,
                MONDAY if grouping_id < 8 else None,
                None,
                None,
                None,
                2,
                1,
                2.0,
            )
            for grouping_id in range(16)
        ],
    ),
    "top_products_by_region": make_case(
        *(
            buy(product=product, price=0.3)
            for product in ("a", "b", "c", "d", "e", None)
        ),
        *(buy(product="f", price=0.1), buy(product="f", price=0.2)),
        expect=[
            (MONDAY, None, rank, product, 1, 0.3, 1 / 7)
            for rank, product in enumerate("abcde", 1)
        ],
    ),
    "ad_vs_organic": make_case(
        *(click(user="a"), click(user="b"), buy(user="b", price=6.0), buy(user=None)),
        expect=[
            (MONDAY, True, 2, 0.5, 0.5, 6.0, 3.0),
            (MONDAY, False, 1, 1.0, 0.0, 0.0, 0.0),
        ],
    ),
    "last_click_attribution": make_case(
        *_CLICKS,
        *_ORDERS,
        expect=[
            ("in time", "u", NOON, 8.0, NOON - WEEK, "unknown", "organic"),
            ("too late", "u", NOON + MICROSECOND, 1.0, None, None, None),
        ],
    ),
    "campaign_returns": make_case(
        *_CLICKS,
        *_ORDERS,
        expect=[
            ("unknown", "organic", 1, 1, 8.0, 8.0),
            ("z", "organic", 1, 0, 0.0, 0.0),
        ],
    ),
    "campaign_roi": make_case(
        *_CLICKS,
        *_ORDERS,
        spend=[
            (1, MONDAY, None, None, 2.0),
            *((2, MONDAY, "credited", "c", cost) for cost in (0.1, 0.2, -0.3)),
        ],
        expect=[
            ("unknown", "organic", 1, 1, 8.0, 2.0, 6.0, 3.0, 2.0),
            ("z", "organic", 1, 0, 0.0, 0.0, 0.0, None, None),
            ("credited", "c", 0, 0, 0.0, 0.0, 0.0, None, None),
        ],
    ),
    "linear_attribution": make_case(
        *2 * _CLICKS,
        *_ORDERS,
        expect=[
            ("unknown", "organic", 1, 1, 0.5, 4.0),
            ("z", "organic", 1, 1, 0.5, 4.0),
        ],
    ),
    "product_affinity": make_case(
        *(
            view(user=user, product=product)
            for user, viewed in zip("123", ("ppq", "pqr", "r"))
            for product in viewed
        ),
        expect=[("p", 1, "q", 2, 1.5), ("q", 1, "p", 2, 1.5)],
    ),
    "frequent_product_sets": make_case(
        *(add(user=user, product=product) for user in "123" for product in "pqr"),
        *(
            add(user="4"),
            buy(user="4", product="q"),
            view(user="4", product="r"),
            buy(user="5", product="r"),
        ),
        expect=[(["p", "q"], 2, 4, 0.8)],
    ),
    "suspect_traffic": make_case(
        *(
            view(seconds * SECOND, user=user)
            for user in ("fast", "slow")
            for seconds in (0, *range(14))
        ),
        *(view(MINUTE - MICROSECOND, user="fast"), view(MINUTE, user="slow")),
        expect=[("fast", MONDAY, 15, 15, NOON + MINUTE - MICROSECOND)],
    ),
    "traffic_anomalies": make_case(
        *(6 * [view()] + 5 * [view(WEEK + HOUR)] + [view(2 * WEEK + 2 * HOUR)]),
        expect=[
            (
                NOON + week * WEEK + hour * HOUR,
                views * (hour == week),
                0.0,
                "spike" if hour == week == 0 else "normal",
            )
            for week, views in enumerate((6, 5, 1))
            for hour in range(-12, 12)
        ],
    ),
}
