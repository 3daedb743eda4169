"""Test the ML models for holdout accuracy, valid output on edge cases, and absence of data leakage."""

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    monotonically_increasing_id,
)

from shoplake.expected import load_expected_sql
from shoplake.functions.times import DAY, MINUTE, SECOND
from shoplake.learning import (
    bots,
    clusters,
    propensity,
    recommendations,
    traffic,
    value,
)
from shoplake.learning.clusters import EVENT_COUNT_FEATURES
from shoplake.schema import CATALOG_SCHEMA
from shoplake.sources.raw import RawTables
from tests.brute_force import compute_roc_auc, compute_best_k_means_cost
from tests.builders import at, make_event, make_df, raw_tables, to_utc
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.running import parametrize_queries


def query_events(sql: str, data_dir: str) -> pa.Table:
    return run_sql(
        f"WITH events AS ({load_expected_sql('raw_events')}) {sql}", data_dir
    )


def verify_fact_columns(
    result: pa.Table, data_dir: str, facts_sql: str
) -> pd.DataFrame:
    """Assert that the fact columns match the output of ``facts_sql``, then return the result as a pandas DataFrame."""
    expected = query_events(facts_sql, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    return result.to_pandas()


@parametrize_queries("purchase_propensity")
def test_purchase_propensity(result, data_dir, snapshot):
    facts_sql = """SELECT session_id, min(ts) FILTER (kind = 'add_to_cart') AS decided_at,
                      bool_or(kind = 'purchase') AS purchased
               FROM events WHERE session_id IS NOT NULL GROUP BY ALL HAVING decided_at >= '2026-01-19'"""
    predictions_df = verify_fact_columns(result, data_dir, facts_sql)
    assert predictions_df.score.between(0, 1).all()
    if snapshot == "large":
        assert compute_roc_auc(predictions_df.score, predictions_df.purchased) >= 0.68
        assert predictions_df.score.mean() == pytest.approx(
            predictions_df.purchased.mean(), abs=0.05
        )


@parametrize_queries("customer_value_forecast")
def test_customer_value_forecast(result, data_dir, snapshot):
    facts_sql = """SELECT user_id,
                      coalesce(sum(price) FILTER (kind = 'purchase' AND ts < '2026-01-19'), 0) AS past_revenue,
                      count(*) FILTER (kind = 'purchase' AND ts >= '2026-01-19') AS actual_orders,
                      coalesce(sum(price) FILTER (kind = 'purchase' AND ts >= '2026-01-19'), 0) AS actual_revenue
               FROM events WHERE user_id IS NOT NULL AND ts < '2026-02-02'
               GROUP BY ALL HAVING min(ts) < '2026-01-19'"""
    users_df = verify_fact_columns(result, data_dir, facts_sql)
    assert users_df.buy_probability.between(0, 1).all()
    assert users_df.predicted_revenue.between(0, np.inf, inclusive="left").all()
    if snapshot == "large":
        assert (
            compute_roc_auc(users_df.buy_probability, users_df.actual_orders > 0)
            >= 0.68
        )
        assert (
            0.5 <= users_df.predicted_revenue.sum() / users_df.actual_revenue.sum() <= 2
        )


@parametrize_queries("traffic_forecast")
def test_traffic_forecast(result, data_dir, snapshot):
    facts_sql = """SELECT location, hour_start,
                      count(*) FILTER (date_trunc('hour', ts) = hour_start) AS actual_views,
                      count(*) FILTER (date_trunc('hour', ts) = hour_start - INTERVAL 7 DAYS) AS week_before_views
               FROM events, range(TIMESTAMP '2026-01-26', TIMESTAMP '2026-02-02', INTERVAL 1 HOUR) AS week(hour_start)
               WHERE kind = 'page_view' GROUP BY ALL HAVING min(ts) < '2026-01-26'"""
    hourly_df = verify_fact_columns(result, data_dir, facts_sql)
    assert hourly_df.predicted_views.between(0, np.inf, inclusive="left").all()
    if snapshot == "large":
        baseline_error = np.linalg.norm(
            hourly_df.week_before_views - hourly_df.actual_views
        )
        assert (
            np.linalg.norm(hourly_df.predicted_views - hourly_df.actual_views)
            <= 0.9 * baseline_error
        )


@parametrize_queries("shopper_clusters")
def test_shopper_clusters(result, data_dir):
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{event_type}') AS {column}"
        for column, event_type in EVENT_COUNT_FEATURES.items()
    )
    facts_sql = f"SELECT user_id, {count_exprs} FROM events WHERE user_id IS NOT NULL GROUP BY ALL"
    users_df = verify_fact_columns(result, data_dir, facts_sql)
    features = np.log1p(users_df[list(EVENT_COUNT_FEATURES)])
    assert set(users_df.cluster) == set(range(5))
    assert (users_df.groupby(list(EVENT_COUNT_FEATURES)).cluster.nunique() == 1).all()
    assert np.allclose(
        users_df.distance,
        np.linalg.norm(
            features - features.groupby(users_df.cluster).transform("mean"), axis=1
        ),
    )
    assert (users_df.distance**2).sum() <= 1.05 * compute_best_k_means_cost(
        features.to_numpy(), 5
    )


@parametrize_queries("product_recommendations")
def test_product_recommendations(result, data_dir, snapshot):
    sql = """SELECT DISTINCT user_id, product_id, ts < '2026-01-19' FROM events JOIN product_catalog USING (product_id)
             WHERE kind != 'ad_click' AND user_id IS NOT NULL"""
    train_interactions = defaultdict(set)
    holdout_interactions = defaultdict(set)
    for user, product, is_train in collect_rows(query_events(sql, data_dir)):
        (train_interactions if is_train else holdout_interactions)[user].add(product)
    catalog = {
        product
        for (product,) in collect_rows(
            run_sql("SELECT product_id FROM product_catalog", data_dir)
        )
    }

    recs_by_user = defaultdict(dict)
    for user, rank, product, score in sorted(collect_rows(result)):
        assert rank == len(recs_by_user[user]) + 1 and 0 < score <= min(
            recs_by_user[user].values(), default=1
        )
        recs_by_user[user][product] = score
    assert set(recs_by_user) <= set(train_interactions)
    for user, seen in train_interactions.items():
        assert set(recs_by_user[user]) <= catalog - seen and len(
            recs_by_user[user]
        ) == min(10, len(catalog - seen))

    if snapshot == "large":
        user_counts = Counter(
            product for seen in train_interactions.values() for product in seen
        )
        products_by_popularity = sorted(
            catalog, key=lambda product: (-user_counts[product], product)
        )
        model_hits, baseline_hits = 0, 0
        for user, seen in train_interactions.items():
            baseline_recs = islice(
                (product for product in products_by_popularity if product not in seen),
                10,
            )
            model_hits += not holdout_interactions[user].isdisjoint(recs_by_user[user])
            baseline_hits += not holdout_interactions[user].isdisjoint(baseline_recs)
        assert model_hits >= 1.1 * baseline_hits


def test_recommends_remaining_unseen_products_when_catalog_is_nearly_exhausted(spark):
    catalog_df = make_df(
        spark, [(product, "name", None, 1.0) for product in "abc"], CATALOG_SCHEMA
    )
    interactions = [
        ("keen", "a"),
        ("keen", "b"),
        ("sated", "a"),
        ("sated", "b"),
        ("sated", "c"),
        ("stray", "unlisted"),
    ]
    views = [
        make_event("page_view", "2026-01-01", user_id=user, product_id=product)
        for user, product in interactions
    ]
    views.append(make_event("page_view", "2026-01-19", user_id="keen", product_id="c"))
    recs_df = recommendations.recommend(
        raw_tables(spark, views), catalog_df, to_utc("2026-01-19")
    )
    assert collect_rows(recs_df.select("user_id", "product_id")) == [("keen", "c")]


def test_cart_features_exclude_same_session_purchases_and_future_events(spark):
    def make_session_events(session_id: str, *steps: tuple[str, str]) -> list[dict]:
        return [
            make_event(
                event_type, f"2026-01-02 {time}", session_id=session_id, user_id="u"
            )
            for event_type, time in steps
        ]

    events = [
        *make_session_events(
            "earlier", ("add_to_cart", "08:00"), ("purchase", "08:10")
        ),
        *make_session_events(
            "this",
            ("page_view", "09:50"),
            ("purchase", "09:55"),
            ("add_to_cart", "10:00"),
        ),
        *make_session_events("this", ("page_view", "10:05"), ("ad_click", "10:06")),
        *make_session_events("later", ("purchase", "11:00")),
    ]
    examples_df = propensity.build_cart_examples(
        raw_tables(spark, events), make_df(spark, [], CATALOG_SCHEMA)
    )
    assert_same_rows(
        examples_df.select(
            "session_id",
            "purchased",
            "views",
            "ad_source",
            "earlier_carts",
            "earlier_orders",
        ),
        [("earlier", True, 0, None, 0, 0), ("this", True, 1, None, 1, 1)],
    )


@pytest.mark.parametrize(
    ("forecast", "columns"),
    [
        (value.forecast_value, ("user_id", "buy_probability", "predicted_revenue")),
        (traffic.forecast_week, ("location", "hour_start", "predicted_views")),
    ],
)
def test_future_events_do_not_leak_into_forecasts(spark, forecast, columns):
    rng, cutoff = random.Random(3), at("2026-01-19")
    timestamps = [cutoff + rng.randrange(-60_000, 20_000) * MINUTE for _ in range(600)]
    events = [
        make_event(
            rng.choice(["page_view", "purchase"]),
            timestamp,
            user_id=f"u{rng.randrange(60)}",
            price=rng.random(),
        )
        for timestamp in timestamps
    ]
    past_events = [row for row in events if row["timestamp"] < cutoff]
    assert_same_rows(
        *(
            forecast(raw_tables(spark, rows), cutoff).select(*columns)
            for rows in (events, past_events)
        )
    )


def test_bot_scores_flag_automated_users_but_not_humans(spark):
    rng, start = random.Random(5), at("2026-01-05")

    def make_page_views(
        user_id: str, start_time, count: int, interval_seconds: int, num_products: int
    ) -> list[dict]:
        timestamps = (start_time + i * interval_seconds * SECOND for i in range(count))
        return [
            make_event(
                "page_view",
                timestamp,
                user_id=user_id,
                product_id=f"p{rng.randrange(num_products)}",
            )
            for timestamp in timestamps
        ]

    events = make_page_views("scraper", start, 400, 1, 1000) + make_page_views(
        "poller", start, 1500, 60, 200
    )
    events += 300 * [make_event("page_view", start, user_id="retried")] + [
        make_event("ad_click", start)
    ]
    for user_index in range(200):
        events += make_page_views(
            f"person{user_index}",
            start + rng.randrange(9999) * MINUTE,
            rng.randint(1, 8),
            45,
            3,
        )
    scores_df = bots.score_users(raw_tables(spark, events)).toArrow().to_pandas()
    assert len(scores_df) == 203 and scores_df.bot_score.between(0, 1).all()
    assert set(scores_df.user_id[scores_df.is_suspect]) == {"scraper", "poller"}


@parametrize_queries("bot_scores", on=("large",))
def test_most_active_user_is_flagged_and_suspect_rate_is_low(result):
    scores_df = result.to_pandas()
    assert (
        scores_df.is_suspect[scores_df.events.idxmax()]
        and scores_df.is_suspect.mean() < 0.01
    )


def test_forecast_uses_older_weeks_but_ignores_gap_after_outlier_timestamp(spark):
    start = at("2026-01-26")

    def forecast_total_views(events: list[dict]) -> float:
        return (
            traffic.forecast_week(raw_tables(spark, events), start)
            .agg(F.sum("predicted_views"))
            .first()[0]
        )

    def make_page_views(days_back: range, views_per_day: int) -> list[dict]:
        return views_per_day * [
            make_event("page_view", start - days * DAY) for days in days_back
        ]

    assert forecast_total_views(
        make_page_views(range(1, 85), 2) + [make_event("page_view", "2001-01-01")]
    ) == pytest.approx(14)
    assert (
        forecast_total_views(
            make_page_views(range(1, 71), 2) + make_page_views(range(71, 85), 3)
        )
        > 14.1
    )


def test_small_outlier_group_gets_separate_cluster(spark):
    event_counts = 2 * [
        tuple(9 + count for count in point) for point in np.ndindex(9, 9, 9, 9)
    ]
    event_counts += [(300 + i, 0, 0, 0) for i in range(40)]
    users_df = make_df(
        spark,
        event_counts,
        ", ".join(f"{event_type} int" for event_type in EVENT_COUNT_FEATURES.values()),
    )
    users_df = users_df.withColumn(
        "user_id", monotonically_increasing_id().cast("string")
    )
    raw = RawTables(
        lambda event_type: users_df.select(
            explode(array_repeat("user_id", col(event_type))).alias("user_id")
        )
    )
    segments_df = clusters.segment_users(raw).toArrow().to_pandas()
    assert set(segments_df.cluster[segments_df.purchases == 0]).isdisjoint(
        segments_df.cluster[segments_df.purchases > 0]
    )
    assert (segments_df.distance**2).sum() <= 1.25 * compute_best_k_means_cost(
        np.log1p(event_counts), 5
    )
