"""Test that sketch-based and iterative approximations stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby

import pytest

from shoplake.expected import load_expected_sql
from tests.compare import collect_rows, run_sql
from tests.running import parametrize_queries


def get_expected_rows(query_name: str, columns: str, data_dir: str) -> list[tuple]:
    return collect_rows(
        run_sql(f"SELECT {columns} FROM ({load_expected_sql(query_name)})", data_dir)
    )


def build_user_paths(rows: list[tuple]) -> dict[str, list[str]]:
    """Build each user's time-ordered path from (user, time, item) rows, collapsing consecutive duplicates."""
    valid_rows = sorted(row for row in rows if None not in row)
    rows_by_user = groupby(valid_rows, lambda row: row[0])
    return {
        user: [item for item, _ in groupby(row[2] for row in user_rows)]
        for user, user_rows in rows_by_user
    }


@parametrize_queries("approx_campaign_reach")
def test_campaign_reach(result, data_dir):
    users_by_group = defaultdict(list)
    for *campaign, day, user in get_expected_rows(
        "stg_ad_clicks", "ad_source, campaign_id, date_key, user_id", data_dir
    ):
        for period in (
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", None),
        ):
            users_by_group[(*campaign, *period)].append(user)
    estimates = collect_rows(result)
    assert Counter(row[:4] for row in estimates) == Counter(users_by_group.keys())
    for *key, click_count, estimated_reach in estimates:
        assert click_count == len(users_by_group[tuple(key)])
        assert estimated_reach == pytest.approx(
            len(set(users_by_group[tuple(key)]) - {None}), rel=0.05
        )


@parametrize_queries("approx_audience_overlap")
def test_audience_overlap(result, data_dir):
    audiences = defaultdict(set)
    for source, user in get_expected_rows(
        "stg_ad_clicks", "ad_source, user_id", data_dir
    ):
        if user is not None:
            audiences[source].add(user)
    estimates = collect_rows(result)
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(audiences), 2)
    )
    for a, b, *estimated_sizes in estimates:
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert estimated_sizes == pytest.approx(
            [union_size, intersection_size], abs=0.03 * union_size
        )


@parametrize_queries("approx_session_quantiles")
def test_session_duration_quantiles(result, data_dir):
    user_days = get_expected_rows(
        "fct_user_sessions",
        "session_date, is_buyer, session_duration_seconds",
        data_dir,
    )
    durations = defaultdict(list)
    for *key, seconds in user_days:
        durations[tuple(key)].append(seconds)
    estimates = collect_rows(result)
    assert Counter(row[:2] for row in estimates) == Counter(durations.keys())
    for day, is_buyer, row_count, *quantiles in estimates:
        sorted_durations = sorted(durations[day, is_buyer])
        assert row_count == len(sorted_durations) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, seconds in enumerate(sorted_durations, start=1)
                if seconds == estimate
            ]
            assert any(
                abs(rank - probability * row_count) <= 0.005 * row_count + 1
                for rank in ranks
            )
