"""Compare generic operators with brute-force implementations on small random inputs with a hot key."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, groupby, pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoplake.functions.times import SECOND
from shoplake.operators.chains import compute_removal_effects
from shoplake.operators.components import connected_components
from shoplake.operators.cooccurrence import with_group_sizes, top_cooccurring_items
from shoplake.operators.itemsets import frequent_sets
from shoplake.operators.quantiles import exact_quantiles
from shoplake.operators.timeline import (
    TIME_BUCKET,
    with_running_aggregates,
    compute_transitions,
)
from shoplake.operators.walks import page_rank
from tests.brute_force import compute_conversion_probability, compute_pagerank
from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture
def groups(rng) -> list[set[str]]:
    """Return many small groups, some large groups and two that contain every item."""
    items = ["", *(f"i{i}" for i in range(24))]
    weights = [1 / rank for rank in range(1, len(items) + 1)]
    sizes = 60 * [1, 2, 3] + 12 * [30]
    return [set(rng.choices(items, weights, k=size)) for size in sizes] + 2 * [
        set(items)
    ]


def flatten_groups(groups: list[set[str]]) -> list[tuple[int, str]]:
    return [(group_id, item) for group_id, group in enumerate(groups) for item in group]


@pytest.mark.parametrize("busy", ["", "a", "ab"])
def test_running_sums_accumulate_across_time_buckets(spark, rng, busy):
    seconds = rng.sample(range(-4000, 4000), 300)
    rows = sorted(
        (rng.choice("aab"), at("1970-01-01") + second * SECOND, rng.randrange(9))
        for second in seconds
    )
    events_df = make_df(spark, rows, "key string, at timestamp, n int")
    totals_df = with_running_aggregates(
        events_df, "key", "at", col("key").isin(list(busy)), F.sum, {"sum": col("n")}
    )
    expected = []
    for key in "ab":
        key_rows = [row for row in rows if row[0] == key]
        expected += [
            (*row, running_sum)
            for row, running_sum in zip(
                key_rows, accumulate(row[2] for row in key_rows)
            )
        ]
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("busy", ["", "a", "abcd"])
def test_transitions_span_time_buckets_and_skip_consecutive_duplicates(
    spark, rng, busy
):
    timestamps = [
        at("2026-01-01") + rng.randrange(40) * TIME_BUCKET / 2 for _ in range(120)
    ]
    rows = [
        (rng.choice("aaabc"), timestamp, rng.choice(["", "x", "y"]))
        for timestamp in timestamps
    ] + [("d", timestamps[0], "x")]
    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        path = [item for item, _ in groupby(row[2] for row in key_rows)]
        expected += [(key, *transition) for transition in pairwise([None, *path, None])]
    events_df = make_df(spark, rows, "key string, at timestamp, item string")
    assert_same_rows(
        compute_transitions(
            events_df, ["key"], "at", col("key").isin(list(busy)), "item"
        ),
        expected,
    )


def test_quantiles_are_exact_for_ties_extremes_and_null_group_key(spark, rng):
    values_by_key = {
        "close": [1e6 + rng.random() for _ in range(101)],
        "tied": 70 * [3.0] + [rng.uniform(-5, 5) for _ in range(30)],
        "extreme": [-math.inf, -1e300, 0.0, 1e-300, math.inf],
        None: [7.0],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in (*values, None)
    ]
    quantiles = {
        "low": Fraction(1, 10),
        "middle": Fraction(1, 2),
        "high": Fraction(7, 10),
        "top": Fraction(1),
    }
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        exact_quantiles(
            make_df(spark, rows, "key string, x double"), ["key"], "x", quantiles
        ),
        expected,
    )


@pytest.mark.parametrize("small_group", [3, 100])
def test_top_cooccurring_items_are_exact_for_any_group_size_threshold(
    spark, groups, small_group
):
    cooccurrences = defaultdict(list)
    for (item, other_item), pair_count in Counter(
        pair for group in groups for pair in permutations(group, 2)
    ).items():
        if pair_count >= 2:
            cooccurrences[item].append((-pair_count, other_item))
    expected = [
        (item, other_item, -negated_count, rank)
        for item, candidates in cooccurrences.items()
        for rank, (negated_count, other_item) in enumerate(
            sorted(candidates)[:3], start=1
        )
    ]
    members_df = with_group_sizes(
        make_df(spark, 2 * flatten_groups(groups), "group int, item string")
    )
    assert_same_rows(
        top_cooccurring_items(
            members_df, count=3, min_shared=2, small_group=small_group
        ),
        expected,
    )


def test_finds_all_frequent_itemsets(spark, groups):
    support_counts = Counter(
        itemset
        for group in groups
        for size in (2, 3, 4)
        for itemset in combinations(sorted(group), size)
    )
    expected = [
        (list(itemset), support)
        for itemset, support in support_counts.items()
        if support >= 6
    ]
    basket_items_df = make_df(spark, flatten_groups(groups), "basket int, item string")
    assert_same_rows(
        frequent_sets(basket_items_df, min_baskets=6, max_size=4), expected
    )


def test_connected_components_merge_long_chains_across_arrow_batches(spark, rng):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    chain = [f"c{n}" for n in rng.sample(range(400), 400)]
    star = [f"s{n}" for n in range(200)]
    edges = [
        *pairwise(chain),
        *((node, star[0]) for node in star),
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    components = defaultdict(set)
    for node, label in collect_rows(
        connected_components(make_df(session, edges, "a string, b string"))
    ):
        components[label].add(node)
    assert sorted(components.values(), key=len) == [{"x", "y"}, set(star), set(chain)]


def test_page_rank_handles_hub_dangling_and_isolated_nodes(spark, rng):
    edge_weights = Counter(
        (rng.choice("abcdef"), rng.choice("aaabcdefg")) for _ in range(60)
    )
    nodes_df = make_df(spark, [(node,) for node in "abcdefgh"], "node string")
    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in edge_weights.items()],
        "origin string, target string, steps int",
    )
    scores = dict(collect_rows(page_rank(nodes_df, edges_df)))
    assert scores == pytest.approx(
        compute_pagerank(list("abcdefgh"), edge_weights), rel=5e-4
    )


def test_removal_effects_handle_cycles(spark):
    non_terminal_counts = {
        (None, "a", False): 90,
        (None, "b", False): 40,
        ("a", "b", False): 5,
        ("b", "a", False): 3,
    }
    terminal_counts = {
        ("a", None, True): 20,
        ("a", None, False): 68,
        ("b", None, True): 41,
        ("", None, False): 1,
    }
    transition_counts = {**non_terminal_counts, ("b", "", False): 1, **terminal_counts}
    rows = [(*transition, count) for transition, count in transition_counts.items()]
    transitions_df = make_df(
        spark, rows, "origin string, target string, success boolean, steps int"
    )
    expected = [
        (
            state,
            compute_conversion_probability(transition_counts),
            compute_conversion_probability(transition_counts, without=state),
        )
        for state in ("a", "b", "")
    ]
    assert_same_rows(compute_removal_effects(transitions_df), expected)
