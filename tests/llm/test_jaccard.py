"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shoplake.llm import jaccard
from shoplake.llm.bundles import BundleConfig
from shoplake.llm.jaccard import JaccardJoin
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_docs,
    order_of,
    make_random_text,
)


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, threshold: Fraction):
    return [
        (a, b)
        for a, b in combinations(set(shingle_sets) - {frozenset()}, 2)
        if len(a & b) >= threshold * len(a | b)
    ]


def brute_force_near_duplicates(docs, shingle_size: int, threshold: Fraction):
    shingle_sets = [get_shingles(text, shingle_size) for _, text in docs]
    components = {shingles: {shingles} for shingles in shingle_sets}
    for a, b in find_similar_pairs(shingle_sets, threshold):
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    for (doc_id, _), shingles in zip(docs, shingle_sets):
        member_ids = [
            other_id
            for (other_id, _), other in zip(docs, shingle_sets)
            if shingles and other in components[shingles]
        ]
        yield doc_id, len(shingles), min(member_ids, key=order_of, default=doc_id)


def make_near_duplicates(
    num_docs: int, num_originals: int, num_words: int, max_edits: int
) -> list[tuple[int, str]]:
    rng, docs = random.Random(num_docs), []
    for doc_id in rng.sample(range(100, 10_000), num_docs):
        words = make_random_text(rng.randrange(num_originals), num_words, 30).split()
        for _ in range(rng.randint(1, max_edits)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(2)] = make_random_text(
                rng.random(), rng.randrange(3), 30
            ).split()
        docs.append((doc_id, " ".join(words)))
    return docs


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(5, 0.8, fragments=3, chunk_sets=2, bundling=BundleConfig(2**16, 4)),
        JaccardJoin(1, 0.95, fragments=1, chunk_shingles=200),
    ],
)
def test_connected_components_match_brute_force(spark, join):
    docs = [
        *make_edge_case_docs(),
        *make_near_duplicates(240, 6, 80, 4),
        (20, "One two"),
        (21, "one\tTWO "),
        (22, "Ä"),
        (23, "ä"),
    ]
    expected = brute_force_near_duplicates(
        docs, join.shingle_words, Fraction(str(join.threshold))
    )
    assert_same_rows(join.components(make_docs_df(spark, docs)), list(expected))


def test_links_include_all_similar_pairs_of_distinct_sets_with_scores(spark):
    docs = [*make_edge_case_docs(), *make_near_duplicates(150, 4, 40, 3)]
    shingle_sets = [get_shingles(text, 2) for _, text in docs]
    canonical_ids = {
        shingles: min(
            (
                doc_id
                for (doc_id, _), other in zip(docs, shingle_sets)
                if other == shingles
            ),
            key=order_of,
        )
        for shingles in shingle_sets
    }
    expected_pairs = [
        (*sorted((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a, b in find_similar_pairs(shingle_sets, Fraction(4, 5))
    ]
    links = JaccardJoin(2, 0.8, chunk_sets=16).links(make_docs_df(spark, docs))
    assert_same_rows(links.pairs, expected_pairs)
    assert_same_rows(
        links.members,
        [
            (doc_id, len(shingles), canonical_ids[shingles] if shingles else doc_id)
            for (doc_id, _), shingles in zip(docs, shingle_sets)
        ],
    )


def test_keeps_one_row_per_component_and_threshold_is_inclusive(spark):
    words = make_random_text(7, 10).split()
    docs = [
        (30, " ".join(words[:8])),
        (31, " ".join(words)),
        (32, " ".join(words[3:])),
        *make_edge_case_docs(),
    ]
    expected = [doc for index, doc in enumerate(docs) if index not in (1, 8, 9, 11, 14)]
    assert_same_rows(
        JaccardJoin(1, 0.8).drop_near_copies(make_docs_df(spark, docs)),
        make_docs_df(spark, expected),
    )


def test_tile_count_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    tile_counts = []
    original_tile_links = jaccard.tile_links

    def spy_tile_links(members_df, *args):
        tile_counts.append(members_df.select("tile").distinct().count())
        return original_tile_links(members_df, *args)

    monkeypatch.setattr(jaccard, "tile_links", spy_tile_links)
    near_duplicates_df = make_docs_df(
        spark,
        [
            (doc_id, f"{make_random_text(0, 100)} visitor{doc_id}")
            for doc_id in range(800)
        ],
    )
    assert set(
        collect_rows(
            JaccardJoin(chunk_sets=16)
            .components(near_duplicates_df)
            .select("component_id")
        )
    ) == {(0,)}
    assert sum(tile_counts) <= 800 / 16 + 1


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().drop_near_copies(make_docs_df(spark, [])).isEmpty()
