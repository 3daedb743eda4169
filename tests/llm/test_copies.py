"""Test the Patricia trie and exact deduplication against dictionary-based reference implementations."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoplake.llm import copies
from shoplake.llm.trie import PatriciaTrie
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_docs,
    order_of,
    make_random_text,
)


def group_exact_duplicates(docs) -> list[list]:
    """Group documents by text, ignoring ASCII whitespace. The row to keep is first in each group."""
    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), order_of(doc[0]), doc[1] or "")
    ):
        groups[b"".join((doc[1] or "").encode().split())].append(doc)
    return list(groups.values())


@given(st.lists(st.tuples(st.text("ab", max_size=6).map(str.encode), st.integers())))
def test_trie_tracks_count_and_min_id_per_key(entries):
    trie, expected = PatriciaTrie(), defaultdict(list)
    for key, identifier in entries:
        trie.insert(key, identifier)
        expected[key].append(identifier)
    assert list(trie.terminals()) == [
        (min(ids), len(ids)) for _, ids in sorted(expected.items())
    ]


@pytest.mark.parametrize("trie_bytes", [copies.TRIE_BYTES, 64])
def test_deduplication_is_independent_of_trie_capacity(spark, trie_bytes):
    duplicate_docs = [
        (doc_id, " " * (doc_id % 3) + make_random_text(doc_id % 40 * (doc_id % 2), 3))
        for doc_id in range(100, 700)
    ]
    docs = [
        *make_edge_case_docs(),
        *duplicate_docs,
        (20, "ab c"),
        (21, "a bc"),
        (22, "abc"),
        (23, "abcd"),
        (24, "a bc"),
    ]
    docs_df = make_docs_df(spark, docs)
    expected = [
        (doc[0], group[0][0], len(group), doc == group[0])
        for group in group_exact_duplicates(docs)
        for doc in group
    ]
    assert_same_rows(
        copies.find_exact_duplicates(docs_df, trie_bytes=trie_bytes).drop(
            "text_sha256"
        ),
        expected,
    )

    deduplicated_df = copies.drop_exact_duplicates(docs_df, trie_bytes=trie_bytes)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df,
        make_docs_df(spark, [group[0] for group in group_exact_duplicates(docs)]),
    )


def test_empty_ignored_option_respects_whitespace_and_preserves_null_text(spark):
    docs = [(1, None), (2, ""), (3, "a b"), (4, "ab")]
    deduplicated_df = copies.drop_exact_duplicates(
        make_docs_df(spark, docs), ignored=""
    ).select("doc_id", "text")
    assert sorted(collect_rows(deduplicated_df)) == [(1, None), (3, "a b"), (4, "ab")]


def test_empty_input_returns_no_rows(spark):
    assert (
        copies.find_exact_duplicates(make_docs_df(spark, [])).isEmpty()
        and copies.drop_exact_duplicates(make_docs_df(spark, [])).isEmpty()
    )
