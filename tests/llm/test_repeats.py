"""Test suffix-sort and chunk-based substring deduplication against dictionary-based reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from shoplake.llm import chunks, suffixes
from shoplake.llm.bundles import BundleConfig
from shoplake.llm.documents import measure_corpus
from tests.compare import assert_same_rows
from tests.llm.brute_force import remove_duplicate_spans, remove_duplicate_windows
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_docs,
    order_of,
    make_random_text,
)

# Small enough to force multiple shuffles on the test data.
SMALL_BUNDLES = BundleConfig(bucket_bytes=2**15, max_fan_out=6)
# Synthetic spam patterns, from 1 to 16 bytes long.
SHORT_REPEAT_PATTERNS = ["a", "de ", "数据 ", "buy now ", "sixteen letters "]


def chunk_borders(data: bytes):
    return pairwise(
        [
            *chunks.find_chunk_starts(np.frombuffer(data, np.uint8), 32).tolist(),
            len(data),
        ]
    )


def make_overlapping_docs(num_docs: int) -> list[tuple[int, str]]:
    """Generate documents by concatenating substrings of a shared source text with random noise."""
    rng = random.Random(num_docs)
    source = "".join(rng.choices("abcé数 ", k=3000))

    def make_segment() -> str:
        noise = "".join(rng.choices("abx", k=rng.randrange(30)))
        return source[rng.randrange(3000) :][: rng.randrange(200)] + noise

    return [
        (doc_id, "".join(make_segment() for _ in range(rng.randrange(5))))
        for doc_id in range(100, 100 + num_docs)
    ]


def test_suffix_deduplication_matches_brute_force(spark):
    docs = [*make_edge_case_docs(), *make_overlapping_docs(60)]
    assert_same_rows(
        suffixes.remove_repeats(make_docs_df(spark, docs)),
        remove_duplicate_windows(docs, 50),
    )


@pytest.mark.parametrize("window", [2, 9, 50, 77])
def test_suffix_deduplication_handles_any_window_size_with_multiple_shuffles(
    spark, window
):
    docs = make_overlapping_docs(200)
    result_df = suffixes.remove_repeats(
        make_docs_df(spark, docs), window, SMALL_BUNDLES
    )
    assert_same_rows(result_df, remove_duplicate_windows(docs, window))


def test_match_requires_full_window_in_one_earlier_document(spark):
    text = make_random_text(1, 40)
    docs = [
        (1, text[:49]),
        (2, text[49:98]),
        (3, text[:98]),
        (4, f"<{text[:50]}>"),
        (5, text[100:160] * 2),
    ]
    result_df = suffixes.remove_repeats(make_docs_df(spark, docs)).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(result_df, [(1, 0), (2, 0), (3, 0), (4, 50), (5, 0)])


def test_hot_anchor_skew_handling_does_not_change_result(spark):
    docs = [
        (
            i,
            f"{make_random_text(i, 6)} All rights reserved by the owner. {make_random_text(i % 700, 4)}",
        )
        for i in range(2000)
    ]
    docs_df = make_docs_df(spark, docs)
    assert len(
        suffixes._find_hot_anchors(measure_corpus(docs_df).rows, 50, most_snippets=100)
    )
    assert_same_rows(
        suffixes.remove_repeats(docs_df, bundling=SMALL_BUNDLES),
        remove_duplicate_windows(docs, 50),
    )


def test_gear_hashes_match_rolling_recurrence():
    data = make_random_text(1, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            (rolling_hash << chunks.GEAR_SHIFT) + int(chunks.GEAR_TABLE[byte])
        ) % 2**32
        expected.append(rolling_hash)
    assert (
        chunks.compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected
    )


def test_insertion_changes_only_adjacent_chunks():
    before = make_random_text(1, 2000).encode()
    after = before[:5000] + b"inserted" + before[5000:]
    old_chunks, new_chunks = (
        {data[start:stop] for start, stop in chunk_borders(data)}
        for data in (before, after)
    )
    assert len(old_chunks) > 300 and len(old_chunks - new_chunks) <= 3


@pytest.mark.parametrize("bundling", [BundleConfig(), SMALL_BUNDLES])
def test_chunk_deduplication_matches_brute_force(spark, bundling):
    docs = [
        *make_edge_case_docs(),
        *make_overlapping_docs(200),
        (50, make_random_text(50, 100) * 3),
    ]
    expected = list(
        remove_duplicate_spans(
            docs, chunk_borders, lambda doc_id, start: (order_of(doc_id), start), 96
        )
    )
    assert_same_rows(
        chunks.remove_repeated_chunks(make_docs_df(spark, docs), bundling=bundling),
        expected,
    )
    assert not any("�" in row[-1] for row in expected)


def test_chunking_detects_fifty_word_duplicates_at_any_offset_and_keeps_first_occurrence(
    spark,
):
    docs = [
        (
            i,
            f"{make_random_text(i, 20 + i % 17)} {make_random_text(5000 + i % 200, 50, 500)} {make_random_text(9000 + i, 30)}",
        )
        for i in range(400)
    ]
    rows = chunks.remove_repeated_chunks(make_docs_df(spark, docs)).collect()
    assert {row.doc_id for row in rows if row.n_removed} == set(range(200, 400))


@pytest.mark.parametrize("unit", SHORT_REPEAT_PATTERNS)
def test_periodic_text_splits_into_identical_chunks_at_any_offset(unit):
    texts = [
        (make_random_text(offset, 9) + (unit * 300)[offset:]).encode()
        for offset in range(20)
    ]
    interior_chunks = {
        data[start:stop]
        for data in texts
        for start, stop in chunk_borders(data)
        if start > 100 and stop < len(data) - 50
    }
    assert len(interior_chunks) == 1 and all(
        16 < len(chunk) <= 32 and chunk.decode() for chunk in interior_chunks
    )


def test_removes_periodic_spans_regardless_of_length_and_context(spark):
    spans = [
        pattern * (size // len(pattern.encode()))
        for size in (900, 400)
        for pattern in SHORT_REPEAT_PATTERNS
    ]
    docs = [
        (i, f"{make_random_text(i, 30)} {span} {make_random_text(100 + i, 30)}")
        for i, span in enumerate(spans)
    ]
    rows = sorted(chunks.remove_repeated_chunks(make_docs_df(spark, docs)).collect())
    assert all(row.n_removed >= 300 for row in rows[len(SHORT_REPEAT_PATTERNS) :])
    assert all(pattern in row.text for pattern, row in zip(SHORT_REPEAT_PATTERNS, rows))
    assert all(
        make_random_text(row.doc_id, 30) in row.text
        and make_random_text(100 + row.doc_id, 30) in row.text
        for row in rows
    )


@pytest.mark.parametrize(
    "remove", [suffixes.remove_repeats, chunks.remove_repeated_chunks]
)
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(make_docs_df(spark, [])).isEmpty()
    assert_same_rows(
        remove(make_docs_df(spark, [(1, None)])), [(1, 0, 0, 0, [], b"", "")]
    )
