"""Test winnowing fingerprints against the algorithm's definition and its match detection guarantee."""

import random
from functools import reduce

import pytest
from pyspark.sql.functions import col, lit

from shoplake.llm import fingerprints
from shoplake.llm.expressions import window_minima
from tests.compare import collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> 64 - bits) % 2**64


@pytest.mark.parametrize("window", [1, 2, 4, 7])
def test_selects_rightmost_minimum_per_window(spark, window):
    rng = random.Random(window)
    hashes_df = spark.createDataFrame(
        [(rng.choices(range(-2, 3), k=size),) for size in range(30)], "h array<bigint>"
    )
    for hashes, selected_positions in hashes_df.select(
        "h", window_minima(col("h"), window)
    ).collect():
        starts = range(max(len(hashes) - window + 1, bool(hashes)))
        windows = (range(start, min(start + window, len(hashes))) for start in starts)
        assert selected_positions == sorted(
            {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
        )


def test_ngram_hashes_match_rolling_recurrence(spark):
    rng, ngram_size = random.Random(0), 5
    signed_values = [rng.randrange(-(2**63), 2**63) for _ in range(40)]
    (hashes,) = (
        spark.range(1)
        .select(fingerprints.rolling_hashes(lit(signed_values), ngram_size))
        .first()
    )
    unsigned_values = [value % 2**64 for value in signed_values]
    expected = [
        reduce(
            lambda acc, value: rotate_left(acc, 1) ^ value, unsigned_values[:ngram_size]
        )
    ]
    for outgoing, incoming in zip(unsigned_values, unsigned_values[ngram_size:]):
        expected.append(
            rotate_left(expected[-1], 1) ^ rotate_left(outgoing, ngram_size) ^ incoming
        )
    assert [value % 2**64 for value in hashes] == expected


def test_shared_span_of_guaranteed_length_is_detected_at_correct_position(spark):
    length = fingerprints.NGRAM_SIZE + fingerprints.WINDOW_SIZE - 1
    docs = [
        (
            i,
            f"{make_random_text(i, i)} {make_random_text(1000 + i // 2, length)}\n{make_random_text(2000 + i, 9)}",
        )
        for i in range(100)
    ]
    fingerprint_by_id = dict(
        fingerprints.fingerprint_documents(make_docs_df(spark, docs)).collect()
    )
    for i in range(0, 100, 2):
        left, right = (
            {(entry.hash, entry.position - start) for entry in fingerprint_by_id[start]}
            for start in (i, i + 1)
        )
        assert left & right


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = make_random_text(1, 400)
    half_overlap = f"{make_random_text(1, 200)} {make_random_text(2, 200)}"
    pairs = [
        (text, text.upper()),
        (text, half_overlap),
        (text, make_random_text(2, 400)),
        (None, " "),
        ("", "x"),
    ]
    pairs.append(("数据" * 9, "数据" * 8))
    a, b = (fingerprints.fingerprint(col(name)) for name in "ab")
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprints.jaccard_similarity(a, b)
    )
    assert [similarity for (similarity,) in collect_rows(similarity_df)] == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        1,
        0,
        1,
    ]


def test_edge_case_docs_get_full_text_fingerprints(spark):
    fingerprints_df = fingerprints.fingerprint_documents(
        make_docs_df(spark, make_edge_case_docs())
    )
    rows = collect_rows(
        fingerprints_df.select(
            "doc_id", fingerprints.format_fingerprint(col("fingerprint"))
        )
    )
    assert [doc_id for doc_id, _ in rows] == [
        doc_id for doc_id, _ in make_edge_case_docs()
    ]
    formatted = dict(rows)
    assert formatted[1] == formatted[2] == formatted[3] == "" and formatted[
        4
    ].startswith("0:")
    assert rows[4][1] == rows[5][1] == rows[6][1] != rows[7][1]
    assert int(formatted[2**62].split()[-1].split(":")[0]) >= 50_000 - 8
    assert fingerprints.fingerprint_documents(make_docs_df(spark, [])).isEmpty()
